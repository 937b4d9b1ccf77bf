"""Join documents whose sets of word shingles are alike, by grouped prefixes.

Shingles are ordered by how many documents hold them, rarest first. Two sets with enough
in common then share a shingle within a short prefix, so only prefixes are compared.
Documents with the same prefix and size form one group, and groups are joined instead of
documents; pairs that pass the filters on size and position are expanded to their members
and verified.

Shingles are counted in packed form: a task sends, per range of hashes, one row with the
hashes and the documents they belong to. Only shingles that several documents hold come
back, which is all that prefixes and intersections need. They come back as numbers of
their own, given by the whole 64-bit hash.

Components are found first. Many near copies of one text would make as many pairs as their
square, so each group is first compared with one that is typical of them: the group with the
fewest shingles of its own among those that share a shingle. After that only pairs from
different components are looked at: links inside a component cannot change it. As no link leaves a component, all links are then found by comparing every two
different texts of each component, in blocks, as products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clusters import components_of_links
from .tables import documents, drop_tables, noted, numbered, stored, text_of
from .words import slices, split_words, windows

SLICE = 2_000_000
#: Bytes of text whose shingles one task counts.
RANGE = 8_000_000
NO_ID = -2**63
#: Texts of a component that are compared with as many others at once, and shingles per step.
BLOCK, STEP = 256, 4096
#: Shingles that one task compares.
SHARE = 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs in order; a shorter text is one shingle."""
    words = split_words(texts)
    shingles, at = windows(words, width)
    doc = words.doc[at]
    sizes = np.diff(words.first)
    for i in np.flatnonzero((sizes > 0) & (sizes < width)):
        run = words.hashes[words.first[i]:words.first[i + 1]]
        shingles = np.append(shingles, np.bitwise_xor.reduce(run * np.arange(3, 2 * len(run) + 3, 2, dtype=np.uint64)) + np.uint64(len(run)))
        doc = np.append(doc, i)
    order = np.lexsort((shingles, doc))
    doc, shingles = doc[order], shingles[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])] if len(doc) else np.zeros(0, bool)
    return doc[new], shingles[new]


PACKED = "range long, slice long, docs binary, tokens binary, counts binary"


def packed(range_: list[int], slice_: list[int], docs: list[bytes], tokens: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(range_, pa.int64()), pa.array(slice_, pa.int64()), pa.array(docs, pa.binary()),
                            pa.array(tokens, pa.binary()), pa.array(counts, pa.binary())],
                           names=["range", "slice", "docs", "tokens", "counts"])


def shared_shingles(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``row, id, n, alone, tokens``: per document its set size and what it shares.

    ``tokens`` are the shingles that other documents hold too, rarest first, and ``alone``
    is the number of others. Documents that share too few to be linked have no ``tokens``.
    """
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"), text_of(docs, text_col).alias("text"))
    ranges = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, size=SLICE):
                doc, shingle = shingle_sets(part.column("text"), width)
                own = ((shingle >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(own, kind="stable")
                ends = np.searchsorted(own[order], np.arange(ranges + 1))
                doc16, whole = doc[order].astype(np.uint16), shingle[order]
                used = np.flatnonzero(np.diff(ends))
                cut = lambda a: [a[ends[r]:ends[r + 1]].tobytes() for r in used]
                # The documents themselves travel in a range of their own.
                yield packed([-1 - number, *used], [number] * (len(used) + 1),
                             [part.column("id").to_numpy().tobytes(), *cut(doc16)],
                             [np.bincount(doc, minlength=part.num_rows).astype(np.int64).tobytes(), *cut(whole)],
                             [b""] * (len(used) + 1))
                number += 1

    def count(table: pa.Table) -> pa.Table:
        if table.column("range")[0].as_py() < 0:
            return table
        rows = table.to_pylist()
        hashes = [np.frombuffer(r["tokens"], np.uint64) for r in rows]
        # A shingle's place among the sorted hashes of its range is its number from here on.
        _, index, held = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        index, held = index.astype(np.uint32), held[index].astype(np.uint32)
        out, at = [], 0
        for row, size in zip(rows, map(len, hashes)):
            own, times = index[at:at + size], held[at:at + size]
            at += size
            if (shared := times > 1).any():
                out.append((row["range"], row["slice"], np.frombuffer(row["docs"], np.uint16)[shared].tobytes(),
                            own[shared].tobytes(), times[shared].tobytes()))
        return pa.Table.from_batches([packed(*map(list, zip(*out)))] if out else [], table.schema)

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["range"] < 0)
        ids, n = np.frombuffer(head["docs"], np.int64), np.frombuffer(head["tokens"], np.int64)
        rows = [r for r in rows if r["range"] >= 0]
        join = lambda key, kind: np.concatenate([np.frombuffer(r[key], kind) for r in rows]) if rows else np.zeros(0, kind)
        doc, token, times = join("docs", np.uint16).astype(np.int64), join("tokens", np.uint32), join("counts", np.uint32)
        token = token.astype(np.int64) | np.repeat([r["range"] << 32 for r in rows], [len(r["tokens"]) // 4 for r in rows]).astype(np.int64)
        order = np.lexsort((token, times, doc))
        ends = np.searchsorted(doc[order], np.arange(len(ids) + 1)).astype(np.int32)
        alone = n - np.diff(ends)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(token[order]))
        can_link = (n > 0) & (alone <= n - (percent * n + 99) // 100)
        return pa.table({"row": (head["slice"] << 16) + np.arange(len(ids)), "id": ids, "n": n, "alone": alone,
                         "tokens": pa.array([x if ok else None for x, ok in zip(lists.to_pylist(), can_link)], pa.list_(pa.int64()))})

    return stored(texts.mapInArrow(send, PACKED).groupBy("range").applyInArrow(count, PACKED)
                  .groupBy("slice").applyInArrow(gather, "row long, id long, n long, alone long, tokens array<long>"),
                  "jaccard-sets")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of rows whose sets are alike enough."""
    side = lambda name: sets.select(F.col("row").alias(name), F.struct("n", "tokens").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a.tokens", "set_b.tokens"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= percent * (F.col("set_a.n") + F.col("set_b.n") - common)).select("a", "b"))


def equal_sets(sets: DataFrame) -> DataFrame:
    """``a, b``: each row that can have links, and the first row with an equal set."""
    able = sets.where("tokens is not null")
    key = F.when(F.col("alone") == 0, F.xxhash64("n", "tokens")).otherwise(F.xxhash64("row", F.lit("own")))
    copies = able.groupBy(key.alias("key")).agg(F.min("row").alias("first"))
    return stored(able.select("row", key.alias("key")).join(copies, "key")
                  .select(F.col("row").alias("a"), F.col("first").alias("b")), "jaccard-equal")


def different_texts(sets: DataFrame, equal: DataFrame, percent: int) -> DataFrame:
    """``row, group, n, alone, tokens`` of one row per set; ``equal`` is from :func:`equal_sets`.

    ``group`` is the first row with the same size and prefix. Rows are grouped by hashes, so
    that the shingles move once.
    """
    key = F.xxhash64("n", "alone", prefix(percent))
    keys = sets.where("tokens is not null").select("row", key.alias("key")).join(
        equal.where("a = b").select(F.col("a").alias("row")), "row")
    groups = keys.groupBy("key").agg(F.min("row").alias("group"))
    return stored(sets.select("row", "n", "alone", "tokens").join(keys.join(groups, "key").select("row", "group"), "row"),
                  "jaccard-groups")


def prefix(percent: int) -> Column:
    """The rarest shared shingles of a set, of which similar sets have one in common."""
    return F.slice("tokens", F.lit(1), (F.col("n") - F.floor((percent * F.col("n") + 99) / 100) + 1 - F.col("alone")).cast("int"))


def similar_components(texts: DataFrame, equal: DataFrame, percent: int) -> DataFrame:
    """``id, component`` (rows) for all rows that can have links; ``texts`` is from :func:`different_texts`."""
    spark = texts.sparkSession
    posted = (texts.where(F.col("row") == F.col("group"))
              .select("group", "n", "alone", F.posexplode(prefix(percent)).alias("at", "token"))
              .select("token", "group", "n", "alone", (F.col("alone") + F.col("at")).alias("place")))

    lead = posted.groupBy("token").agg(F.min(F.struct("alone", "group"))["group"].alias("lead"))
    votes = posted.join(lead, "token").where(F.col("lead") != F.col("group")).groupBy("group", "lead").agg(F.count("*").alias("n"))
    closest = votes.groupBy("group").agg(F.max_by("lead", F.struct("n", -F.col("lead"))).alias("lead"))
    # Texts of one group need not be alike, so each is compared with the lead as well.
    first_pairs = (texts.join(closest, "group").select(F.col("row").alias("a"), F.col("lead").alias("b"))
                   .union(texts.where("row != group").select("row", "group")))
    links = stored(equal.union(verified(first_pairs, texts, percent)), "jaccard-links")
    found = stored(components_of_links(spark, links), "jaccard-components")

    member = texts.select("row", "group").join(found.select(F.col("id").alias("row"), "component"), "row")
    parts = stored(posted.drop("alone").join(member.select("group", "component").distinct(), "group"), "jaccard-postings")
    by_part = parts.groupBy("token", "component").agg(F.count("*").alias("n"))
    main = (by_part.groupBy("token").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("token", "main"))
    open_ = parts.join(main, "token")
    side = lambda df, s: df.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("group", "n", "place", "component", "main")))
    total = F.col("n_a") + F.col("n_b")
    rest = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) - 1
    # Outside a shingle's main component there are few; they meet each other once and the main one's members.
    pairs = (side(open_.where("component != main"), "a").join(side(open_, "b"), "token")
             .where((F.col("component_a") != F.col("component_b"))
                    & ((F.col("component_b") == F.col("main_b")) | (F.col("component_a") < F.col("component_b")))
                    & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                    & (rest * (100 + percent) >= percent * total))
             .select("group_a", "component_a", "group_b", "component_b").distinct())
    members = lambda s: member.toDF(s, f"group_{s}", f"component_{s}")
    pairs = stored(pairs.join(members("a"), ["group_a", "component_a"]).join(members("b"), ["group_b", "component_b"])
                   .select("a", "b"), "jaccard-pairs")
    # Few texts are left to compare, so their shingles are taken out first.
    some = stored(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("row")), "row", "left_semi"), "jaccard-compared")
    more = stored(verified(pairs, some, percent), "jaccard-more")
    if more.isEmpty():
        return found
    return components_of_links(spark, found.toDF("a", "b").union(more))


def linked_copies(tokens: list[np.ndarray], n: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray,
                  percent: int) -> np.ndarray:
    """Per text the copies of its similar texts, from comparing each of ``left`` with each of ``right``."""
    text = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, token = np.unique(np.concatenate(tokens), return_inverse=True)
    order = np.argsort(token, kind="stable")
    text, token = text[order], token[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(token[-1]) + 1, STEP):
        here = slice(*np.searchsorted(token, (at, at + STEP)))
        held = np.zeros((len(tokens), int(token[here][-1]) - at + 1), np.float32)
        held[text[here], token[here] - at] = 1
        common += held[left] @ held[right].T
    common = common.astype(np.int64)
    similar = (100 * common >= percent * (n[left][:, None] + n[right] - common)) & (left[:, None] != right)
    total = np.zeros(len(tokens), np.int64)
    total[left] += similar @ copies[right]
    if left[0] != right[0]:
        total[right] += copies[left] @ similar
    return total


def link_counts(texts: DataFrame, equal: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``row, n_links``: with how many other rows each row that can have links is linked."""
    copies = equal.groupBy(F.col("b").alias("row")).agg(F.count("*").alias("copies"))
    members = stored(copies.join(found.select(F.col("id").alias("row"), "component"), "row"), "jaccard-copies")
    blocks = (members.groupBy("component").agg(F.count("*").alias("texts")).where("texts > 1")
              .select("component", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks")))
    dealt = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    # The number of tasks needs no shingles, only how many there are.
    sizes = dealt.join(texts.select("row", "n"), "row").agg(F.sum(F.col("blocks") * F.col("n")))
    tasks = int((sizes.first()[0] or 0) // SHARE + 1)
    # Every two blocks of a component meet once, and each block meets itself.
    met = (dealt.join(texts.select("row", "n", "tokens"), "row").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
           .withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks)))
           .select("task", "component", "low", "high", "block", "row", "copies", "n", "tokens"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "low", "high")])
        component, low, high, block, row, copies, n = (table.column(c).to_numpy() for c in (
            "component", "low", "high", "block", "row", "copies", "n"))
        lists = table.column("tokens").combine_chunks()
        tokens = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        new = np.flatnonzero((np.diff(component) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        total = np.zeros(len(row), np.int64)
        for start, end in zip(np.r_[0, new], np.r_[new, len(row)]):
            left, right = (np.flatnonzero(block[start:end] == side[start]) for side in (low, high))
            if len(left) and len(right):
                total[start:end] = linked_copies(tokens[start:end], n[start:end], copies[start:end], left, right, percent)
        return pa.table({"row": row, "links": total})

    others = met.groupBy("task").applyInArrow(compare, "row long, links long").groupBy("row").agg(F.sum("links").alias("links"))
    counts = members.join(others, "row", "left").select(
        F.col("row").alias("b"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return stored(equal.join(counts, "b").select(F.col("a").alias("row"), "n_links"), "jaccard-counts")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for each row of ``docs``.

    Texts are compared in lower case by their distinct runs of ``width`` words and linked
    when ``percent`` of the union is common. ``n_links`` is the number of other rows that a
    row is linked with, and ``component_id`` is the smallest id reachable by links. A text
    with fewer words is one shingle. Missing, empty and blank texts link with nothing. Ids
    are whole numbers; rows with a repeated id are compared like others, and a missing id
    counts as none when the smallest is taken. An empty table gives no rows.
    """
    spark, passing = docs.sparkSession, []
    sets = shared_shingles(docs, id_col, text_col, width, percent)
    equal = equal_sets(sets)
    texts = different_texts(sets, equal, percent)
    with noted(passing):
        components = similar_components(texts, equal, percent)
    found = stored(components, "jaccard-found")
    drop_tables(spark, passing)
    links = link_counts(texts, equal, found, percent)
    known = F.when(F.col("id") != NO_ID, F.col("id"))
    rows = (sets.select("row", known.alias("doc_id"), F.col("n").alias("n_shingles"))
            .join(found.select(F.col("id").alias("row"), "component"), "row", "left").join(links, "row", "left"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of near duplicates, the one with the smallest id.

    Columns stay as they are. Rows are told apart by their place, so repeated and missing
    ids do no harm: of rows with the same id the first stays, and a row without an id stays
    only if no other of its group has one.
    """
    rows = numbered(docs, "jaccard-rows", text_col)
    sets = shared_shingles(rows, "row", "text", width, percent)
    equal = equal_sets(sets)
    found = similar_components(different_texts(sets, equal, percent), equal, percent)
    ids = rows.select(F.col("row").alias("number"), F.col(f"rec.`{id_col}`").cast("long").alias("doc_id"))
    member = stored(sets.select(F.col("row").alias("id"), F.col("id").alias("number")).join(found, "id")
                    .join(ids, "number").select("number", "component", "doc_id"), "jaccard-members")
    first = member.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"].alias("first"))
    later = member.join(first, "component").where("number != first").select(F.col("number").alias("row"))
    return rows.join(later, "row", "left_anti").select(*(F.col(f"rec.`{c}`").alias(c) for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by five-word shingles and a similarity of 0.8."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
