"""How far the vocabularies of sources differ: word shares compared over every pair of sources.

The kept terms of a language are cut into blocks. In a block, each source's term counts are
the leaves of a segment tree, and nodes with equal contents are one node for all sources, so
the many stretches of terms that a source never uses are shared. Two trees are walked from
their roots at once; node pairs that come up again are merged with their number, so each is
priced once. Blocks add up, and pairs of absent terms, which all cost the same, are counted
and not visited.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, stored, text_of

#: Letters and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Distinct terms that a task counts before it hands them on.
HELD = 400_000
#: Terms in a block and sources in a tile, on average; a task holds one block of two tiles.
BLOCK, TILE = 2048, 128


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` over whole texts; a null term stands for documents without any.

    A task adds up the terms of many documents before it hands them on.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for *group, text in zip(*batch.columns):
                group = tuple(name.as_py() for name in group)
                terms = TERM.findall(text.as_py().encode("utf8").lower())
                counts[group].update(terms)
                held -= len(holders[group])
                holders[group].update(set(terms) or [None])
                held += len(holders[group])
                if held >= HELD:
                    yield from handed_on(counts, holders)
                    held = 0
        yield from handed_on(counts, holders)

    missing = lambda name: F.coalesce(docs[name].cast("string"), F.lit("")).alias(name)
    return (docs.select(missing("lang"), missing("source"), text_of(docs).alias("text"))
            .mapInArrow(counted, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def handed_on(counts: dict[tuple, Counter], holders: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
    """The terms of each group with their counts, which then start again."""
    for (lang, source), docs in holders.items():
        own = counts[lang, source]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(docs)), pa.repeat(source, len(docs)), pa.array(list(docs), pa.binary()).cast(pa.string()),
             pa.array([own[t] for t in docs], pa.int64()), pa.array(list(docs.values()), pa.int64())],
            names=["lang", "source", "term", "count", "docs"])
    counts.clear()
    holders.clear()


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of its group in whole billionths, plus 1; exact at any size."""
    top = ((count + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")).alias("top")
    below = (total + 5 * kept).cast("decimal(31,0)")
    return F.lit(1) + F.call_function("div", top, below)


def node_levels(leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Children of each node, from the roots' level down; the first entry holds the roots themselves.

    ``leaves`` has a row for each source and 0 for absent terms. Node 0 of every level has
    only absent terms below it.
    """
    levels, nodes = [], leaves.astype(np.int64)
    while nodes.shape[1] > 1:
        width = nodes.max() + 1
        keys, up = np.unique(np.r_[0, (nodes[:, ::2] * width + nodes[:, 1::2]).ravel()], return_inverse=True)
        levels.append((keys // width, keys % width))
        nodes = up[1:].reshape(len(nodes), -1)
    return [(nodes[:, 0], nodes[:, 0]), *reversed(levels)]


def merged(other: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal node pairs of one pair of sources as one entry; pairs of absent terms go."""
    live = (a > 0) | (b > 0)
    other, a, b, times = other[live], a[live], b[live], times[live]
    if not len(a):
        return other, a, b, times
    wide_a, wide_b = a.max() + 1, b.max() + 1
    keys, at = np.unique((other * wide_a + a) * wide_b + b, return_inverse=True)
    total = np.bincount(at, times).astype(np.int64)
    return keys // wide_b // wide_a, keys // wide_b % wide_a, keys % wide_b, total


def block_distances(leaves: np.ndarray, prices: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(source, other, distance, terms that one of them uses) for ``rows`` against larger ``columns``.

    ``prices`` gives each source's share for each leaf value.
    """
    (roots, _), *levels = node_levels(leaves)
    found = []
    for source in rows:
        others = columns[columns > source] if source in columns else columns
        other, a, b, times = merged(others, np.full(len(others), roots[source]), roots[others], np.ones(len(others), np.int64))
        for left, right in levels:
            other, a, b, times = merged(np.r_[other, other], np.r_[left[a], right[a]], np.r_[left[b], right[b]], np.r_[times, times])
        cost, used = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
        np.add.at(cost, other, times * np.abs(prices[source, a] - prices[other, b]))
        np.add.at(used, other, times)
        found += [(int(source), int(o), int(cost[o]), int(used[o])) for o in others]
    return found


def compare_block(table: pa.Table) -> pa.Table:
    """Distances of all pairs of two tiles of sources over one block of terms."""
    source, names = (x := table["source"].combine_chunks().dictionary_encode()).indices.to_numpy(), x.dictionary
    tile, first, second = (table[c].to_numpy() for c in ("tile", "tile_a", "tile_b"))
    count, price, rank = (table[c].to_numpy() for c in ("count", "p", "in_lang"))
    real = table["term"].is_valid().to_numpy()
    term = table["term"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    # Rare terms stand together: most sources have none of them, so their subtrees are shared.
    keys, at = np.unique(np.c_[-rank[real], term[real]], axis=0, return_inverse=True)
    values, leaf = np.unique(np.r_[0, count], return_inverse=True)
    leaves = np.zeros((len(names), 1 << max(0, len(keys) - 1).bit_length()), np.int64)
    leaves[source[real], at.ravel()] = leaf[1:][real]
    prices = np.zeros((len(names), len(values)), np.int64)
    prices[source, leaf[1:]] = price
    tiles = np.zeros(len(names), np.int64)
    tiles[source] = tile
    rows, columns = np.flatnonzero(tiles == first[0]), np.flatnonzero(tiles == second[0])
    a, b, cost, used = np.array(block_distances(leaves, prices, rows, columns), np.int64).reshape(-1, 4).T
    lang = table["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)), "other": names.take(pa.array(b)),
                     "cost": pa.array(cost), "used": pa.array(used)})


def source_divergence(docs: DataFrame, fewest_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` ranks a source's distance to every other source of its language: the summed
    difference of their shares of all kept terms, those in ``fewest_docs`` documents of the
    language. Part ``term`` lists up to ``most_terms`` kept terms that the source uses more
    than its language does. A missing text, language or source counts as empty. Sources
    without terms are compared like others; an empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= fewest_docs).drop("docs"))
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"], "left"), "kept-counts")
    own = F.when(F.col("in_lang").isNotNull(), F.col("count"))
    totals = counts.groupBy("lang", "source").agg(F.coalesce(F.sum(own), F.lit(0)).alias("total"))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"))
    sizes = counts.where("in_lang is not null").select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kept"))
    langs = langs.join(sizes, "lang", "left").select("*", F.coalesce("kept", F.lit(0)).alias("v")).drop("kept")
    absent = F.when(F.col("v") > 0, share(F.lit(0), F.col("total"), F.col("v"))).otherwise(0)
    groups = stored(totals.join(langs, "lang").select("*", absent.cast("long").alias("p0")), "term-groups")

    terms = counts.where("in_lang is not null").join(groups, ["lang", "source"])
    terms = terms.select("*", share(F.col("count"), F.col("total"), F.col("v")).alias("p"), share(F.col("in_lang"), F.col("lang_total"), F.col("v")).alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
               .select("*", F.row_number().over(by_value).alias("rank")).where(F.col("rank") <= most_terms))

    blocks, tiles = F.ceil(F.col("v") / BLOCK).cast("int"), F.ceil(F.col("sources") / TILE).cast("int")
    columns = ["lang", "source", "term", "count", "in_lang", "p", "block", "tile", "tiles"]
    used = terms.select("*", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    # Each source is in every block, also where it uses none of the terms.
    unused = groups.select("*", F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)).alias("block"), F.lit(None).cast("string").alias("term"),
                           F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("in_lang"), F.col("p0").alias("p"))
    placed = [part.select("*", tiles.alias("tiles"), F.pmod(F.xxhash64("source"), tiles).cast("int").alias("tile")).select(columns) for part in (used, unused)]
    with_tile = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                                      lambda t: F.struct(F.least(t, "tile").alias("a"), F.greatest(t, "tile").alias("b"))))
    compared = (placed[0].unionByName(placed[1]).select("*", with_tile.alias("with"))
                .select("*", F.col("with.a").alias("tile_a"), F.col("with.b").alias("tile_b")).drop("with", "tiles")
                .groupBy("lang", "block", "tile_a", "tile_b")
                .applyInArrow(compare_block, "lang string, source string, other string, cost long, used long"))
    # Blocks may name the two sources in either order.
    summed = compared.groupBy("lang", F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other")).agg(F.sum("cost").alias("cost"), F.sum("used").alias("used"))
    ends = groups.select("lang", "source", "v", "p0")
    summed = summed.join(ends, ["lang", "source"]).join(ends.select("lang", F.col("source").alias("other"), F.col("p0").alias("other_p0")), ["lang", "other"])
    value = F.col("cost") + (F.col("v") - F.col("used")) * F.abs(F.col("p0") - F.col("other_p0"))
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = (summed.select("lang", value.alias("value"), both.alias("ends"))
             .select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")
             .select("*", F.row_number().over(by_value).alias("rank")))
    return pairs.unionByName(typical)


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of a folder's documents apart from the others of its language."""
    return source_divergence(documents(spark, folder))
