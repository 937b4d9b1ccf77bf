"""Score documents with a language model trained on the corpus, and with word counts.

The model is trained in parallel on all training texts: they are dealt out in shards of
bounded size, each task trains a copy of the model on its shard, and the copies are
averaged before the next round takes other shards. Scoring reads every text once. The same pass sends
the text's distinct words, packed by ranges of their hashes, to be counted over all
training texts; back comes one sum per text and range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .attention import STEP, TABLES, emissions, log_probabilities, new_model, train
from .subwords import default_path, encoder
from .tables import documents, stored, text_of
from .words import slices, split_words

SLICE = 1_000_000
#: Bytes of text whose words one task counts.
RANGE = 16_000_000
#: Longer texts are dealt out in pieces of this many subwords.
PIECE = 100_000
#: Windows of text in one training step.
WINDOWS = 1024
#: Rows of a table of the model that are averaged together.
BLOCK = 64
#: Stands for a missing document id.
NO_ID = -2**63


def fit(texts: DataFrame, vocabulary: str, end_id: int, rounds: int, steps: int) -> dict | None:
    """Train on all texts (column ``text``), each in one of the rounds; None if there are none.

    A shard holds about as much text as ``steps`` training steps go through.
    """
    kind = np.min_scalar_type(encoder(vocabulary).size)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, int(end_id).to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, size=SLICE):
                ids = [np.frombuffer(encode(t) + end, np.uint32).astype(kind) for t in part.column("text").to_pylist()]
                pieces = [i[at:at + PIECE].tobytes() for i in ids for at in range(0, len(i), PIECE)]
                yield pa.record_batch([pa.array(range(number, number + len(pieces)), pa.int64()), pa.array(pieces, pa.binary())],
                                      names=["number", "ids"])
                number += len(pieces)

    pieces = stored(texts.mapInArrow(encoded, "number long, ids binary"), "language-pieces")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n = np.unique(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), return_counts=True)
            yield pa.record_batch([pa.array(ids.astype(np.int64)), pa.array(n)], names=["id", "n"])

    counts = np.zeros(encoder(vocabulary).size, np.int64)
    for row in pieces.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # one row per subword at most
    if not counts.any():
        return None
    model = new_model(counts, mixtures=64)
    shards = int(counts.sum() // (rounds * steps * WINDOWS * STEP)) + 1
    # Dealt by number, not by content, so that copies of a text do not meet in one shard.
    dealt = pieces.select(F.pmod(F.xxhash64("number"), F.lit(shards * rounds)).alias("shard"), "ids")

    def learner(model: dict, seed: int) -> Callable[[pa.Table], pa.Table]:
        def learn(table: pa.Table) -> pa.Table:
            texts = [np.frombuffer(b, kind) for b in table.column("ids").to_pylist()]
            own = train(model, texts, end_id, steps, rate=0.06, batch=WINDOWS, seed=seed)
            rows = [(name, at, own[name][at:at + BLOCK].tobytes())
                    for name in (*TABLES, "near") for at in range(0, len(own[name]), BLOCK)]
            return pa.table(dict(zip(("name", "at", "part"), map(list, zip(*rows)))))
        return learn

    def average(table: pa.Table) -> pa.Table:
        parts = np.stack([np.frombuffer(b, np.float32) for b in table.column("part").to_pylist()])
        return table.slice(0, 1).set_column(2, "part", pa.array([parts.mean(0).tobytes()], pa.binary()))

    for number in range(rounds):
        schema = "name string, at long, part binary"
        trained = (dealt.where(F.col("shard") % rounds == number).groupBy("shard").applyInArrow(learner(model, number), schema)
                   .groupBy("name", "at").applyInArrow(average, schema))
        model = model | {name: model[name].copy() for name in (*TABLES, "near")}
        for row in trained.collect():  # one model
            part = model[row.name][row.at:row.at + BLOCK]
            part[...] = np.frombuffer(row.part, np.float32).reshape(part.shape)
    return model


PACKED = "range long, slice long, docs binary, words binary, counts binary"


def packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * 5
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["range", "slice", "docs", "words", "counts"])


def score_texts(docs: DataFrame, held_out: Column, vocabulary_file: str, end_id: int = 2,
                rounds: int = 2, steps: int = 150, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    ``score`` is the model's log10 probability of the text with its end. ``base_score`` is
    that of its words by their smoothed counts in the texts that are not held out. A missing
    or empty text is an end alone; repeated rows are scored and counted each; document ids
    are whole numbers or missing; an empty table gives no rows. If all texts are held out,
    every subword is taken as equally likely.
    """
    with open(vocabulary_file, encoding="utf8") as file:
        vocabulary = file.read()
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"), text_of(docs, text_col).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit(texts.where(~F.col("held_out")).select("text"), vocabulary, end_id, rounds, steps)
    ranges = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE + 1)

    def model_scores(batch: list[str]) -> np.ndarray:
        encode, end = encoder(vocabulary).encode, int(end_id).to_bytes(4, "little")
        ids = [np.frombuffer(encode(t) + end, np.uint32) for t in batch]
        if model is None:
            return -np.log10(encoder(vocabulary).size) * np.array([len(i) for i in ids])
        return log_probabilities(model, emissions(model), ids, end_id)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, size=SLICE):
                words = split_words(part.column("text"))
                order = np.lexsort((words.doc, words.hashes))
                doc, word = words.doc[order], words.hashes[order]
                new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, np.int64)
                times = np.diff(np.r_[new, len(doc)]).astype(np.uint32)
                held = part.column("held_out").to_numpy(zero_copy_only=False)
                doc, word = doc[new], word[new]
                own = (word % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(own, kind="stable")
                ends = np.searchsorted(own[order], np.arange(ranges + 1))
                # The lowest bit tells whether a count is for training.
                columns = doc[order].astype(np.uint16), word[order], (times[order] << 1) | ~held[doc[order]]
                head = np.stack([np.diff(words.first).astype(float), held, model_scores(part.column("text").to_pylist())])
                yield packed([(-1 - number, number, part.column("id").to_numpy().tobytes(), head.tobytes(), b"")]
                             + [(r, number, *(c[ends[r]:ends[r + 1]].tobytes() for c in columns))
                                for r in np.flatnonzero(np.diff(ends)).tolist()])
                number += 1

    def count(table: pa.Table) -> pa.Table:
        if table.column("range")[0].as_py() < 0:
            return table
        rows = table.to_pylist()
        read = lambda key, kind: np.concatenate([np.frombuffer(r[key], kind) for r in rows])
        _, word = np.unique(read("words", np.uint64), return_inverse=True)
        times = read("counts", np.uint32)
        total = np.bincount(word, (times >> 1) * (times & 1))
        logs, known = (times >> 1) * np.log10(total[word] + 0.1), (times >> 1) * (total[word] > 0)
        out, at = [(rows[0]["range"], -1, b"", np.float64((total > 0).sum()).tobytes(), b"")], 0
        for r in rows:
            doc = np.frombuffer(r["docs"], np.uint16)
            to = at + len(doc)
            some, index = np.unique(doc, return_inverse=True)
            out.append((r["range"], r["slice"], some.tobytes(), np.bincount(index, logs[at:to]).tobytes(),
                        np.bincount(index, known[at:to]).tobytes()))
            at = to
        return pa.Table.from_batches([packed(out)])

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["slice"] < 0:  # the number of distinct words of each range
            distinct = sum(float(np.frombuffer(r["words"])[0]) for r in rows)
            return pa.table({"id": [None], "held_out": [None], "words": [int(distinct)], "known": [0], "logs": [0.0], "score": [None]}, SUMS)
        head = next(r for r in rows if r["range"] < 0)
        ids = np.frombuffer(head["docs"], np.int64)
        n, held, score = np.frombuffer(head["words"]).reshape(3, -1)
        logs, known = np.zeros(len(ids)), np.zeros(len(ids))
        for r in sorted((r for r in rows if r["range"] >= 0), key=lambda r: r["range"]):
            doc = np.frombuffer(r["docs"], np.uint16)
            logs[doc] += np.frombuffer(r["words"])
            known[doc] += np.frombuffer(r["counts"])
        return pa.table([ids, held.astype(bool), n.astype(np.int64), known.astype(np.int64), logs, score], SUMS)

    SUMS = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("words", pa.int64()), ("known", pa.int64()),
                      ("logs", pa.float64()), ("score", pa.float64())])
    sums = stored(texts.mapInArrow(send, PACKED).groupBy("range").applyInArrow(count, PACKED).groupBy("slice")
                  .applyInArrow(gather, "id long, held_out boolean, words long, known long, logs double, score double"),
                  "language-scores")
    learnt = F.col("held_out") == F.lit(False)
    total = sums.agg(F.sum(F.when(learnt, F.col("words") + 1)).alias("tokens"), F.sum(learnt.cast("long")).alias("texts"),
                     F.sum(F.when(F.col("held_out").isNull(), F.col("words"))).alias("distinct")).first()
    tokens, ends = total.tokens or 0, total.texts or 0
    entries = (total.distinct or 0) + (ends > 0)
    per_token = float(np.log10(tokens + 0.1 * (entries + 1)))
    return sums.where("held_out is not null").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "held_out", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 0.1)) - (F.col("words") + 1) * per_token).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; every tenth by checksum is held out of training."""
    docs = documents(spark, folder)
    return score_texts(docs, F.crc32(docs["doc_id"].cast("string")) % 10 == 0, default_path("byte_bpe_50k.json"))
