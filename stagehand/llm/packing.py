"""Pack tokenised documents into training sequences of a fixed length.

Every text is encoded once, where it is read; one row per piece, with its ids, leaves the
task. The sizes of all pieces make a histogram with one entry per possible length, which is packed
by :mod:`.bins`. Pieces of one length are interchangeable, so each piece then looks up
its place by its number among the pieces of its length. That number is a running count
within its task plus the counts of earlier tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bins import Filling, pack_sizes
from .subwords import default_path, encoder
from .tables import documents, stored, text_of

#: Earlier counts per task and length that are sent to every task; more of them are joined by a shuffle.
SENT_COUNTS = 1_000_000

PIECES = ("doc_id {id}, piece int, start long, length long, ids_crc32 long, ids array<int>, "
          "task int, nth long")


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece; of a longer document the first may be shorter."""
    first = n_ids % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, n_ids, capacity)]


def running_number(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number of each entry among equal ones, going on from ``seen``, which is updated."""
    order = np.argsort(lengths, kind="stable")
    ranked = lengths[order]
    fresh = np.r_[True, ranked[1:] != ranked[:-1]] if len(ranked) else np.zeros(0, bool)
    begin = np.flatnonzero(fresh)
    nth = np.empty(len(lengths), np.int64)
    nth[order] = np.arange(len(lengths)) - np.repeat(begin, np.diff(np.r_[begin, len(lengths)])) + seen[ranked]
    np.add.at(seen, lengths, 1)
    return nth


def places(plan: list[Filling], capacity: int) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, first sequence, offset), by rising number."""
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    rows: dict[int, list[tuple[int, int, int]]] = {}
    for sizes, n in plan:
        offset = 0
        for size in sizes:
            rows.setdefault(size, []).append((int(used[size]), sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    return {size: np.array(r, np.int64) for size, r in rows.items()}


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``: each piece and its place.

    A document is its subword ids followed by ``end_id``. Only documents longer than
    ``capacity`` are cut. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian unsigned 32-bit integers. A missing or empty text is one piece that
    holds ``end_id`` alone; repeated rows and missing ids are packed like any other row;
    an empty table gives no rows.
    """
    with open(vocabulary_file, encoding="utf8") as file:
        vocabulary = file.read()
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc, piece, start, length, check, all_ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                all_ids.append(ids)
                for k, (at, n) in enumerate(cut(len(ids) // 4, capacity)):
                    doc.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(n)
                    check.append(zlib.crc32(ids[4 * at:4 * (at + n)]))
            lengths = np.array(length, np.int64)
            # Pieces follow each other as their ids do.
            own = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)),
                                           pa.array(np.frombuffer(b"".join(all_ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(lengths), pa.array(check, pa.int64()), own,
                 pa.array(np.full(len(doc), task, np.int32)), pa.array(running_number(lengths, seen))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    id_type = docs.schema[id_col].dataType.simpleString()
    cuts = stored(docs.select(docs[id_col].alias("doc_id"), text_of(docs, text_col).alias("text"))
                  .mapInArrow(pieces, PIECES.format(id=id_type)), "packing")
    by_task = cuts.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts, n_counts = np.zeros(capacity + 1, np.int64), 0
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("tasks")).collect():  # one row per length
        counts[row.length] = row.n
        n_counts += row.tasks
    slots = places(pack_sizes(counts, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if n_counts <= SENT_COUNTS:  # then no piece moves for its number
        before = F.broadcast(before)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for size in np.unique(lengths):
                own = lengths == size
                table = slots[int(size)]
                at = np.searchsorted(table[:, 0], number[own], side="right") - 1
                sequence[own] = table[at, 1] + number[own] - table[at, 0]
                offset[own] = table[at, 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset), batch.column("ids")],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    return (cuts.join(before, ["task", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                    (F.col("before") + F.col("nth")).alias("number"))
            .mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long, ids array<int>"))


def assembled(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids, pieces``: the training sequences made of the rows of :func:`pack_documents`.

    ``pieces`` tells where in ``ids`` each piece of a document stands.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"),
                    F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document of a folder in sequences of at most 1024 subword ids."""
    return pack_documents(documents(spark, folder), default_path("byte_bpe_50k.json")).drop("ids")
