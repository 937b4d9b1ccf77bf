"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

All words form a trie, and all reversed words another. A cut through a word is a pair of
numbers: the node of what stands before it and the node of what stands behind it. Leaving
out a letter gives such a pair too. Two words that leave out the same place differ in that
letter only; a pair with a letter left out that equals a plain cut of another word is a
deletion. So near words are those that meet in one pair, and no two words are compared.

A node's number is the 64-bit hash of the letters on its path, so every task numbers alike
and no table of nodes is exchanged. Both numbers of a pair would have to be wrong, or one be
wrong among words that share the other: fewer than 0.1 such pairs are expected in 10**9 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored, text_of
from .words import BASE, mix, powers, range_hashes

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What a pair leaves out: nothing, a letter, or a letter that differs from the one before it.
CUT, REPEATED, LETTER = 0, 1, 2

_values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, run``: every run of Latin letters of every whole text, with A-Z lower-cased."""
    text = F.translate(text_of(docs, text_col), UPPER, LOWER)
    return docs.select(docs[id_col].alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))


def counted(words: DataFrame, column: str, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word, n``: distinct words of at least ``shortest`` letters that occur at least ``fewest`` times."""
    return (words.where(F.char_length(column) >= shortest).groupBy(F.col(column).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= fewest))


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """Word index, prefix node, suffix node and kind of each cut and each left-out letter."""
    text = "".join(words).encode("utf8")
    raw = np.frombuffer(text, np.uint8)
    sums = np.r_[np.uint64(0), np.cumsum(_values[raw] * powers(BASE, len(raw)), dtype=np.uint64)]
    begin = np.r_[np.flatnonzero((raw & 0xC0) != 0x80), len(raw)]  # bytes where letters begin
    size = np.array([len(w) for w in words])
    first = np.r_[0, np.cumsum(size)]
    word = np.repeat(np.arange(len(words)), size)
    start, end = begin[first[:-1]], begin[first[1:]]
    letter = range_hashes(sums, begin[:-1], begin[1:])
    kind = np.full(len(letter), LETTER, np.int8)
    kind[1:][(letter[1:] == letter[:-1]) & (word[1:] == word[:-1])] = REPEATED
    before, behind = range_hashes(sums, start[word], begin[:-1]), range_hashes(sums, begin[1:], end[word])
    # Cuts stand before each letter and at the end.
    cut_before = np.r_[before, range_hashes(sums, start, end)]
    cut_behind = np.r_[range_hashes(sums, begin[:-1], end[word]), range_hashes(sums, end, end)]
    owner = np.r_[word, word, np.arange(len(words))]
    kinds = np.r_[kind, np.full(len(cut_before), CUT, np.int8)]
    return owner, np.r_[before, cut_before].view(np.int64), np.r_[behind, cut_behind].view(np.int64), kinds


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best_n, best``: each word's number of near words and the most frequent of them.

    ``words`` has distinct words and their counts. All words that meet in one pair differ in
    one letter, so at most one word for each letter of the alphabet meets there.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                owner, before, behind, kind = node_pairs(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(owner)).columns, pa.array(before), pa.array(behind), pa.array(kind)],
                    names=["word", "n", "before", "behind", "kind"])

    own = F.struct((-F.col("n")).alias("order"), "word", "kind")
    met = (words.select("word", "n").mapInArrow(pairs, "word string, n long, before long, behind long, kind byte")
           .groupBy("before", "behind")
           .agg(F.array_sort(F.collect_list(own)).alias("met")).where(F.size("met") > 1)
           .select("met", F.filter("met", lambda w: w["kind"] == LETTER).alias("longer"),
                   F.filter("met", lambda w: w["kind"] == CUT).alias("shorter"),
                   F.filter("met", lambda w: w["kind"] != CUT).alias("equal")))

    def best_but(others: str, word: Column) -> Column:
        """The most frequent of ``others`` that isn't ``word``: the first or the second."""
        return F.when(F.get(F.col(others), F.lit(0))["word"] == word["word"], F.get(F.col(others), F.lit(1))).otherwise(F.get(F.col(others), F.lit(0)))

    def neighbours(word: Column) -> Column:
        replaced = F.when(word["kind"] != CUT, F.size("equal") - 1).otherwise(0)
        resized = F.when(word["kind"] == CUT, F.size("longer")).when(word["kind"] == LETTER, F.size("shorter")).otherwise(0)
        best = F.least(F.when(word["kind"] != CUT, best_but("equal", word)),
                       F.when(word["kind"] == CUT, F.get(F.col("longer"), F.lit(0))).when(word["kind"] == LETTER, F.get(F.col("shorter"), F.lit(0))))
        return F.struct(word["word"].alias("word"), (-word["order"]).alias("n"), (replaced + resized).cast("long").alias("n_near"),
                        best["order"].alias("order"), best["word"].alias("best"))

    near = met.select(F.explode(F.transform("met", neighbours)).alias("w")).select("w.*").where("n_near > 0")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("order"), F.lit(None).cast("string").alias("best"))
    first = F.min(F.when(F.col("best").isNotNull(), F.struct("order", "best")))
    return (near.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n", "n_near", (-F.col("first.order")).alias("best_n"), F.col("first.best").alias("best")))


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of distinct words and their counts ``n``.

    A word's form is its most frequent near word (ties: the smallest), if that is at least
    ``times`` as frequent; else null. The root is where following forms ends, the word itself
    if it has none. Each step along the forms multiplies the frequency, and each round doubles
    the steps that are known, so a handful of rounds reach every root. An empty table gives no
    rows; null words are left out.
    """
    near = near_words(stored(words.where("word is not null"), "spelling-words"))
    is_form = F.col("best_n") >= times * F.col("n")
    forms = stored(near.select("word", F.when(is_form, F.col("best")).alias("form"), "n", "n_near",
                               F.when(is_form, F.col("best_n")).alias("form_n")), "spelling-forms")
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.toDF("root", "beyond")
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "spelling-roots")
        links = moved.select("word", "root")
        if moved.where("beyond is not null").isEmpty():
            break
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
