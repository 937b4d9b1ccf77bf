"""License notices found by diagonal voting.

Hashes of all runs of two words are joined with their positions in the notice templates.
A hit votes for the diagonal "position in the text minus position in the template", so a
copy of a notice collects its votes on one diagonal, and one with words put in or left
out on neighbouring ones. Those are merged into a span. It is accepted when enough runs of
the template stand there in the template's own order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .license_texts import NOTICES, PHRASES
from .tables import documents, text_of
from .words import ALPHANUMERIC, slices, split_words, windows

RUN = 2
SPANS = "array<struct<label:string,exact:boolean,first:int,last:int,share:double>>"


def runs(text: Column) -> Column:
    """``n_words`` and the hash of every run of two words, 0 between which nothing is left out."""
    def hashed(texts: pa.Array) -> pa.Array:
        counts, lengths, values = [], [], []
        for part in slices(pa.record_batch([texts], names=["text"])):
            words = split_words(part.column(0), ALPHANUMERIC)
            grams, at = windows(words, RUN)
            counts.append(np.diff(words.first))
            lengths.append(np.bincount(words.doc[at], minlength=part.num_rows) if len(at) else np.zeros(part.num_rows, np.int64))
            values.append(grams.view(np.int64))
        joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        ends = np.r_[0, np.cumsum(joined(lengths))].astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(joined(counts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(joined(values)))],
            names=["n_words", "runs"])
    return F.arrow_udf(hashed, "n_words long, runs array<long>")(text)


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of each template: ``run, template, at, label, exact, size``."""
    texts = [(t, label, exact) for group, exact in ((phrases, True), (notices, False)) for t, label in group.items()]
    words = split_words(pa.array([t for t, _, _ in texts]), ALPHANUMERIC)
    grams, at = windows(words, RUN)
    size = np.bincount(words.doc[at], minlength=len(texts))
    rows = [(int(g), int(i), int(p - words.first[i]), texts[i][1], texts[i][2], int(size[i]))
            for g, p, i in zip(grams.view(np.int64), at, words.doc[at])]
    return spark.createDataFrame(rows, "run long, template int, at int, label string, exact boolean, size int")


def longest_copy(hits: list[tuple[int, int]], size: int) -> tuple[int, int, int]:
    """Number of runs, first and last word of the best copy of a template of ``size`` runs.

    ``hits`` are pairs of the place in the text and the place in the template. Both rise
    within a copy, which is less than twice as long as the template.
    """
    longest, best = 2 * (size + RUN - 1), (0, 0, 0)
    runs, start = np.zeros(size, np.int64), np.full(size, -longest)  # best copy so far by its last run
    for place, at in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        usable = np.where(place + RUN - 1 - start[:at] < longest, runs[:at], 0)
        before = int(usable.argmax()) if at else 0
        n, first = (int(usable[before]) + 1, int(start[before])) if at and usable[before] else (1, place)
        if n >= runs[at] or place + RUN - 1 - start[at] >= longest:
            runs[at], start[at] = n, first
        if n > best[0]:
            best = n, first, place + RUN - 1
    return best


def verified(candidates: Column, least: float) -> Column:
    """The spans among ``candidates`` that hold the share ``least`` of their template in its order."""
    def verify(spans):
        found = []
        for s in spans:
            hits = [(d.diagonal + at, at) for d in s.diagonals for at in d.ats]
            n, first, last = longest_copy(hits, s.size)
            if n >= (s.size if s.exact else least * s.size):
                found.append((s.label, s.exact, first, last, n / s.size))
        return found
    return F.udf(verify, SPANS)(candidates)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  least: float = 0.7, drift: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, spans`` per row of ``docs``.

    ``spans`` is an array of ``label, exact, first, last, share``: word positions of the
    first and last word of a span and the share of the template found there. Phrases have
    share 1. A notice's span joins diagonals at most ``drift`` or an eighth of the template
    apart, is the best copy on them and needs the share ``least``. Texts without words,
    missing or empty, have no spans; an empty table gives no rows; rows with repeated or
    missing ids stay apart.
    """
    spark = docs.sparkSession
    # The templates are a fixed list, so their size does not depend on the data.
    templates = F.broadcast(template_runs(spark, phrases, notices))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("doc_id"),
                        runs(text_of(docs, text_col)).alias("out"))
    key = ["row", "doc_id", "n_words"]
    hits = (texts.select("row", "doc_id", "out.n_words", F.posexplode_outer("out.runs").alias("place", "run"))
            .join(templates, "run", "left")
            .groupBy(*key, "template", "label", "exact", "size", (F.col("place") - F.col("at")).alias("diagonal"))
            .agg(F.collect_list("at").alias("ats")))
    # A text has one row here even without a hit, with a missing template.
    order = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > F.greatest(F.lit(drift), F.col("size") / 8))
    spans = (hits.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order))
             .groupBy(*key, "template", "label", "exact", "size", "span")
             .agg(F.sum(F.size("ats")).alias("votes"), F.collect_list(F.struct("diagonal", "ats")).alias("diagonals")))
    enough = F.col("votes") >= F.when(F.col("exact"), F.col("size")).otherwise(least * F.col("size"))
    candidate = F.when(enough, F.struct("label", "exact", "size", "diagonals"))
    return (spans.groupBy(*key).agg(F.collect_list(candidate).alias("candidates"))
            .select("doc_id", "n_words", verified(F.col("candidates"), least).alias("spans")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in all documents.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``: the
    places of the exact phrases with their first and last start, the labels of phrases,
    of all spans, and the largest share of a template found.
    """
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["first"].cast("long"))
    return find_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
