"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only positive labels are trusted. The classifier minimises the non-negative
positive-unlabelled risk of the logistic loss: with the share of toxic texts as class prior, the risk of the
clean class is what the unlabelled texts show less what the toxic ones among them add,
and it is kept from going below zero. Inputs are the presence of words and word
beginnings, so that unseen endings of a known stem count too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, stored, text_of
from .words import ALPHANUMERIC, slices, split_words

#: Word features are hashed into 2**BITS numbers.
BITS = 20
#: Lengths in bytes of the word beginnings used.
BEGINNINGS = (4, 5, 6)
#: Where the loss of taking a text for toxic stops growing, so that no text outweighs others.
MOST = 4.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a slice: the text's index and the feature number."""
    words = split_words(texts, ALPHANUMERIC)
    every = [words.hashes, *(words.prefix(n) + np.uint64(n) for n in BEGINNINGS)]
    shift = np.uint64(64 - BITS)
    pairs = np.unique(np.concatenate([(words.doc << BITS) | (h >> shift).astype(np.int64) for h in every]))
    return pairs >> BITS, pairs & (2**BITS - 1)


def train(docs: np.ndarray, columns: np.ndarray, toxic: np.ndarray, drawn: np.ndarray, n_columns: int,
          prior: float, steps: int = 400, rate: float = 0.05, shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative PU risk.

    ``docs`` and ``columns`` list the features present in each text, ``toxic`` marks the
    confirmed toxic texts and ``drawn`` the texts drawn from all, whatever their label.
    """
    weights = np.append(np.ones(n_columns), -2.0)  # every feature speaks for toxicity; the last is the bias
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    known, unknown = toxic / max(toxic.sum(), 1), drawn / max(drawn.sum(), 1)
    for step in range(1, steps + 1):
        z = np.bincount(docs, weights[columns], len(toxic)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = unknown - prior * known
        clean_slope = clean * p * (z < MOST)
        if clean @ np.logaddexp(0, np.minimum(z, MOST)) >= 0:
            slope = clean_slope - prior * known * (1 - p)
        else:
            slope = -clean_slope  # step back from fitting the clean class too far
        gradient = np.append(np.bincount(columns, slope[docs], n_columns), slope.sum()) + shrink * weights
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def scorer(weights: np.ndarray, bias: float) -> Callable[[Column], Column]:
    """A column function giving each text's probability of being toxic."""
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch([texts], names=["text"])):
            doc, feature = features(part.column(0))
            out.append(np.bincount(doc, weights[feature], part.num_rows) + bias)
        z = np.concatenate(out) if out else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    return F.arrow_udf(score, "double")


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, n_features: int = 2_000,
          id_col: str = "doc_id", text_col: str = "text") -> Callable[[Column], Column]:
    """Fit a classifier on ``docs`` and the ``toxic`` column of ``labels``.

    At most ``sample_rows`` toxic texts and as many drawn from all are used for fitting,
    chosen by the hash of their id. Without a toxic text the score is 0 everywhere.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    texts = docs.select(docs[id_col].alias("id"), text_of(docs, text_col).alias("text"))
    marked = (texts.select("id").join(known, "id", "left")
              .select("id", "toxic", (F.coalesce("toxic", F.lit(0)) == 1).alias("positive")))
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    if prior == 0:
        return lambda text: F.lit(0.0)
    by_hash = [F.xxhash64("id"), "id"]
    chosen = (marked.where("positive").orderBy(*by_hash).limit(sample_rows).withColumn("drawn", F.lit(False))
              .union(marked.orderBy(*by_hash).limit(sample_rows).withColumn("drawn", F.lit(True)))
              .groupBy("id").agg(F.max("positive").alias("positive"), F.max("drawn").alias("drawn")))
    # At most 2 * sample_rows ids, so their size is bounded.
    sample = stored(texts.join(F.broadcast(chosen), "id").select("positive", "drawn", "text"), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                doc, feature = features(part.column("text"))
                positive = part.column("positive").to_numpy(zero_copy_only=False)[doc]
                seen, index = np.unique(feature, return_inverse=True)
                with_it = np.bincount(index, positive, len(seen)).astype(np.int64)
                yield pa.record_batch([pa.array(seen), pa.array(with_it), pa.array(np.bincount(index) - with_it)],
                                      names=["feature", "toxic", "other"])

    toxic, other = sample.agg(F.sum(F.col("positive").cast("long")), F.sum((~F.col("positive")).cast("long"))).first()
    rate, base = F.col("toxic") / toxic, F.col("other") / max(other, 1)
    excess = (rate - base) / F.sqrt((F.col("toxic") + F.col("other") + 1) / (toxic + other) / toxic)
    top = (sample.mapInArrow(count, "feature long, toxic long, other long")
           .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
           .where(excess > 4).orderBy(excess.desc(), "feature").limit(n_features).select("feature").collect())
    column = np.full(2**BITS, -1)
    column[[r.feature for r in top]] = np.arange(len(top))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                doc, feature = features(part.column("text"))
                own = column[feature]
                doc, own = doc[own >= 0], own[own >= 0]
                ends = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([part.column("positive"), part.column("drawn"),
                                       pa.ListArray.from_arrays(ends, pa.array(own))],
                                      names=["positive", "drawn", "columns"])

    rows = sample.mapInArrow(present, "positive boolean, drawn boolean, columns array<long>").toArrow()
    lists = rows.column("columns").combine_chunks()
    doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    toxic, drawn = (rows.column(c).to_numpy().astype(bool) for c in ("positive", "drawn"))
    fitted, bias = train(doc, lists.flatten().to_numpy(), toxic, drawn, len(top), prior)
    weights = np.zeros(2**BITS)
    weights[[r.feature for r in top]] = fitted
    return scorer(weights, bias)


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` scored below ``threshold``, with their columns unchanged.

    Missing and empty texts are kept or removed by the score of an empty text, which is
    low; repeated rows are scored alike; an empty table stays empty.
    """
    score = learn(docs, labels, text_col=text_col)
    return docs.where(score(text_of(docs, text_col)) < threshold)


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents; every fourth one by checksum is held out from learning.

    ``doc_id, held_out, score, predicted``. A missing text counts as empty.
    """
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    score = learn(docs.where(~held_out), labels)
    return (docs.select("doc_id", held_out.alias("held_out"), score(text_of(docs)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
