"""Approximate nearest neighbours through learned partitions.

On a sample, the graph of nearest neighbours is divided into parts of equal size that
keep neighbours together. A small classifier then learns from a vector alone which parts
hold its neighbours. Every vector is stored in its most probable part, and a query
searches the most probable parts until their joint probability is high enough. Parts
grow with the table, so each is dealt out in blocks, and every block of queries meets
every block of a part in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import stored


def nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` rows with the largest inner product, without the row itself."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        score = vectors[at:at + 1024] @ vectors.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        out[at:at + 1024] = np.argpartition(-score, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, n_parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node, all of nearly equal size, with few neighbours in other parts.

    Starts from equal runs along the main direction of the data. Each round, nodes ask
    for the part that holds most of their neighbours and get it while it has room.
    """
    n = len(graph)
    room = -(-n // n_parts)
    main = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)[2][0]
    part = np.empty(n, np.int64)
    part[np.argsort(vectors @ main, kind="stable")] = np.arange(n) // room
    for _ in range(rounds):
        votes = np.zeros((n, n_parts), np.float32)
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[np.arange(n), part] += 0.5
        moved, left = np.full(n, -1), np.full(n_parts, room)
        waiting = np.arange(n)
        while len(waiting):
            wish = votes[waiting].argmax(1)
            order = np.lexsort((-votes[waiting, wish], wish))
            wish, waiting = wish[order], waiting[order]
            place = np.arange(len(wish)) - np.searchsorted(wish, wish)
            granted = place < left[wish]
            moved[waiting[granted]] = wish[granted]
            left -= np.bincount(wish[granted], minlength=n_parts)
            votes[:, left == 0] = -1
            waiting = waiting[~granted]
        part = moved
    return part


def fit_router(vectors: np.ndarray, targets: np.ndarray, hidden: int = 64, steps: int = 600,
               rate: float = 0.01, seed: int = 1) -> list[np.ndarray]:
    """A network with one hidden layer from a vector to the shares of its neighbours' parts."""
    draw = np.random.default_rng(seed)
    shapes = [(vectors.shape[1], hidden), (hidden,), (hidden, targets.shape[1]), (targets.shape[1],)]
    weights = [draw.normal(0, 1 / np.sqrt(s[0]), s) * (len(s) > 1) for s in shapes]
    moment, spread = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, steps + 1):
        pick = draw.integers(0, len(vectors), 512)
        x = vectors[pick]
        h = np.maximum(x @ weights[0] + weights[1], 0)
        error = (softmax(h @ weights[2] + weights[3]) - targets[pick]) / len(pick)
        back = (error @ weights[2].T) * (h > 0)
        for i, g in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
            moment[i] = 0.9 * moment[i] + 0.1 * g
            spread[i] = 0.99 * spread[i] + 0.01 * g * g
            weights[i] -= rate * (moment[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    return weights


def softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def route(vectors: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """The probability of each part."""
    return softmax(np.maximum(vectors @ weights[0] + weights[1], 0) @ weights[2] + weights[3])


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> pd.DataFrame:
    """The ``k`` best rows per query by inner product in double precision, ties to smaller ids."""
    found = []
    for at in range(0, len(queries), 256):
        block = queries[at:at + 256]
        score = block @ vectors.T
        score[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        least = np.partition(score, -min(k, score.shape[1]), axis=1)[:, -min(k, score.shape[1])]
        q, v = np.nonzero((score >= least[:, None] - 1e-12) & (score > -np.inf))
        exact = np.einsum("ij,ij->i", block[q], vectors[v])  # the same for equal vectors, unlike a matrix product
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append(pd.DataFrame({"query_id": query_ids[at:at + 256][q[top]], "vec_id": ids[v[top]], "score": exact[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(table: DataFrame, is_query: Column, k: int = 20, n_parts: int = 16, coverage: float = 0.98,
           sample_rows: int = 8_192, block_rows: int = 50_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows found for each query row.

    The partition is learned from at most ``sample_rows`` vectors, chosen by the hash of
    their id; every vector is indexed. ``coverage`` is the probability that the searched
    parts must reach. Missing and zero vectors, those holding missing or non-finite
    components and rows without an id take no part. Rows with a repeated id are separate
    candidates, but none of them matches itself. An empty table gives no rows.
    """
    spark = table.sparkSession
    vector = table[vector_col].cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = table.where(table[id_col].isNotNull() & sound).select(
        table[id_col].cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow().column("vector")
    schema = "query_id long, vec_id long, score double"
    if len(sample) == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = np.stack(sample.to_numpy())
    parts = max(1, min(n_parts, len(known) // 128))
    near = nearest(known, min(20, len(known) - 1)) if len(known) > 1 else np.zeros((1, 1), np.int64)
    part = balanced_parts(known, near, parts) if parts > 1 else np.zeros(len(known), np.int64)
    shares = np.eye(parts)[part[near]].mean(1)
    weights = fit_router(known, shares)

    def likely(vectors: pa.Array) -> pa.Array:
        """Parts by falling probability until ``coverage`` is reached."""
        chance = route(np.stack(vectors.to_numpy(zero_copy_only=False)), weights)
        order = np.argsort(-chance, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
        n = 1 + (reached[:, :-1] < coverage).sum(1)
        return pa.array([o[:m] for o, m in zip(order, n)], pa.list_(pa.int64()))

    indexed = stored(rows.withColumn("parts", F.arrow_udf(likely, "array<long>")("vector")), "neighbours")
    blocks = lambda n: F.greatest(F.ceil(F.col(n) / block_rows), F.lit(1))
    stocked = indexed.withColumn("part", F.get("parts", F.lit(0)))
    asked = indexed.where("asks").select("id", "vector", F.explode("parts").alias("part"))
    # One row per part.
    sizes = F.broadcast(stocked.groupBy("part").agg(F.count("*").alias("rows")).join(
        asked.groupBy("part").agg(F.count("*").alias("queries")), "part")
        .select("part", blocks("rows").alias("row_blocks"), blocks("queries").alias("query_blocks")))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    key = ["part", "row_block", "query_block"]
    left = asked.join(sizes, "part").withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks"))
    right = stocked.join(sizes, "part").withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks"))

    def match(queries: pd.DataFrame, stock: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or stock.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(np.stack(queries["vector"]), queries["id"].to_numpy(), np.stack(stock["vector"]), stock["id"].to_numpy(), k)

    # Both sides come from one table; new columns keep them apart.
    renamed = lambda df: df.select(*(F.col(c).alias(c) for c in (*key, "id", "vector"))).groupBy(*key)
    found = renamed(left).cogroup(renamed(right)).applyInPandas(match, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
