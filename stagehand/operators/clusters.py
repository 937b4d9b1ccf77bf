"""Connected components in a number of rounds that grows with the logarithm of their size.

Each round hangs the neighbours of an id on the smallest of them: first those larger than
the id, then those smaller. Chains shorten by a constant factor per round until every id
hangs directly on the smallest of its component. Both steps are grouped minimums joined
back to the links, so a busy id is folded map-side and no pairs are enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir


def hang_on_smallest(links: DataFrame) -> DataFrame:
    """Per id ``a`` link each neighbour ``b``, and ``a`` itself, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(smallest, "a")


def components_of_links(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); the component is its smallest id."""
    work = fresh_dir(spark, "components")
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = written(ordered(links), "links")
    step = 0
    while True:
        both = links.union(links.select("b", "a"))
        large = hang_on_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = hang_on_smallest(written(ordered(large), f"large_{step}"))
        hung = ordered(small.select("b", "low").toDF("a", "b").union(small.select("a", "low").toDF("a", "b")))
        hung = written(hung, f"links_{step}")
        if hung.join(links, ["a", "b"], "left_anti").isEmpty() and links.join(hung, ["a", "b"], "left_anti").isEmpty():
            return (ids.join(hung.toDF("id", "component"), "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
        links, step = hung, step + 1


def connected_components(spark: SparkSession, links: DataFrame, id_col: str = "id",
                         value_col: str = "value") -> DataFrame:
    """``id, component`` for every id in ``links`` (pairs of id and a shared value).

    ``component`` is the smallest id reachable through shared values.
    """
    pairs = links.select(F.col(id_col).alias("a"), F.col(value_col).alias("value"))
    smallest = pairs.groupBy("value").agg(F.min("a").alias("b"))
    return components_of_links(spark, pairs.join(smallest, "value").select("a", "b"))
