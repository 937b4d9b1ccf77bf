"""Exact medians of groups that may hold most of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """``keys, median``: the exact median of ``value`` in each group, as a double.

    Approximate quantiles first bracket the middle of each group. Values below the
    bracket are only counted, so one task sees about a 500th of a group's values and
    not all of them. Rows without a value or with a missing key take no part.
    """
    rows = rows.select(*keys, F.col(value).alias("_value")).where(F.col("_value").isNotNull())
    bracket = F.percentile_approx("_value", [0.499, 0.501], accuracy)
    groups = rows.groupBy(*keys).agg(F.count("*").alias("_n"), bracket.alias("_bracket"))
    inside = F.when(F.col("_value") >= F.col("_bracket")[0], F.col("_value"))
    counted = (rows.join(groups, keys).where(F.col("_value") <= F.col("_bracket")[1])
                   .groupBy(*keys, "_n", inside.alias("_inside")).agg(F.count("*").alias("_rows")))
    up_to = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col("_inside").asc_nulls_first()))

    def at(rank):
        return F.min(F.when(F.col("_up_to") > rank, F.col("_inside")))

    middle = at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))
    return counted.withColumn("_up_to", up_to).groupBy(*keys).agg((middle / 2).cast("double").alias("median"))
