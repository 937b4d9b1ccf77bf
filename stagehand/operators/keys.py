"""Key rules: duplicate keys, shared unique values and first-row-wins.

All of them aggregate first and join back. The aggregation combines map-side, so a
value held by a third of all rows still reaches the shuffle as one partial row per
task. The join back is to a side that adaptive execution measures at run time: it
becomes a broadcast when the set of offending values is small, and otherwise stays
a sort-merge join whose skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicated_values(df: DataFrame, column: str | Column, name: str = "value") -> DataFrame:
    """Values of ``column`` held by two or more rows (NULL ignored), with their counts."""
    col = F.col(column) if isinstance(column, str) else column
    return (df.select(col.alias(name)).where(F.col(name).isNotNull())
              .groupBy(name).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def flag_duplicates(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``column`` value is shared with another row."""
    dups = (duplicated_values(df, column, column)
            .select(column, F.lit(True).alias(flag)))
    return (df.join(dups, column, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def first_per_value(df: DataFrame, value: str, order: str, carry: list[str]) -> DataFrame:
    """For each non-NULL ``value``, the row with the smallest ``order``.

    Returns ``value``, ``kept_<order>`` and ``kept_<c>`` for each carried column. Uses
    ``min`` over a struct, a partial aggregate, instead of a window over the value.
    """
    winner = F.min(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("_w")
    out = df.where(F.col(value).isNotNull()).groupBy(value).agg(winner)
    return out.select(value, F.col(f"_w.{order}").alias(f"kept_{order}"),
                      *[F.col(f"_w.{c}").alias(f"kept_{c}") for c in carry])
