"""Proof that staging through CSV loses nothing: write each export, stage it back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLES
from ..sources.csv import read_csv_export, write_csv_export


def csv_stage_round_trip(spark: SparkSession, exports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per table: rows written, rows read back, and whether both are the same multiset.

    Written and read rows are tagged and grouped by every column (NULL apart from
    the empty string); the multisets are equal when each group has as many written
    as read rows. Grouping combines map-side, so repeated rows cost one partial row.
    """
    frames = []
    for spec in TABLES:
        path = f"{folder.rstrip('/')}/{spec.name}"
        columns = spec.export_columns
        original = exports[spec.name].select(*columns)
        write_csv_export(original, path)
        back = read_csv_export(spark, path, spec).select(*columns)
        tagged = (original.select("*", F.lit(1).alias("_w"), F.lit(0).alias("_r"))
                  .unionByName(back.select("*", F.lit(0).alias("_w"), F.lit(1).alias("_r"))))
        groups = tagged.groupBy(*columns).agg(F.sum("_w").alias("w"), F.sum("_r").alias("r"))
        frames.append(groups.agg(F.sum("w").cast("bigint").alias("rows_written"),
                                 F.sum("r").cast("bigint").alias("rows_read"),
                                 F.count_if(F.col("w") != F.col("r")).alias("_differ"))
                      .select(F.lit(spec.name).alias("table_name"), "rows_written", "rows_read",
                              (F.col("_differ") == 0).alias("identical")))
    return reduce(lambda a, b: a.unionByName(b), frames)
