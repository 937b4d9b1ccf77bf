"""Taking in the statement log as a table split by day, exactly once per line.

Each run reads the shipped log, keeps one row per ``log_id``, removes the lines the
table already holds and appends the rest, partitioned by ``log_date`` (the UTC day
of ``logged_at``). A line that arrives days late goes into its own day; a resent
copy, or a rerun after a stop, adds nothing, because a stopped Spark write commits
no files and the next run compares against what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .logs import LOG_COLUMNS, statement_log_lines, utc_date


def _existing(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException:
        return None


def ingest_statement_log(spark: SparkSession, log: DataFrame, table_path: str,
                         session_zone: str = "UTC") -> DataFrame:
    """Append the new distinct lines of ``log`` to the day-partitioned table; return the table."""
    lines = statement_log_lines(log, session_zone)
    existing = _existing(spark, table_path)
    if existing is not None:
        # Copies share log_id and logged_at, hence log_date: only the days present in
        # the new lines (a short list) are read back from the table.
        days = [r[0] for r in log.select(utc_date(F.col("logged_at"), session_zone).alias("d"))
                                  .distinct().collect()]
        seen = existing.where(F.col("log_date").isin(days)).select("log_id", "log_date")
        lines = lines.join(seen, ["log_id", "log_date"], "left_anti")
    # Range partitioning by day and id splits a busy day over many tasks while each
    # task writes to few day folders.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartitionByRange(partitions, "log_date", "log_id")
          .write.mode("append").partitionBy("log_date").parquet(table_path))
    return spark.read.parquet(table_path).select(*LOG_COLUMNS, "log_date")
