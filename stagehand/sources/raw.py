"""Reading the raw exports of the order database.

Each export is one Parquet file ``<folder>/<export>.parquet`` whose columns are
the declared export columns in order: integer keys, everything else text exactly
as exported. The reader checks the column list before anything runs and selects
the columns in declared order, so the scan reads only what a plan needs. A column may be
absent if the core declares a default for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import apply_defaults
from ..model import BY_NAME, TABLES
from ..spec import RUN_START, TableSpec


class ExportShapeError(ValueError):
    """An export's columns differ from its declared column list."""


def export_path(source_dir: str, spec: TableSpec) -> str:
    return f"{source_dir.rstrip('/')}/{spec.export}.parquet"


def default_text(value, started_at: dt.datetime) -> str:
    """A declared default as an export would write it; times are wall-clock times in UTC."""
    if value == RUN_START:
        return started_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value).lower()


def absent_defaults(spec: TableSpec, df: DataFrame) -> list[str]:
    """Columns that an export lacks and the core declares a default for."""
    return [name for name in spec.column_names if name in spec.defaults and name not in df.columns]


def complete_export(spec: TableSpec, df: DataFrame, started_at: dt.datetime | None = None) -> DataFrame:
    """``df`` with its declared columns in export order.

    An absent column takes its declared default on every row, ``started_at`` (now, if not
    given) where that is the time of the run. A NULL in a column that is there stays NULL.
    Any other difference from the declared columns is refused.
    """
    absent = absent_defaults(spec, df)
    expected = [name for name in spec.export_columns if name not in absent]
    if df.columns != expected:
        raise ExportShapeError(
            f"{spec.export}: columns {df.columns} differ from the declared {spec.export_columns}")
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    filled = apply_defaults(df, {name: F.lit(default_text(spec.defaults[name], started_at)) for name in absent})
    return filled.select(*spec.export_columns)


def read_export(spark: SparkSession, source_dir: str, spec: TableSpec | str,
                started_at: dt.datetime | None = None) -> DataFrame:
    """One raw export with its declared columns, in export order."""
    spec = BY_NAME[spec] if isinstance(spec, str) else spec
    return complete_export(spec, spark.read.parquet(export_path(source_dir, spec)), started_at)


def read_files(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven exports with whatever columns their files have."""
    return {spec.name: spark.read.parquet(export_path(source_dir, spec)) for spec in TABLES}


def read_exports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven exports, keyed by core table name."""
    started_at = dt.datetime.now(dt.timezone.utc)
    return {spec.name: read_export(spark, source_dir, spec, started_at) for spec in TABLES}


def read_statement_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The database server's statement log as shipped (resent copies included)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/statement_log.parquet")
