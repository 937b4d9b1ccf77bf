"""Constraint checks as DataFrame operators: each returns the rows that break a rule.

They work on any table and use the same expressions as the spec-driven load. A
``CHECK``-style rule fails only when its condition is false, so NULL inputs pass;
the NULL rules themselves are :func:`check_not_null`, :func:`check_primary_key`
(NULL keys) and :func:`check_foreign_key` (which ignores NULL links, like SQL).
Key checks aggregate map-side before they shuffle, then join the offending values
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import keys as K
from . import rules as R


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``, once per NULL column (``column_name`` added)."""
    items = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    missing = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select("*", F.explode(missing).alias("column_name"))


def check_length(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows whose ``column`` holds more than ``limit`` characters."""
    return df.where(F.char_length(column) > F.lit(limit))


def check_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL ``column`` does not match ``pattern`` as a whole."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(R.whole_match(pattern)))


def check_domain(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL ``column`` is not one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def check_range(df: DataFrame, column: str, lower=None, upper=None, lower_inclusive: bool = True,
                upper_inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL ``column`` is outside ``[lower, upper]`` (ends open or closed)."""
    col = F.col(column)
    out = F.lit(False)
    if lower is not None:
        out = out | (col < F.lit(lower) if lower_inclusive else col <= F.lit(lower))
    if upper is not None:
        out = out | (col > F.lit(upper) if upper_inclusive else col >= F.lit(upper))
    return df.where(col.isNotNull() & out)


def check_soft_delete(df: DataFrame, flag: str, deleted: str,
                      deleted_failed: Column | None = None) -> DataFrame:
    """Rows active with a deletion time, or inactive without one; NULL flags pass."""
    failed = deleted_failed if deleted_failed is not None else F.lit(False)
    return df.where(R.soft_delete_broken(F.col(flag), F.col(deleted), failed))


def check_line_total(df: DataFrame, quantity: str = "quantity", unit_price: str = "unit_price",
                     line_total: str = "line_total") -> DataFrame:
    """Rows whose line total is not positive or not exactly unit price times quantity."""
    return df.where(R.line_total_broken(F.col(quantity), F.col(unit_price), F.col(line_total)))


def check_status_reason(df: DataFrame, closing, reasons, status: str = "status",
                        reason: str = "reason") -> DataFrame:
    """Rows with a reason on a non-closing status, or a closing status with a wrong reason."""
    return df.where(R.status_reason_broken(F.col(status), F.col(reason), tuple(closing), tuple(reasons)))


def check_unique(df: DataFrame, column: str | Column) -> DataFrame:
    """Rows whose non-NULL value is held by another row too (``occurrences`` added)."""
    keyed = df.withColumn("_key", _col(column))
    dups = K.duplicated_values(keyed, "_key", "_key")
    return keyed.join(dups, "_key").drop("_key")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    return check_unique(df, key).unionByName(
        df.where(F.col(key).isNull()).withColumn("occurrences", F.lit(None).cast("bigint")))


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key."""
    keys = parent.select(F.col(parent_key or column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def violation_counts(checks: dict[str, DataFrame]) -> DataFrame:
    """Rows per named check, for a quick report over several checks."""
    frames = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("rule"), "violations")
              for name, df in checks.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
