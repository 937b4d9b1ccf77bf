"""Row rules of a table spec, evaluated in one projection.

:func:`assess_rows` turns staged text rows into typed rows and attaches

* ``_stage``: why the row is dropped before rules apply (``null_parent``,
  ``bad_amount``, ``orphan``, ``nonpositive_amount``), NULL for a checked row;
* ``_breaks``: an array of ``struct(rule, column, value)``, one per broken row rule.

A rule fails only when its condition is false; a NULL condition passes, as in a
SQL ``CHECK``. Casts never throw, so a bad value in a dropped row cannot stop the
job; the failed cast is recorded as a ``cast`` break instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean as C
from ..model import BY_NAME
from ..spec import (BLANK_NULL, BOOL_WORD, DECIMAL, DELETION, INSTANT, INT, INT_FLAG, KEY,
                    LOWER, TEXT, TIMESTAMP, TRIM, UPPER, ColumnSpec, TableSpec)

BREAK_TYPE = "array<struct<rule:string,column:string,value:string>>"

NULL_PARENT = "null_parent"
BAD_AMOUNT = "bad_amount"
ORPHAN = "orphan"
NONPOSITIVE_AMOUNT = "nonpositive_amount"
RULE_BREAK = "rule_break"
DUPLICATE_PHONE = "duplicate_phone"
LOADED = "loaded"

# Outcomes that remove a row before its rules are checked.
SILENT_DROPS = (NULL_PARENT, ORPHAN, NONPOSITIVE_AMOUNT)


def whole_match(pattern: str) -> str:
    """A pattern anchored at the very end: Java's ``$`` also matches before a final newline."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern


def raw_name(name: str) -> str:
    return f"_raw_{name}"


def typed_value(column: ColumnSpec, raw: Column, session_zone: str) -> Column:
    """The cleaned (text) or cast (typed) value of one column."""
    kind, clean = column.kind, column.clean
    if kind == KEY:
        return raw
    if kind == TEXT:
        if clean == TRIM:
            return C.clean_trim(raw)
        if clean == LOWER:
            return C.clean_lower(raw)
        if clean == UPPER:
            return C.clean_upper(raw)
        if clean == BLANK_NULL:
            return C.blank_to_null(raw)
        return raw
    if kind == INT:
        return C.cast_int(raw)
    if kind == INT_FLAG:
        return C.cast_int_bool(raw)
    if kind == BOOL_WORD:
        return C.cast_bool(raw)
    if kind == DECIMAL:
        return C.cast_decimal(raw, column.precision, column.scale)
    if kind == TIMESTAMP:
        return C.cast_timestamp(raw)
    if kind == INSTANT:
        return C.cast_instant(raw, "UTC", session_zone)
    if kind == DELETION:
        return C.cast_deletion(raw)
    raise ValueError(kind)


def cast_input(column: ColumnSpec, raw: Column) -> Column:
    """The text a cast reads: blank deletion times count as missing, not as failures."""
    return C.blank_to_null(raw) if column.kind == DELETION else raw


def cast_failed(column: ColumnSpec, raw: Column, typed: Column) -> Column:
    return cast_input(column, raw).isNotNull() & typed.isNull()


def _break(cond: Column, rule: str, column: str | None, value: Column | None = None) -> Column:
    value = value if value is not None else F.lit(None).cast("string")
    item = F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column"),
                    value.cast("string").alias("value"))
    return F.when(cond, item)


def _bound_broken(typed: Column, column: ColumnSpec) -> Column:
    checks = []
    if column.lower is not None:
        lim = F.lit(column.lower.limit)
        checks.append(typed < lim if column.lower.inclusive else typed <= lim)
    if column.upper is not None:
        lim = F.lit(column.upper.limit)
        checks.append(typed > lim if column.upper.inclusive else typed >= lim)
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return typed.isNotNull() & out


def soft_delete_broken(flag: Column, deletion: Column, deletion_failed: Column) -> Column:
    """Active exactly when the deletion time is NULL; unreadable inputs are skipped."""
    disagree = (flag & deletion.isNotNull()) | (~flag & deletion.isNull())
    return flag.isNotNull() & ~deletion_failed & disagree


def line_total_expected(quantity: Column, unit_price: Column) -> Column:
    return (unit_price * quantity).cast("decimal(21,2)")


def line_total_broken(quantity: Column, unit_price: Column, line_total: Column) -> Column:
    """Positive and exactly unit price times quantity; rows with a NULL input are skipped."""
    present = quantity.isNotNull() & unit_price.isNotNull() & line_total.isNotNull()
    wrong = (line_total <= F.lit(0)) | (line_total != line_total_expected(quantity, unit_price))
    return present & wrong


def status_reason_broken(status: Column, reason: Column, closing: tuple[str, ...],
                         reasons: tuple[str, ...]) -> Column:
    """A reason only on a closing status, and then one of the listed reasons.

    A missing status is not a closing one, so it carries no reason either.
    """
    closed = F.coalesce(status.isin(*closing), F.lit(False))
    return reason.isNotNull() & ~(closed & reason.isin(*reasons))


def row_break_items(spec: TableSpec) -> list[Column]:
    """One conditional break per rule of the spec, over ``_raw_*`` and typed columns."""
    items: list[Column] = []
    for column in spec.columns:
        raw = F.col(raw_name(column.name))
        typed = F.col(column.name)
        if column.is_cast:
            items.append(_break(cast_failed(column, raw, typed), "cast", column.name, raw))
        if column.required:
            items.append(_break(raw.isNull(), "not_null", column.name))
        if column.max_length is not None:
            items.append(_break(F.char_length(typed) > F.lit(column.max_length), "length",
                                column.name, F.char_length(typed)))
        if column.pattern is not None:
            items.append(_break(typed.isNotNull() & ~typed.rlike(whole_match(column.pattern)),
                                "pattern", column.name, typed))
        if column.domain is not None:
            items.append(_break(typed.isNotNull() & ~typed.isin(*column.domain), "domain",
                                column.name, typed))
        if column.lower is not None or column.upper is not None:
            items.append(_break(_bound_broken(typed, column), "range", column.name, typed))
    if spec.soft_delete:
        flag, deletion = spec.soft_delete
        dcol = spec.column(deletion)
        failed = cast_failed(dcol, F.col(raw_name(deletion)), F.col(deletion))
        items.append(_break(soft_delete_broken(F.col(flag), F.col(deletion), failed),
                            "soft_delete", None))
    if spec.line_total:
        items.append(_break(line_total_broken(F.col("quantity"), F.col("unit_price"),
                                              F.col("line_total")), "line_total", None))
    if spec.status_reason:
        items.append(_break(status_reason_broken(F.col("status"), F.col("reason"),
                                                 spec.closing_statuses, spec.status_reason),
                            "status_reason", None))
    if spec.reference:
        ref_col, _ = spec.reference
        items.append(_break(F.col(ref_col).isNotNull() & F.col("_ref_ok").isNull(),
                            "foreign_key", ref_col, F.col(ref_col)))
    return items


def keys_of(parent: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
    """Key values of a loaded parent, as a join side with a presence flag.

    A loaded table keeps one row per key (its primary-key rule), so the side needs
    no de-duplication and the join cannot multiply child rows.
    """
    return parent.select(F.col(key).alias(alias), F.lit(True).alias(flag))


def flag_present(df: DataFrame, column: str, keys: DataFrame, flag: str,
                 written: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Add ``flag``: true where ``column`` is among ``keys`` (from :func:`keys_of`), else NULL.

    ``written`` may write the values that are missing from ``keys`` and return the written
    table. They are found from the column alone and are usually few, so they can be sent to
    the rows, and the rows, with all their columns, are not shuffled to meet every key.
    """
    if written is None:
        return df.join(keys, column, "left")
    missing = written(df.select(column).where(F.col(column).isNotNull()).distinct().join(keys, column, "left_anti"), column)
    present = F.when(F.col(column).isNotNull() & F.col("_missing").isNull(), F.lit(True))
    return (df.join(missing.select(column, F.lit(True).alias("_missing")), column, "left")
            .withColumn(flag, present).drop("_missing"))


def type_rows(spec: TableSpec, staged: DataFrame, session_zone: str = "UTC",
              keep: list[str] | None = None) -> DataFrame:
    """Raw text as ``_raw_<name>`` next to the cleaned or cast value under ``<name>``."""
    raw_cols = [F.col(c).alias(raw_name(c)) for c in spec.column_names]
    extras = [F.col(c) for c in spec.extra_export_columns] + [F.col(c) for c in (keep or [])]
    df = staged.select(*raw_cols, *extras)
    typed = [typed_value(c, F.col(raw_name(c.name)), session_zone).alias(c.name)
             for c in spec.columns]
    return df.select("*", *typed)


def assess_rows(spec: TableSpec, staged: DataFrame, parent: DataFrame | None = None,
                reference: DataFrame | None = None, session_zone: str = "UTC",
                written: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Type every staged row and attach its drop stage and row-rule breaks.

    ``parent`` holds the loaded parent rows (orphans drop silently); ``reference``
    the loaded rows a column must point to (an unknown value breaks a rule).
    ``written`` may write the missing keys of both, as in :func:`flag_present`.
    """
    df = staged
    if spec.parent is not None:
        if parent is None:
            raise ValueError(f"{spec.name} needs its loaded parent table")
        col, parent_table = spec.parent
        pkey = BY_NAME[parent_table].key
        df = flag_present(df, col, keys_of(parent, pkey, col, "_parent_ok"), "_parent_ok", written)
    if spec.reference is not None:
        if reference is None:
            raise ValueError(f"{spec.name} needs its referenced table")
        col, ref_table = spec.reference
        rkey = BY_NAME[ref_table].key
        df = flag_present(df, col, keys_of(reference, rkey, col, "_ref_ok"), "_ref_ok", written)

    df = type_rows(spec, df, session_zone,
                   keep=[f for f in ("_parent_ok", "_ref_ok") if f in df.columns])

    stage = F.lit(None).cast("string")
    if spec.parent is not None:
        pcol = F.col(spec.parent[0])
        conds = [(pcol.isNull(), NULL_PARENT)]
        if spec.positive_amount:
            acol = spec.column(spec.positive_amount)
            conds.append((cast_failed(acol, F.col(raw_name(acol.name)), F.col(acol.name)),
                          BAD_AMOUNT))
        conds.append((F.col("_parent_ok").isNull(), ORPHAN))
        if spec.positive_amount:
            amount = F.col(spec.positive_amount)
            conds.append((amount.isNull() | (amount <= F.lit(0)), NONPOSITIVE_AMOUNT))
        expr = None
        for cond, label in conds:
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        stage = expr
    breaks = F.filter(F.array(*row_break_items(spec)), lambda x: x.isNotNull())
    kept = [c for c in df.columns if c not in ("_parent_ok", "_ref_ok")]
    return df.select(*kept, stage.alias("_stage"), breaks.alias("_breaks"),
                     F.col(spec.key).alias("_row_id"))


def raw_struct(spec: TableSpec) -> Column:
    """The staged row as it arrived, for quarantine and reconciliation output."""
    names = spec.export_columns
    return F.struct(*[F.col(raw_name(n) if n in spec.column_names else n).alias(n)
                      for n in names])
