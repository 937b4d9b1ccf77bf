"""Declarative table specs: one description drives staging, typing and every rule.

A :class:`TableSpec` lists a table's columns in export order, how each is cleaned and
typed, and the rules its rows must keep. The load, the violation reports, the
reconciliation and the quarantine all read the same spec, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Column kinds: how raw text becomes a typed value.
KEY = "key"              # 64-bit integer key, exported as a number
TEXT = "text"            # text, cleaned but not cast
INT = "int"              # 32-bit integer text
INT_FLAG = "int_flag"    # integer text, non-zero is true
BOOL_WORD = "bool_word"  # boolean words
DECIMAL = "decimal"      # decimal text, rounded half away from zero
TIMESTAMP = "timestamp"  # wall-clock timestamp text
INSTANT = "instant"      # wall-clock timestamp text read in a zone
DELETION = "deletion"    # blank is NULL, else a wall-clock timestamp

# Cleaning steps for text columns.
TRIM = "trim"
LOWER = "lower"
UPPER = "upper"
BLANK_NULL = "blank_null"

# As a column's default: the time at which the load started.
RUN_START = "run_start"

CAST_KINDS = (INT, INT_FLAG, BOOL_WORD, DECIMAL, TIMESTAMP, INSTANT, DELETION)


@dataclass(frozen=True)
class Bound:
    """A numeric bound: value > limit (or >= when inclusive), or < / <= for upper."""
    limit: Decimal
    inclusive: bool


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str = TEXT
    clean: str | None = None
    required: bool = True
    max_length: int | None = None
    pattern: str | None = None
    domain: tuple[str, ...] | None = None
    precision: int | None = None
    scale: int | None = None
    lower: Bound | None = None
    upper: Bound | None = None

    @property
    def is_cast(self) -> bool:
        return self.kind in CAST_KINDS

    @property
    def spark_type(self) -> str:
        return {
            KEY: "bigint", TEXT: "string", INT: "int", INT_FLAG: "boolean",
            BOOL_WORD: "boolean", DECIMAL: f"decimal({self.precision},{self.scale})",
            TIMESTAMP: "timestamp_ntz", INSTANT: "timestamp", DELETION: "timestamp_ntz",
        }[self.kind]


@dataclass(frozen=True)
class TableSpec:
    """A core table: columns in export order plus its table-level rules."""
    name: str
    export: str
    columns: tuple[ColumnSpec, ...]
    key: str
    parent: tuple[str, str] | None = None          # (column, parent table): orphans drop
    reference: tuple[str, str] | None = None       # (column, table): unknown is a rule break
    unique: tuple[str, ...] = ()
    first_wins: tuple[str, str] | None = None      # (column, order column) per value
    soft_delete: tuple[str, str] | None = None     # (flag column, deletion column)
    line_total: bool = False
    status_reason: tuple[str, ...] | None = None   # allowed reasons for closing statuses
    closing_statuses: tuple[str, ...] = ()
    positive_amount: str | None = None             # non-positive amounts drop silently
    extra_export_columns: tuple[str, ...] = ()     # export-only columns, e.g. a row position
    defaults: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def export_columns(self) -> list[str]:
        return self.column_names + list(self.extra_export_columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def staging_schema(self, extra_columns: list[str] | None = None) -> str:
        """DDL of the all-text staging table: keys stay integers, the rest is text.

        ``extra_columns`` are the export-only columns to include, by default all of them.
        """
        parts = []
        for c in self.columns:
            parts.append(f"`{c.name}` {'bigint' if c.kind == KEY else 'string'}")
        for extra in self.extra_export_columns if extra_columns is None else extra_columns:
            parts.append(f"`{extra}` bigint")
        return ", ".join(parts)

    def core_schema(self) -> str:
        return ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)
