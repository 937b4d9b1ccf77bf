"""Comparison helpers: DataFrames and DuckDB results as multisets of plain values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

EXPORTS = ["raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments",
           "raw_status_history", "raw_order_audit", "statement_log"]


def plain(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else format(value.normalize(), "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(tuple(plain(v) for v in row) for row in con.execute(sql).fetchall())
