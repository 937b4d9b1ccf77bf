"""Casting and cleaning expressions on hand-written texts, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stagehand.functions import clean as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    assert _one(spark, C.clean_trim, ["  a b  ", "\ta\t", None]) == ["a b", "\ta\t", None]


def test_blank_to_null(spark):
    assert _one(spark, C.blank_to_null, ["", "   ", " x ", None]) == [None, None, "x", None]


def test_decimal_rounds_half_away_from_zero(spark):
    got = _one(spark, lambda c: C.cast_decimal(c, 10, 2),
               ["0.005", "0.004", "-0.005", " 12.5 ", "abc", "123456789.12", None])
    assert got == [Decimal("0.01"), Decimal("0.00"), Decimal("-0.01"), Decimal("12.50"),
                   None, None, None]


def test_discount_scale_three(spark):
    got = _one(spark, lambda c: C.cast_decimal(c, 4, 3), ["0.250", "1.000", "10", "0"])
    assert got == [Decimal("0.250"), Decimal("1.000"), None, Decimal("0.000")]


def test_integer_rejects_fractions_and_words(spark):
    assert _one(spark, C.cast_int, [" 1", "1  ", "n/a", "1.5", "0", None]) == [1, 1, None, None, 0, None]


def test_timestamp_forms(spark):
    got = _one(spark, C.cast_timestamp, [
        "2024-01-04 14:59:08-04", "2024-01-01 10:13:04Z", "2024-01-02T02:21:52",
        "2024-01-03 11:45:25.041623", "01/05/2025", "2024", "2024-02-31 00:00:00", None])
    assert got == [dt.datetime(2024, 1, 4, 14, 59, 8), dt.datetime(2024, 1, 1, 10, 13, 4),
                   dt.datetime(2024, 1, 2, 2, 21, 52), dt.datetime(2024, 1, 3, 11, 45, 25, 41623),
                   None, None, None, None]


def test_named_zones_are_ignored_and_half_days_refused(spark):
    got = _one(spark, C.cast_timestamp, [
        "2024-01-04 14:59:08 UTC", "2024-01-04 14:59:08 Europe/Madrid", "2024-01-04 02:59:08 PM"])
    assert got == [dt.datetime(2024, 1, 4, 14, 59, 8)] * 2 + [None]


def test_instant_reads_wall_time_as_utc(spark):
    df = spark.createDataFrame([("2024-01-04 14:59:08-04",)], "v string")
    got = df.select(F.date_format(C.cast_instant(F.col("v"), "UTC", "UTC"),
                                  "yyyy-MM-dd HH:mm:ss").alias("t")).first()[0]
    assert got == "2024-01-04 14:59:08"


def test_boolean_words(spark):
    words = ["t", "TRUE", "yes", " y", "on", "1", "tr", "f", "false", "no", "N", "off", "of",
             "0", "2", "o", "maybe", None]
    assert _one(spark, C.cast_bool, words) == [True] * 7 + [False] * 7 + [None] * 4


def test_integer_flag(spark):
    assert _one(spark, C.cast_int_bool, ["1", " 1", "0", "2", "true", None]) == [True, True, False, True, None, None]


def test_deletion_blank_is_missing_not_failed(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("2025-01-01 00:00:00",), ("soon",)], "v string")
    rows = df.select(C.cast_deletion(F.col("v")).alias("t"),
                     C.failed(C.blank_to_null(F.col("v")), C.cast_deletion(F.col("v"))).alias("bad")).collect()
    assert [r["bad"] for r in rows] == [False, False, False, False, True]


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, discount_rate decimal(4,3)")
    out = C.apply_defaults(df, {"discount_rate": C.decimal_lit("0.000"), "is_active": F.lit(True)})
    row = out.first()
    assert row["discount_rate"] is None and row["is_active"] is True
    assert spark.range(1).select(C.decimal_lit("0.01")).first()[0] == Decimal("0.01")
