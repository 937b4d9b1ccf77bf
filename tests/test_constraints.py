"""Generic constraint checks on a small made-up table with odd rows."""

from __future__ import annotations

from decimal import Decimal

from stagehand.operators import constraints as K


def _rows(spark):
    return spark.createDataFrame([
        (1, "A@x.io", "retail", Decimal("5.00"), 2, Decimal("10.00"), True, None, "paid", None),
        (2, "bad mail", "gold", Decimal("-1.00"), 1, Decimal("-1.00"), False, None, "cancelled", "fraud"),
        (2, None, None, None, None, None, None, None, "cancelled", None),
        (4, "d@x.io", "vip", Decimal("1.00"), 3, Decimal("3.01"), True, "2025-01-01", "paid", "return"),
    ], "id bigint, email string, segment string, price decimal(10,2), qty int, total decimal(10,2), "
       "active boolean, deleted string, status string, reason string")


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_row_checks(spark):
    df = _rows(spark)
    assert [(r["id"], r["column_name"]) for r in K.check_not_null(df, ["email", "segment"]).collect()] == \
        [(2, "email"), (2, "segment")]
    assert _ids(K.check_length(df, "email", 6)) == [2]
    assert _ids(K.check_pattern(df, "email", r"^[a-zA-Z]+@[a-z.]+$")) == [2]
    assert _ids(K.check_domain(df, "segment", ["retail", "vip"])) == [2]
    assert _ids(K.check_range(df, "price", lower=0, lower_inclusive=False)) == [2]
    assert _ids(K.check_soft_delete(df, "active", "deleted")) == [2, 4]
    assert _ids(K.check_line_total(df, "qty", "price", "total")) == [2, 4]
    assert _ids(K.check_status_reason(df, ["cancelled"], ["fraud_check"])) == [2, 4]


def test_key_checks(spark):
    df = _rows(spark)
    assert _ids(K.check_primary_key(df, "id")) == [2, 2]
    parents = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert _ids(K.check_foreign_key(df, parents, "id")) == [4]
    counts = {r["rule"]: r["violations"] for r in K.violation_counts(
        {"pk": K.check_primary_key(df, "id"), "fk": K.check_foreign_key(df, parents, "id")}).collect()}
    assert counts == {"pk": 2, "fk": 1}
