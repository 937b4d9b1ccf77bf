"""Status steps, products of one order and exact medians on small worked rows."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from stagehand.model import ORDER_STATUS_HISTORY
from stagehand.operators.medians import exact_median
from stagehand.plans import order_patterns as P


def test_median_equals_the_exact_one(spark):
    # One group holds nine tenths of the rows; others are small, of odd and even size, or have ties.
    group = F.when(F.col("id") % 10 > 0, 0).otherwise(1 + F.col("id") % 70)
    value = F.when(group == 1, 7).otherwise(F.pmod(F.xxhash64("id"), F.lit(100_000)))
    rows = spark.range(60_001).select(group.alias("k"), value.alias("v")).union(
        spark.createDataFrame([(100, 1), (100, 4), (101, 5), (102, None)], "k bigint, v bigint"))
    want = {r[0]: r[1] for r in rows.where("v is not null").groupBy("k").agg(F.median("v")).collect()}
    assert {r["k"]: r["median"] for r in exact_median(rows, ["k"], "v").collect()} == want


def test_transition_times(spark):
    rows = [(1, 1, "created", 0), (2, 1, "paid", 1), (3, 1, "packed", 3), (4, 2, "created", 0), (5, 2, "paid", 2),
            (6, 3, "paid", 0)]
    history = spark.createDataFrame(rows, "status_history_id bigint, order_id bigint, status string, hour bigint").select(
        "*", F.timestamp_seconds(F.col("hour") * 3600).alias("changed_at"))
    got = P.status_transition_times(SimpleNamespace(loaded=lambda name: history)).collect()
    assert {tuple(r) for r in got} == {("created", "paid", 2, 1.5, 2.0), ("paid", "packed", 1, 2.0, 2.0)}


def test_steps_backwards_and_after_closing(spark):
    def entries(*rows):
        return spark.createDataFrame([(i, order, status, f"2025-01-01 0{hour}:00:00", "ops", None)
                                      for i, order, status, hour in rows], ORDER_STATUS_HISTORY.staging_schema())
    history = entries((1, 1, "created", 0), (2, 1, "Shipped", 1), (3, 1, "cancelled", 3), (6, 2, "delivered", 1),
                      (7, 2, "refunded", 2), (8, 2, "refunded", 3))
    corrections = entries((4, 1, "paid", 2), (5, 1, "refunded", 4), (9, 9, "paid", 1))
    orders = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    ld = SimpleNamespace(staged={"order_status_history": history}, loaded=lambda name: orders, zone="UTC")
    got = {(r["status_history_id"], r["previous_status"], r["violation"])
           for r in P.status_sequence_violations(ld, corrections).collect()}
    assert got == {(4, "shipped", "backwards"), (5, "cancelled", "after_closing")}


def test_products_of_the_same_orders(spark):
    items = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (3, 3), (4, 4)],
                                  "order_id bigint, product_id bigint")
    ld = SimpleNamespace(loaded=lambda name: items)
    assert [tuple(r) for r in P.products_bought_together(ld).collect()] == [(1, 2, 2, 3, 2, 8 / 6)]
    assert P.products_bought_together(ld, min_orders=1).count() == 2
