"""How orders move through their statuses, and which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import CLOSING_STATUSES, HISTORY_STATUSES, ORDER_STATUS_HISTORY
from ..operators import rules as R
from ..operators.medians import exact_median
from .load import OrderLoad, loaded_rows, settle

#: The way of an order that is neither cancelled nor refunded.
PROGRESS = [status for status in HISTORY_STATUSES if status not in CLOSING_STATUSES]

def in_time():
    """The entries of an order as they follow each other."""
    return Window.partitionBy("order_id").orderBy("changed_at", "status_history_id")


def status_transition_times(ld: OrderLoad) -> DataFrame:
    """Per status and the one directly after it: how often, median and longest time in hours."""
    micros = F.unix_micros("changed_at")
    steps = (ld.loaded("order_status_history")
               .select("status", F.lead("status").over(in_time()).alias("next_status"),
                       ((F.lead(micros).over(in_time()) - micros) / 3_600_000_000).alias("hours"))
               .where(F.col("next_status").isNotNull()))
    keys = ["status", "next_status"]
    totals = steps.groupBy(*keys).agg(F.count("*").alias("transitions"), F.max("hours").alias("longest_hours"))
    return (totals.join(exact_median(steps, keys, "hours"), keys)
                  .select(*keys, "transitions", F.col("median").alias("median_hours"), "longest_hours"))


def status_sequence_violations(ld: OrderLoad, corrections: DataFrame) -> DataFrame:
    """Status entries that step backwards or that change an order after it was closed.

    ``corrections`` are staged entries added to the history later; the rules of the load
    apply to both together.
    """
    spec = ORDER_STATUS_HISTORY
    staged = ld.staged[spec.name].select(*spec.column_names).unionByName(corrections.select(*spec.column_names))
    entries = loaded_rows(spec, settle(spec, R.assess_rows(spec, staged, ld.loaded("orders"), session_zone=ld.zone)))
    before = in_time().rowsBetween(Window.unboundedPreceding, -1)
    marked = entries.select("*", F.lag("status").over(in_time()).alias("previous_status"),
                            F.max(F.col("status").isin(*CLOSING_STATUSES)).over(before).alias("closed"))
    step, previous = (F.array_position(F.lit(PROGRESS), F.col(c)) for c in ("status", "previous_status"))
    violation = (F.when(F.col("closed") & (F.col("status") != F.col("previous_status")), "after_closing")
                  .when((step > 0) & (step < previous), "backwards"))
    return (marked.withColumn("violation", violation).where(F.col("violation").isNotNull())
                  .select("status_history_id", "order_id", "previous_status", "status", "changed_at", "violation"))


def products_bought_together(ld: OrderLoad, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold both of, with their lift.

    Only products of one order are paired, so the work grows with orders and the square
    of an order's length, not with the catalog.
    """
    held = ld.loaded("order_items").select("order_id", "product_id").distinct()
    per_product = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (held.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
              .where(F.col("orders") >= min_orders))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    all_orders = held.agg(F.countDistinct("order_id")).scalar()
    lift = F.col("orders") * all_orders / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
