"""Lookup, reconciliation and integrity queries over the staged and core tables.

Each function takes an :class:`~stagehand.plans.load.OrderLoad` (which holds the
staged frames and builds the core tables lazily) plus the query's parameters, and
returns an unordered DataFrame. Parameters are bound as literal values, never
spliced into SQL text.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean as C
from ..model import CLOSING_STATUSES
from ..operators import relational as Rel
from ..operators import rules as R
from .load import OrderLoad


def _quote_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


# ---------------------------------------------------------------- lookups over core

def large_lines(ld: OrderLoad, threshold=Decimal("1000")) -> DataFrame:
    """Order lines whose line total is strictly above ``threshold``; one row per line."""
    items = ld.loaded("order_items")
    return items.where(F.col("line_total") > C.decimal_lit(threshold)).select("order_id", "line_total")


def orders_by_status_channel(ld: OrderLoad, status: str = "paid",
                             channel: str = "mobile") -> DataFrame:
    """Orders with the given current status placed through the given channel."""
    orders = ld.loaded("orders")
    return (orders.where((F.col("current_status") == F.lit(status))
                         & (F.col("channel") == F.lit(channel)))
                  .select("order_id", "channel", "current_status"))


def delivered_with_approved_payment(ld: OrderLoad) -> DataFrame:
    """Every pair of a delivered status entry and an approved payment of the same order."""
    history = ld.loaded("order_status_history").where(F.col("status") == "delivered")
    payments = (ld.loaded("payments").where(F.col("payment_status") == "approved")
                  .select("order_id", "payment_status"))
    return (history.join(payments, "order_id")
                   .select("status_history_id", "order_id", "status", "payment_status"))


def products_by_brand(ld: OrderLoad, brand: str = "Nova") -> DataFrame:
    """Products of one brand, compared exactly and case-sensitively."""
    return (ld.loaded("products").where(F.col("brand") == F.lit(brand))
              .select("product_id", "product_name", "brand"))


def customers_by_carrier(ld: OrderLoad, prefix: str = "+59596") -> DataFrame:
    """Customers whose phone is the carrier prefix followed by exactly seven digits."""
    pattern = "^" + _quote_regex(prefix) + r"[0-9]{7}$"
    return Rel.filter_regex(ld.loaded("customers"), "phone", pattern).select("full_name", "phone")


def orders_by_city(ld: OrderLoad, city: str = "Ciudad del Este") -> DataFrame:
    """Orders of customers whose stored city equals ``city`` exactly."""
    customers = (ld.loaded("customers").where(F.col("city") == F.lit(city))
                   .select("customer_id", "city"))
    return ld.loaded("orders").join(customers, "customer_id").select("order_id", "customer_id", "city")


def customers_created_before(ld: OrderLoad, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Customers created strictly before a wall-clock cutoff (no zone on either side)."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    return ld.loaded("customers").where(F.col("created_at") < limit).select("full_name", "created_at")


def discount_mismatch(ld: OrderLoad, tolerance=Decimal("0.01")) -> DataFrame:
    """Lines whose discounted price is off list price x (1 - discount) by more than ``tolerance``.

    Exact decimal arithmetic; a difference equal to the tolerance is not listed.
    """
    products = ld.loaded("products").select("product_id", F.col("unit_price").alias("list_price"))
    items = ld.loaded("order_items")
    diff = F.abs(F.col("unit_price") - F.col("list_price") * (F.lit(Decimal(1)) - F.col("discount_rate")))
    return (Rel.join_residual(items, products, "product_id", diff > C.decimal_lit(tolerance))
              .select("order_item_id", "product_id", "list_price", "discount_rate", "unit_price"))


def small_payments_by_city(ld: OrderLoad, limit=Decimal("50"), status: str = "approved",
                           city: str = "Luque") -> DataFrame:
    """Payments of a status below ``limit`` on orders of customers from one city."""
    payments = (ld.loaded("payments")
                  .where((F.col("amount") < C.decimal_lit(limit)) & (F.col("payment_status") == F.lit(status)))
                  .select("payment_id", "order_id", "amount"))
    customers = ld.loaded("customers").where(F.col("city") == F.lit(city)).select("customer_id")
    orders = ld.loaded("orders").select("order_id", "customer_id").join(customers, "customer_id")
    return payments.join(orders, "order_id").select("payment_id", "customer_id", "amount")


def customer_by_email(ld: OrderLoad, email: str) -> DataFrame:
    """The core customer whose e-mail equals ``email`` trimmed and lower-cased.

    The parameter is only ever a value: quotes or SQL words in it match literally.
    """
    probe = C.normalize_email(F.lit(email))
    return ld.loaded("customers").where(F.col("email") == probe)


# --------------------------------------------------- reconciliation of staging and core

def rejected_customers(ld: OrderLoad) -> DataFrame:
    """Staged customers whose id is not in core, with the phone as staged.

    ``NOT IN`` semantics: a NULL id is listed only when no customer loaded at all.
    """
    return (Rel.anti_not_in(ld.staged["customers"], ld.loaded("customers"), "customer_id")
              .select("customer_id", "phone"))


def orphan_orders(ld: OrderLoad) -> DataFrame:
    """Staged orders whose customer id is NULL or not a core customer."""
    return (Rel.anti_left_null(ld.staged["orders"], ld.loaded("customers"), "customer_id")
              .select("order_id", "customer_id"))


def rejected_audits(ld: OrderLoad) -> DataFrame:
    """Staged audit rows whose id did not reach core, with raw old and new values."""
    return (Rel.anti_left_null(ld.staged["order_audit"], ld.loaded("order_audit"), "audit_id")
              .select("audit_id", "old_value", "new_value"))


def zero_payments(ld: OrderLoad, include_negative: bool = False) -> DataFrame:
    """Staged payments whose amount rounds to 0.00 (or below, optionally), orphans included."""
    amount = C.cast_decimal(F.col("amount"), 10, 2)
    cond = amount <= F.lit(0) if include_negative else amount == F.lit(0)
    return ld.staged["payments"].where(cond).select("payment_id", "amount")


# ------------------------------------------------------------------ integrity audits

def stale_order_status(ld: OrderLoad, statuses=("created",)) -> DataFrame:
    """Orders with an approved payment whose current status is still in ``statuses``."""
    approved = ld.loaded("payments").where(F.col("payment_status") == "approved")
    stale = ld.loaded("orders").where(F.col("current_status").isin(*statuses))
    return Rel.semi_parent_filter(stale, approved, "order_id").select("order_id", "current_status")


def unassigned_phones(ld: OrderLoad) -> DataFrame:
    """Core customers whose digit after +5959 is not one a carrier uses (6 to 9)."""
    return (Rel.filter_regex(ld.loaded("customers"), "phone", r"^\+5959[6-9][0-9]{7}$", negate=True)
              .select("customer_id", "full_name", "phone"))


def _soft_delete_audit(staged: DataFrame, key: str, flag: Column) -> DataFrame:
    deletion = C.cast_deletion(F.col("deleted_at"))
    failed = C.blank_to_null(F.col("deleted_at")).isNotNull() & deletion.isNull()
    typed = staged.select(F.col(key), flag.alias("is_active"), deletion.alias("deleted_at"),
                          failed.alias("_failed"))
    broken = R.soft_delete_broken(F.col("is_active"), F.col("deleted_at"), F.col("_failed"))
    return typed.where(broken).select(key, "is_active", "deleted_at")


def order_soft_delete_audit(ld: OrderLoad) -> DataFrame:
    """Staged orders (all rows) whose active flag disagrees with their deletion time."""
    return _soft_delete_audit(ld.staged["orders"], "order_id", C.cast_bool(F.col("is_active")))


def customer_soft_delete_audit(ld: OrderLoad) -> DataFrame:
    """Staged customers (all rows) whose active flag disagrees with their deletion time."""
    return _soft_delete_audit(ld.staged["customers"], "customer_id",
                              C.cast_int_bool(F.col("is_active")))


def missing_status_reason(ld: OrderLoad) -> DataFrame:
    """Cancelled or refunded status entries with no reason."""
    return (ld.loaded("order_status_history")
              .where(F.col("status").isin(*CLOSING_STATUSES) & F.col("reason").isNull())
              .select("status_history_id", "order_id", "status", "reason"))


def latest_status_mismatch(ld: OrderLoad) -> DataFrame:
    """Orders whose current status differs from the latest status in their history.

    The latest entry has the greatest ``changed_at``, ties to the greater id. It is
    found with a partial ``max`` over a struct, not a window over each order.
    """
    latest = (ld.loaded("order_status_history").groupBy("order_id")
                .agg(F.max(F.struct("changed_at", "status_history_id", "status")).alias("_l"))
                .select("order_id", F.col("_l.status").alias("latest_status"),
                        F.col("_l.changed_at").alias("latest_changed_at")))
    return (ld.loaded("orders").select("order_id", "current_status").join(latest, "order_id")
              .where(F.col("current_status") != F.col("latest_status"))
              .select("order_id", "current_status", "latest_status", "latest_changed_at"))



def order_payment_balance(ld: OrderLoad) -> DataFrame:
    """Core orders whose total differs from the sum of their approved payments.

    Payments are summed per order first (a partial aggregate), then joined to the
    orders; orders with no approved payment count as paid 0.00. Amounts compare as
    numbers, with no currency conversion.
    """
    paid = (ld.loaded("payments").where(F.col("payment_status") == "approved")
              .groupBy("order_id").agg(F.sum("amount").alias("approved_total")))
    orders = ld.loaded("orders").select("order_id", "customer_id", "order_total")
    joined = orders.join(paid, "order_id", "left").withColumn(
        "approved_total", F.coalesce(F.col("approved_total"), F.lit(Decimal("0.00"))).cast("decimal(20,2)"))
    balance = (F.col("order_total") - F.col("approved_total")).cast("decimal(21,2)")
    return (joined.withColumn("balance", balance).where(F.col("balance") != 0)
                  .select("order_id", "customer_id", "order_total", "approved_total", "balance"))


def product_margin_report(ld: OrderLoad) -> DataFrame:
    """Per core product: list price, cost, margin, and what its order lines show.

    Lines are aggregated per product first (a partial aggregate, so a product on a
    tenth of all lines is folded map-side), then joined to the products; products
    without lines report zero lines and units.
    """
    lines = (ld.loaded("order_items").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.count_if(F.col("discount_rate") > 0).alias("discounted_lines")))
    products = ld.loaded("products").select("product_id", "brand", "category", "unit_price", "unit_cost")
    joined = products.join(lines, "product_id", "left")
    return joined.select(
        "product_id", "brand", "category", "unit_price", "unit_cost",
        (F.col("unit_price") - F.col("unit_cost")).alias("margin"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), C.decimal_lit("0.00")).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.col("discounted_lines"), F.lit(0)).cast("bigint").alias("discounted_lines"))
