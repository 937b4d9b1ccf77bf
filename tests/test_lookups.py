"""Lookups and reconciliations on a small core with known answers. All rows are made up."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stagehand.model import TABLES
from stagehand.plans import reports
from stagehand.plans.load import OrderLoad


def customer(key, phone, city, position):
    return (key, f"Customer {key}", f"c{key}@example.com", phone, city, "retail", "2025-01-01 10:00:00", "1", "", position)


def order(key, customer_id, status="paid"):
    return (key, customer_id, "2025-02-01 09:00:00", "web", "pyg", status, "true", None, "20.00")


def item(key, price, discount, order_id=10):
    return (key, order_id, 5, "1", price, discount, price)


def payment(key, order_id, amount, status="approved"):
    return (key, order_id, "2025-02-01 09:05:00", "card", status, amount, "PYG")


ROWS = {
    "customers": [customer(1, "+595981000001", "Luque", 1), customer(2, "+595981000002", "Ciudad del Este", 2),
                  customer(3, " 0981 000003 ", "Luque", 3),       # a local phone is refused
                  customer(4, "+595981000001", "Luque", 4),       # its phone is taken
                  customer(5, "+595981000005", "luque", 5)],      # cities compare as stored
    "products": [(5, "SKU-AAAAAAAAAA", "Nova kettle A1", "home", "Nova", "10.00", "6.00", "2024-01-01 00:00:00", "t", None)],
    "orders": [order(10, 1), order(11, 2, "created"), order(12, 1, "created"), order(13, 4), order(14, None), order(15, 99),
               order(16, 5, "created"), order(17, 2, "Created ")],
    "order_items": [item(100, "9.00", "0.100"), item(101, "9.01", "0.100"), item(102, "9.02", "0.100"), item(103, "8.98", "0.100")],
    "payments": [payment(200, 10, "49.99"), payment(201, 10, "50.00"), payment(202, 10, "1.00", "pending"), payment(203, 11, "5.00"),
                 payment(204, 12, "5.00", "rejected"), payment(205, 16, "5.00"), payment(206, 17, "7.00"), payment(207, 17, "8.00")],
    "order_status_history": [(300, 10, "delivered", "2025-02-03 09:05:00", "ops", None), (301, 10, "paid", "2025-02-01 09:05:00", "ops", None),
                             (302, 12, "delivered", "2025-02-03 09:05:00", "ops", None), (303, 17, " DELIVERED", "2025-02-03 09:05:00", "ops", "")],
    "order_audit": [(400, 10, "notes", "aaaaaa", "BBBBBB", "2025-02-02 00:00:00", "ops"),
                    (401, 10, "notes", "AAAAAAA", "-", "2025-02-02 00:00:00", "ops"), (402, 13, "notes", None, "BBBBBB", "2025-02-02 00:00:00", "ops")],
}


@pytest.fixture(scope="module")
def core(spark, tmp_path_factory):
    staged = {s.name: spark.createDataFrame(ROWS[s.name], s.staging_schema()) for s in TABLES}
    return OrderLoad(spark, staged, store=str(tmp_path_factory.mktemp("core"))).materialize()


@pytest.mark.parametrize("report,rows", [
    (reports.delivered_with_approved_payment, [(300, 10, "delivered", "approved")] * 2 + [(303, 17, "delivered", "approved")] * 2),
    (reports.orders_by_city, [(11, 2, "Ciudad del Este"), (17, 2, "Ciudad del Este")]),
    # List price 10.00 less a tenth: a cent off is within the tolerance, two are not.
    (reports.discount_mismatch, [(102, 5, Decimal("10.00"), Decimal("0.100"), Decimal("9.02")), (103, 5, Decimal("10.00"), Decimal("0.100"), Decimal("8.98"))]),
    (reports.small_payments_by_city, [(200, 1, Decimal("49.99"))]),
    (reports.rejected_customers, [(3, " 0981 000003 "), (4, "+595981000001")]),
    (reports.orphan_orders, [(13, 4), (14, None), (15, 99)]),
    (reports.rejected_audits, [(401, "AAAAAAA", "-"), (402, None, "BBBBBB")]),
    (reports.stale_order_status, [(11, "created"), (16, "created"), (17, "created")]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_lookup_finds_exactly(core, report, rows):
    assert sorted(map(tuple, report(core).collect()), key=str) == sorted(rows, key=str)
