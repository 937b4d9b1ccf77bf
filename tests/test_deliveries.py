"""The core after each delivery against a full load of all rows so far. All rows are made up."""

from __future__ import annotations

import pytest

from stagehand.model import TABLES
from stagehand.plans.incremental import Delivery, apply_delivery
from stagehand.plans.load import OrderLoad
from stagehand.plans.published import PublishedCore


def customer(key, email, phone, position, active="1"):
    return (key, f"Customer {key}", f"{email}@example.com", f"+59598100000{phone}", "Luque", "retail",
            "2025-01-01 10:00:00", active, "", position)


def product(key, sku):
    return (key, f"SKU-{sku * 10}", "Nova kettle A1", "home", "Nova", "10.00", "6.00", "2024-01-01 00:00:00", "t", None)


def order(key, customer_id):
    return (key, customer_id, "2025-02-01 09:00:00", "web", "pyg", "paid", "true", None, "20.00")


def item(key, order_id, product_id):
    return (key, order_id, product_id, "2", "10.00", "0.000", "20.00")


def payment(key, order_id, amount="20.00"):
    return (key, order_id, "2025-02-01 09:05:00", "card", "approved", amount, "PYG")


# Each delivery undoes or completes something of the ones before.
DELIVERIES = [
    {"customers": [customer(1, "ana", 1, 10), customer(2, "bo", 2, 11), customer(3, "cy", 3, 12), customer(4, "di", 4, 13)],
     "products": [product(5, "A"), product(6, "B")],
     "orders": [order(10, 1), order(11, 2), order(12, 9), order(13, 4), order(14, None)],
     "order_items": [item(100, 10, 5), item(101, 10, 7), item(102, 12, 5), item(103, 13, 6)],
     "payments": [payment(200, 10), payment(201, 12), payment(202, 11, "0.004"), payment(203, 19)]},
    {"customers": [customer(5, "eve", 1, 2),       # an earlier row takes the phone of customer 1
                   customer(9, "ivy", 9, 20),      # the parent that order 12 was waiting for
                   customer(6, "bo", 6, 21),       # shares its e-mail with customer 2: both go
                   customer(7, "x", 3, 5, "bad")], # breaks a rule and therefore takes no phone
     "products": [product(7, "C"), product(8, "B")],  # item 101's product; a shared SKU
     "payments": [payment(200, 11), payment(204, 10)]},  # a key used twice, of which one row is an orphan
    {"customers": [customer(8, "ed", 4, 1), customer(10, "di", 7, 30),  # customer 4 loses phone 4, so "di" is free again
                   customer(1, "flo", 8, 31)],     # customer 1 returns under another phone
     "orders": [order(13, 8), order(12, 9)],       # an orphan's key is free again; a key used twice
     "order_items": [item(100, 10, 5), item(104, 13, 5)]},
]


def exports(spark, rows):
    return {s.name: spark.createDataFrame(rows.get(s.name, []), s.staging_schema()) for s in TABLES}


def test_each_delivery_ends_where_a_full_load_ends(spark, scratch_dir):
    so_far, sizes = {}, dict.fromkeys((s.name for s in TABLES), 0)
    for number, rows in enumerate(DELIVERIES):
        if number == 1:  # stopped half way: nothing of it counts
            stopped = Delivery(spark, exports(spark, rows), scratch_dir)
            stopped.apply("customers")
        for table, new in rows.items():
            so_far[table] = so_far.get(table, []) + new
        report = {r.table_name: r for r in apply_delivery(spark, exports(spark, rows), scratch_dir, f"day {number}").collect()}
        full, core = OrderLoad(spark, exports(spark, so_far)), PublishedCore(spark, scratch_dir)
        for spec in TABLES:
            got, want = sorted(core.loaded(spec.name).collect()), sorted(full.loaded(spec.name).collect())
            assert got == want, (number, spec.name)
            row = report[spec.name]
            assert row.loaded_rows == len(want) == sizes[spec.name] + row.added_rows - row.removed_rows
            sizes[spec.name] = len(want)
        assert sorted(core.staged["customers"].collect()) == sorted(exports(spark, so_far)["customers"].collect())
    assert report["customers"].removed_rows == 1 and report["customers"].added_rows == 3
    with pytest.raises(ValueError, match="already in the core"):
        apply_delivery(spark, exports(spark, {}), scratch_dir, "day 1")
