"""Order records and the pseudonymous copy against the core they come from."""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from glob import glob

import pytest
from pyspark.sql import functions as F

from stagehand import jobs
from stagehand.model import CUSTOMERS, EMAIL_PATTERN, PHONE_PATTERN, TABLES
from stagehand.plans.load import order_load
from stagehand.plans.pseudonyms import keyed_hash, phone_pseudonym, pseudonymous_customers
from stagehand.sources.publish import Publication


@pytest.fixture(scope="module")
def core(spark, data_dir):
    ld = order_load(spark, f"{data_dir}/odd")
    return {spec.name: ld.loaded(spec.name).collect() for spec in TABLES}


def test_records_hold_all_rows_of_an_order(spark, data_dir, scratch_dir, core):
    got = jobs.order_records(spark, f"{data_dir}/odd", scratch_dir).collect()
    customers, products = ({r[0]: r for r in core[t]} for t in ("customers", "products"))
    assert sorted(r.order_id for r in got) == sorted(o.order_id for o in core["orders"])
    orders = {o.order_id: o for o in core["orders"]}

    def of(table, *order):
        rows = {}
        for row in sorted(core[table], key=lambda r: [r[c] for c in order]):
            rows.setdefault(row.order_id, []).append(row)
        return rows

    lists = {"items": of("order_items", "order_item_id"), "payments": of("payments", "payment_id"),
             "status_history": of("order_status_history", "changed_at", "status_history_id"), "audits": of("order_audit", "changed_at", "audit_id")}
    for record in got:
        order = orders[record.order_id]
        assert all(record[c] == order[c] for c in ("order_datetime", "channel", "currency", "current_status", "is_active", "order_total"))
        assert all(value == customers[order.customer_id][c] for c, value in record.customer.asDict().items())
        for name, rows in lists.items():
            source = rows.get(record.order_id, [])
            assert len(record[name]) == len(source)
            for entry, row in zip(record[name], source):
                row = row.asDict() | (products[row.product_id].asDict() | row.asDict() if name == "items" else {})
                assert all(value == row[c] for c, value in entry.asDict().items())
    lines = [json.loads(line) for path in glob(f"{scratch_dir}/orders/*.json") for line in open(path, encoding="utf-8")]
    assert len(lines) == len(got) and all(len(line) == len(got[0]) for line in lines)


def test_copy_joins_but_names_nobody(spark, data_dir, scratch_dir, core):
    copy = {r.customer_id: r for r in jobs.core_analyst_copy(spark, f"{data_dir}/odd", scratch_dir, "made-up secret").collect()}
    originals = {r.customer_id: r for r in core["customers"]}
    assert copy.keys() == originals.keys()
    same = 0
    for key, row in copy.items():
        original = originals[key]
        assert all(row[c] == original[c] for c in CUSTOMERS.column_names if c not in ("full_name", "email", "phone"))
        assert re.match(EMAIL_PATTERN, row.email) and re.match(PHONE_PATTERN, row.phone) and len(row.full_name) <= 100
        assert row.phone[:6] == original.phone[:6]
        same += row.phone == original.phone
    assert same <= 1
    for column in ("full_name", "email", "phone"):
        pairs = {(originals[k][column], row[column]) for k, row in copy.items()}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert column == "phone" or not {a for a, _ in pairs} & {b for _, b in pairs}
    pub = Publication(spark, scratch_dir)
    for spec in TABLES[1:]:
        assert sorted(map(str, pub.read(spec.name).collect())) == sorted(map(str, core[spec.name]))


def test_pseudonyms_depend_on_value_and_secret_alone(spark):
    phones = spark.range(20_000).select(F.concat(F.lit("+59591"), F.lpad((F.col("id") * 499).cast("string"), 7, "0")).alias("phone"))
    assert phones.select(phone_pseudonym("a", F.col("phone"))).distinct().count() == 20_000
    one = spark.createDataFrame([("Ana Sosa", "ana@mail.test", "+595912345678")], "full_name string, email string, phone string")
    first, again, other = (pseudonymous_customers(one, s).first() for s in ("a", "a", "b"))
    assert first == again and all(x != y for x, y in zip(first, other))
    key = hashlib.sha256(b"email:a").digest()
    assert one.select(keyed_hash("a", "email", F.col("email"))).first()[0] == hmac.new(key, b"ana@mail.test", "sha256").hexdigest()
