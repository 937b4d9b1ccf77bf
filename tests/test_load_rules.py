"""The load's rules on small hand-built exports with odd rows.

All names, e-mails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from stagehand.model import TABLES
from stagehand.plans import audits, reports
from stagehand.plans.load import OrderLoad


def _cust(cid, phone, email=None, src=None, segment="retail", active="1", deleted="", city="Luque"):
    return (cid, f"Name {cid}", email or f"user{cid}@example.com", phone, city, segment,
            "2025-01-01 10:00:00", active, deleted, src if src is not None else cid)


def _exports(spark, customers=(), products=(), orders=(), items=(), payments=(), history=(), audit=()):
    rows = {"customers": customers, "products": products, "orders": orders, "order_items": items,
            "payments": payments, "order_status_history": history, "order_audit": audit}
    return {spec.name: spark.createDataFrame(list(rows[spec.name]), spec.staging_schema())
            for spec in TABLES}


def _load(spark, **kw):
    return OrderLoad(spark, _exports(spark, **kw), store=tempfile.mkdtemp(prefix="stagehand-load-"))


def _outcomes(ld, name):
    return {r["_row_id"] if name != "customers" else r["src_row"]: r["_outcome"]
            for r in ld.settled(name).collect()}


def test_first_row_per_phone_wins_and_takes_children(spark):
    ld = _load(spark,
               customers=[_cust(1, " +595981000001 ", src=1), _cust(2, "+595981000001", src=2)],
               orders=[(10, 2, "2025-01-01 00:00:00", "web", "pyg", "paid", "true", None, "10.00")])
    assert _outcomes(ld, "customers") == {1: "loaded", 2: "duplicate_phone"}
    assert _outcomes(ld, "orders") == {10: "orphan"}
    assert reports.orphan_orders(ld).count() == 1


def test_later_duplicate_with_repeated_id_or_email_drops_without_breaking(spark):
    ld = _load(spark, customers=[_cust(1, "+595981000001", email="a@example.com", src=1),
                                 _cust(1, "+595981000001", email="a@example.com", src=2)])
    assert _outcomes(ld, "customers") == {1: "loaded", 2: "duplicate_phone"}


def test_invalid_duplicate_is_a_rule_break(spark):
    ld = _load(spark, customers=[_cust(1, "+595981000001", src=1),
                                 _cust(2, "+595981000001", segment="gold", src=2)])
    assert _outcomes(ld, "customers") == {1: "loaded", 2: "rule_break"}


def test_emails_differing_in_case_break_the_unique_rule(spark):
    ld = _load(spark, customers=[_cust(1, "+595981000001", email="A@example.com"),
                                 _cust(2, "+595981000002", email="a@EXAMPLE.com ")])
    assert set(_outcomes(ld, "customers").values()) == {"rule_break"}
    assert audits.unique_violations(ld).collect()[0]["occurrences"] == 2


def test_trailing_newline_breaks_phone_and_email_patterns(spark):
    ld = _load(spark, customers=[_cust(1, "+595981000001\n"), _cust(2, "+595981000002",
                                                                   email="b@example.com\n")])
    got = {(r["table_name"], r["column_name"]) for r in audits.pattern_violations(ld).collect()}
    assert got == {("customers", "phone"), ("customers", "email")}


def test_customer_flag_two_is_true_and_true_word_fails(spark):
    ld = _load(spark, customers=[_cust(1, "+595981000001", active="2"),
                                 _cust(2, "+595981000002", active="true")])
    assert _outcomes(ld, "customers") == {1: "loaded", 2: "rule_break"}
    casts = audits.cast_failures(ld).collect()
    assert [(r["row_id"], r["column_name"], r["value"]) for r in casts] == [(2, "is_active", "true")]


def _product(pid, active="t", deleted=None, sku=None, price="10.00"):
    return (pid, sku or f"SKU-{pid:010d}", "Nova kettle A1", "home", "Nova", price, "5.00",
            "2024-01-01 00:00:00", active, deleted)


def test_product_flags_and_exact_repeats(spark):
    ld = _load(spark, products=[_product(1, "on"), _product(2, "2"), _product(3), _product(3)])
    assert _outcomes(ld, "products") == {1: "loaded", 2: "rule_break", 3: "rule_break"}
    pk = audits.primary_key_violations(ld).collect()
    assert [(r["table_name"], r["row_id"], r["occurrences"]) for r in pk] == [("products", 3, 2)]


def _order(oid, cid, status="paid", total="10.00", channel="web"):
    return (oid, cid, "2025-01-01 00:00:00", channel, "pyg", status, "true", None, total)


def test_orders_null_customer_unknown_status_and_orphan_with_bad_total(spark):
    ld = _load(spark, customers=[_cust(1, "+595981000001")],
               orders=[_order(10, None), _order(11, 1, status="On_Hold"), _order(12, 99, total="abc")])
    assert _outcomes(ld, "orders") == {10: "null_parent", 11: "loaded", 12: "orphan"}
    assert audits.cast_failures(ld).count() == 1
    assert audits.constraint_report(ld).count() == 0


def test_items_unknown_product_and_null_discount_break_rules(spark):
    items = [(100, 10, 1, "2", "5.00", "0.000", "10.00"),
             (101, 10, 7, "1", "5.00", "0.000", "5.00"),
             (102, 10, 1, "1", "5.00", None, "5.00"),
             (103, 10, 1, "n/a", "5.00", "0.000", "5.00"),
             (104, 10, 1, "2", "5.00", "0.000", "10.01"),
             (105, 77, 1, "1", "5.00", "0.000", "5.00")]
    ld = _load(spark, customers=[_cust(1, "+595981000001")], products=[_product(1)],
               orders=[_order(10, 1)], items=items)
    assert _outcomes(ld, "order_items") == {100: "loaded", 101: "rule_break", 102: "rule_break",
                                            103: "rule_break", 104: "rule_break", 105: "orphan"}
    report = {(r["rule"], r["column_name"]): r["violations"]
              for r in audits.constraint_report(ld).collect()}
    assert report == {("foreign_key", "product_id"): 1, ("not_null", "discount_rate"): 1,
                      ("cast", "quantity"): 1, ("line_total", None): 1}
    bad = audits.line_total_violations(ld).collect()
    assert [(r["order_item_id"], r["expected"]) for r in bad] == [(104, Decimal("10.00"))]


def test_payment_amounts(spark):
    pays = [(1, 10, "2025-01-01 00:00:00", "card", "approved", "0.004", "PYG"),
            (2, 10, "2025-01-01 00:00:00", "card", "approved", "-5", "PYG"),
            (3, 10, "2025-01-01 00:00:00", "card", "approved", None, "PYG"),
            (4, 10, "2025-01-01 00:00:00", "card", "approved", "0.005", "PYG"),
            (5, 99, "2025-01-01 00:00:00", "card", "approved", "abc", "PYG"),
            (6, 99, "2025-01-01 00:00:00", "card", "approved", "0.00", "PYG")]
    ld = _load(spark, customers=[_cust(1, "+595981000001")], orders=[_order(10, 1)], payments=pays)
    assert _outcomes(ld, "payments") == {1: "nonpositive_amount", 2: "nonpositive_amount",
                                         3: "nonpositive_amount", 4: "loaded", 5: "bad_amount",
                                         6: "orphan"}
    assert sorted(r["payment_id"] for r in reports.zero_payments(ld).collect()) == [1, 6]
    assert sorted(r["payment_id"] for r in reports.zero_payments(ld, True).collect()) == [1, 2, 6]
    assert ld.loaded("payments").first()["amount"] == Decimal("0.01")


def test_status_reasons(spark):
    hist = [(1, 10, "cancelled", "2025-01-01 00:00:00", "ops", " "),
            (2, 10, "cancelled", "2025-01-01 00:00:00", "ops", "Return"),
            (3, 10, "refunded", "2025-01-01 00:00:00", "ops", "return"),
            (4, 10, "paid", "2025-01-01 00:00:00", "ops", "fraud_check"),
            (5, 10, "delivered", "2025-01-01 00:00:00+02", "ops", None)]
    ld = _load(spark, customers=[_cust(1, "+595981000001")], orders=[_order(10, 1)], history=hist)
    assert _outcomes(ld, "order_status_history") == {1: "loaded", 2: "rule_break", 3: "loaded",
                                                     4: "rule_break", 5: "loaded"}
    assert [r["status_history_id"] for r in reports.missing_status_reason(ld).collect()] == [1]
    assert sorted(r["status_history_id"] for r in audits.status_reason_violations(ld).collect()) == [2, 4]


def test_reason_without_status_is_not_allowed(spark):
    hist = [(1, 10, None, "2025-01-01 00:00:00", "ops", "return"), (2, 10, None, "2025-01-01 00:00:00", "ops", "x"),
            (3, 10, None, "2025-01-01 00:00:00", "ops", None)]
    ld = _load(spark, customers=[_cust(1, "+595981000001")], orders=[_order(10, 1)], history=hist)
    assert sorted(r["status_history_id"] for r in audits.status_reason_violations(ld).collect()) == [1, 2]


def test_unknown_product_on_a_dropped_line_is_not_counted(spark):
    ld = _load(spark, items=[(1, 77, 7, "1", "5.00", "0.000", "5.00")])
    assert audits.constraint_report(ld).count() == 0


def test_reconciliation_sums_to_staged_rows(spark, data_dir):
    from stagehand.plans.load import order_load
    ld = order_load(spark, f"{data_dir}/odd")
    recon = audits.load_reconciliation(ld).groupBy("table_name").agg(F.sum("rows").alias("n"))
    staged = {s.name: ld.staged[s.name].count() for s in TABLES}
    assert {r["table_name"]: r["n"] for r in recon.collect()} == staged
    loaded = {r["table_name"]: r["rows"] for r in audits.load_reconciliation(ld).collect()
              if r["outcome"] == "loaded"}
    assert loaded == {s.name: ld.loaded(s.name).count() for s in TABLES}


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from stagehand.sources.raw import read_exports
    staged = read_exports(spark, f"{data_dir}/sf0.001")
    one = OrderLoad(spark, {k: v.coalesce(1) for k, v in staged.items()},
                    store=tempfile.mkdtemp(prefix="stagehand-load-"))
    many = OrderLoad(spark, {k: v.repartition(7) for k, v in staged.items()},
                     store=tempfile.mkdtemp(prefix="stagehand-load-"))
    for spec in TABLES:
        assert sorted(one.loaded(spec.name).collect()) == sorted(many.loaded(spec.name).collect())


def test_row_outcomes_and_strict_table_load(spark, data_dir):
    import pytest

    from stagehand import jobs
    from stagehand.plans.audits import LoadRefused
    folder = f"{data_dir}/sf0.001"
    rows = jobs.load_outcomes(spark, folder, "orders")
    counts = {r["outcome"]: r["n"] for r in rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["loaded"] == jobs.load_orders(spark, folder).count()
    broken = rows.where(F.col("outcome") == "rule_break").collect()
    assert broken and all(r["rules"] for r in broken)
    assert all(not r["rules"] for r in rows.where(F.col("outcome") == "orphan").collect())
    with pytest.raises(LoadRefused) as refused:
        jobs.load_orders(spark, folder, strict=True)
    assert "orders." in str(refused.value)


def test_rows_are_not_shuffled_to_find_a_few_repeated_keys(spark):
    sku = ("SKU-0000000001", "Kettle", "home", "Delta", "2.00", "1.00", "2025-01-01 10:00:00", "true", None)
    ld = _load(spark, products=[(1, *sku), (1, *sku), (2, "SKU-0000000002", *sku[1:])])
    settled = ld._prepare("products")[1]
    assert "SortMergeJoin" not in settled._jdf.queryExecution().sparkPlan().toString()
    repeated = {r["product_id"] for r in settled.collect() if "primary_key" in [b["rule"] for b in r["_breaks"]]}
    assert repeated == {1}


def test_orphan_causes_join_each_child_table_once(spark):
    order = ("2025-01-01 00:00:00", "web", "pyg", "paid", "true", None, "10.00")
    ld = _load(spark, customers=[_cust(1, "+595981000001"), _cust(2, "bad"), _cust(2, "bad", src=3)],
               orders=[(10, 1, *order), (11, 2, *order), (12, 3, *order), (13, None, *order)])
    causes = audits.orphan_causes(ld)
    assert sorted((r["row_id"], r["cause"]) for r in causes.collect()) == [
        (11, "parent_rejected"), (12, "parent_missing"), (13, "null_parent")]
    assert causes._jdf.queryExecution().analyzed().toString().count("Join LeftOuter") == 5


def test_rows_stay_in_place_when_few_parents_are_missing(spark):
    customers = [_cust(i, f"+5959{i:08d}") for i in range(20_000)]
    order = lambda i, parent: (i, parent, "2025-01-02 10:00:00", "web", "PYG", "paid", "true", "", "5.00")
    ld = _load(spark, customers=customers, orders=[order(1, 7), order(2, 19_999), order(3, 20_001), order(4, None), order(5, 20_001)])
    ld.settled("customers")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")  # far less than the customers, more than a short list
    try:
        plan = ld._prepare("orders")[1]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert _outcomes(ld, "orders") == {1: "loaded", 2: "loaded", 3: "orphan", 4: "null_parent", 5: "orphan"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
