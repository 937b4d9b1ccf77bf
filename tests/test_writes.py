"""Jobs that write: staging refresh, publication, CSV round trip, layouts, ingest, merge.

All customer and product values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from stagehand.model import TABLES
from stagehand.plans import core_load as CL
from stagehand.plans.audits import LoadRefused
from stagehand.plans.customers import merge_new_export
from stagehand.plans.ingest import ingest_statement_log
from stagehand.plans.layout import key_layout_tables, write_filter_layout, write_key_layout
from stagehand.plans.load import OrderLoad
from stagehand.plans.roundtrip import csv_stage_round_trip
from stagehand.sources.publish import Publication
from stagehand.sources.raw import read_exports, read_statement_log


def _clean_exports(spark):
    """Seven small exports that break no rule."""
    rows = {
        "customers": [(1, "Ana Ruiz", "ana@example.com", "+595981000001", "Luque", "retail",
                       "2025-01-01 10:00:00", "1", "", 1)],
        "products": [(5, "SKU-AAAAAAAAAA", "Nova kettle A1", "home", "Nova", "10.00", "6.00",
                      "2024-01-01 00:00:00", "t", None)],
        "orders": [(10, 1, "2025-02-01 09:00:00", "web", "pyg", "paid", "true", None, "20.00")],
        "order_items": [(100, 10, 5, "2", "10.00", "0.000", "20.00")],
        "payments": [(200, 10, "2025-02-01 09:05:00", "card", "approved", "20.00", "PYG")],
        "order_status_history": [(300, 10, "paid", "2025-02-01 09:05:00", "payment_gateway", None)],
        "order_audit": [(400, 10, "notes", "AAAAAA", "BBBBBB", "2025-02-02 00:00:00", "ops")],
    }
    return {s.name: spark.createDataFrame(rows[s.name], s.staging_schema()) for s in TABLES}


def test_strict_load_publishes_clean_input_and_keeps_it_when_refused(spark, scratch_dir, data_dir):
    report, published = CL.core_load(spark, _clean_exports(spark), scratch_dir)
    assert published and {r["loaded_rows"] for r in report.collect()} == {1}
    first = Publication(spark, f"{scratch_dir}/core").current_run()
    dirty = read_exports(spark, f"{data_dir}/odd")
    with pytest.raises(LoadRefused):
        CL.run_core_load(spark, dirty, scratch_dir)
    pub = Publication(spark, f"{scratch_dir}/core")
    assert pub.current_run() == first
    assert pub.read("customers").count() == 1


def test_rerun_gives_the_same_core(spark, scratch_dir):
    CL.core_load(spark, _clean_exports(spark), scratch_dir)
    pub = Publication(spark, f"{scratch_dir}/core")
    before = {s.name: sorted(pub.read(s.name).collect()) for s in TABLES}
    CL.core_load(spark, _clean_exports(spark), scratch_dir)
    after = {s.name: sorted(pub.read(s.name).collect()) for s in TABLES}
    assert before == after


def test_quarantine_publishes_rows_and_rules(spark, scratch_dir, data_dir):
    staged = read_exports(spark, f"{data_dir}/odd")
    counts = CL.core_load_quarantine(spark, staged, scratch_dir).collect()
    pub = Publication(spark, f"{scratch_dir}/core")
    quarantine = pub.read("quarantine")
    assert quarantine.count() == sum(r["quarantined_rows"] for r in counts)
    for r in counts:
        assert r["staged_rows"] == r["dropped_rows"] + r["quarantined_rows"] + r["loaded_rows"]
        assert pub.read(r["table_name"]).count() == r["loaded_rows"]


def test_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    exports = _clean_exports(spark)
    odd = [(1, ' "Quoted", name ', "", None, "line\nbreak", "  spaces  ", "Ñandú, Asunción",
            "1", None, 1),
           (2, "", None, "", ",", '""', "\t", " 0", " ", 2)]
    exports["customers"] = spark.createDataFrame(odd, TABLES[0].staging_schema())
    result = {r["table_name"]: r for r in csv_stage_round_trip(spark, exports, scratch_dir).collect()}
    assert all(r["identical"] for r in result.values())
    assert result["customers"]["rows_read"] == 2


def _load_of(spark, data_dir):
    return OrderLoad(spark, read_exports(spark, f"{data_dir}/sf0.001"),
                     store=tempfile.mkdtemp(prefix="stagehand-load-"))


def test_key_layout_joins_without_exchange(spark, scratch_dir, data_dir):
    ld = _load_of(spark, data_dir)
    counts = {r["table_name"]: r["rows"] for r in write_key_layout(spark, ld, scratch_dir, 4).collect()}
    assert counts == {s.name: ld.loaded(s.name).count() for s in TABLES}
    suffix = Publication(spark, scratch_dir).current_run().replace("-", "_")
    # A new session's catalog does not know the tables.
    for spec in TABLES:
        spark.sql(f"DROP TABLE default.{spec.name}_{suffix}")
    tables = key_layout_tables(spark, scratch_dir)
    orders, items = tables["orders"], tables["order_items"]
    assert all(len(table.inputFiles()) <= 4 for table in tables.values())
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                  "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        joined = orders.join(items, "order_id")
        joined.count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert joined.count() == ld.loaded("orders").join(ld.loaded("order_items"), "order_id").count()


def test_filter_layout_prunes_status_and_time(spark, scratch_dir, data_dir):
    from pyspark.sql import functions as F
    ld = _load_of(spark, data_dir)
    counts = {r["table_name"]: r["rows"] for r in write_filter_layout(spark, ld, scratch_dir, 4).collect()}
    assert counts["orders"] == ld.loaded("orders").count()
    run = Publication(spark, scratch_dir).current_run()
    orders = spark.read.parquet(Publication(spark, scratch_dir).table_path(run, "orders"))
    paid = orders.where(F.col("current_status") == "paid")
    assert "PartitionFilters: [isnotnull(current_status" in paid._jdf.queryExecution().executedPlan().toString()
    assert paid.count() == ld.loaded("orders").where(F.col("current_status") == "paid").count()
    history = spark.read.parquet(Publication(spark, scratch_dir).table_path(run, "order_status_history"))
    recent = history.where(F.col("changed_at") >= F.lit(dt.datetime(2026, 1, 1)))
    assert "PushedFilters: [IsNotNull(changed_at), GreaterThanOrEqual(changed_at" in \
        recent._jdf.queryExecution().executedPlan().toString()


def test_log_ingest_adds_each_line_once(spark, scratch_dir, data_dir):
    log = read_statement_log(spark, f"{data_dir}/odd")
    table = f"{scratch_dir}/log"
    distinct = log.select("log_id").distinct().count()
    first_half = log.where("log_id % 2 = 0")
    assert ingest_statement_log(spark, first_half, table).count() == \
        first_half.select("log_id").distinct().count()
    assert ingest_statement_log(spark, log, table).count() == distinct
    assert ingest_statement_log(spark, log, table).count() == distinct
    ingested = spark.read.parquet(table)
    assert ingested.where("log_date <> to_date(logged_at)").count() == 0


def _cust(cid, phone, email, src):
    return (cid, f"Name {cid}", email, phone, "Luque", "retail", "2025-01-01 10:00:00", "1", "", src)


def test_merge_inserts_only_new_phones(spark):
    schema = TABLES[0].staging_schema()
    existing = spark.createDataFrame([_cust(1, "+595981000001", "a@example.com", 1)], schema)
    new = spark.createDataFrame([
        _cust(2, "+595981000001", "b@example.com", 2),   # phone already in core
        _cust(3, "+595981000003", "c@example.com", 3),   # accepted
        _cust(4, "+595981000003", "d@example.com", 4),   # later row of a new phone
        _cust(1, "+595981000005", "e@example.com", 5),   # id already in core
        _cust(6, "+595981000006", "A@example.com", 6),   # e-mail already in core
        _cust(7, "+595981000007", "g@example.com", 7),   # shares its e-mail with 8
        _cust(8, "+595981000008", "G@example.com", 8),
        _cust(9, "bad", "h@example.com", 9),             # breaks a row rule
    ], schema)
    merged, rejected = merge_new_export(spark, existing, new)
    assert sorted(r["customer_id"] for r in merged.collect()) == [1, 3]
    reasons = {r["src_row"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "phone_in_core", 4: "duplicate_phone", 5: "id_in_core",
                       6: "email_in_core", 7: "email_shared", 8: "email_shared", 9: "rule_break"}
