"""Reports over a published core, and exports that lack columns with defaults. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagehand import jobs
from stagehand.model import BY_NAME
from stagehand.plans import core_load as CL
from stagehand.plans.published import AUDITS, EXPECTED_EMPTY, PublishedCore
from stagehand.sources.raw import ExportShapeError, complete_export

from .helpers import spark_rows
from .test_deliveries import DELIVERIES, exports


def test_a_reader_keeps_its_version(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.core_load_quarantine(spark, folder, scratch_dir)
    core = PublishedCore(spark, scratch_dir)
    CL.publish_with_quarantine(spark, exports(spark, {}), scratch_dir)
    assert PublishedCore(spark, scratch_dir).run != core.run
    for row in jobs.audit_published_core(spark, scratch_dir, core.run).collect():
        rows = getattr(jobs, row.query_name)(spark, folder)
        assert row.rows == rows.count() and row.expected_empty == (row.query_name in EXPECTED_EMPTY)
        assert row.passed == ((row.rows == 0) if row.expected_empty else None)
    assert len(AUDITS) == 18
    assert spark_rows(jobs.orphan_orders(spark, core)) == spark_rows(jobs.orphan_orders(spark, folder))


def test_changes_between_versions(spark, scratch_dir):
    CL.publish_with_quarantine(spark, exports(spark, DELIVERIES[0]), scratch_dir)
    first = PublishedCore(spark, scratch_dir).run
    customers = [r if r[0] != 2 else (*r[:4], "Areguá", "vip", *r[6:]) for r in DELIVERIES[0]["customers"] if r[0] != 4]
    more = DELIVERIES[0]["products"] + [DELIVERIES[1]["products"][0]]
    CL.publish_with_quarantine(spark, exports(spark, DELIVERIES[0] | {"customers": customers, "products": more}), scratch_dir)
    assert spark_rows(jobs.core_change_report(spark, scratch_dir, first)) == {row: 1 for row in [
        ("customers", 2, "changed", ("city", "segment")), ("customers", 4, "removed", ()), ("orders", 13, "removed", ()),
        ("order_items", 103, "removed", ()), ("products", 7, "added", ()), ("order_items", 101, "added", ())]}
    assert jobs.core_change_report(spark, scratch_dir, first, first).count() == 0


def test_absent_columns_take_their_defaults(spark, scratch_dir):
    rows = DELIVERIES[0] | {"order_status_history": [(300, 10, "paid", None, "ops", None)]}
    whole = exports(spark, rows)
    started = dt.datetime(2026, 5, 1, 12, 30, tzinfo=dt.timezone.utc)
    partial = whole | {"order_items": whole["order_items"].drop("discount_rate"), "orders": whole["orders"].drop("is_active"),
                       "order_status_history": whole["order_status_history"].drop("changed_at"),
                       "products": whole["products"].withColumn("is_active", F.lit(None).cast("string"))}
    report = {r.table_name: r for r in CL.default_column_load(spark, partial, scratch_dir, started).collect()}
    core = PublishedCore(spark, scratch_dir)
    assert report["orders"].defaulted_columns == ["is_active"] and report["customers"].defaulted_columns == []
    assert [r.is_active for r in core.loaded("orders").select("is_active").distinct().collect()] == [True]
    assert core.loaded("order_status_history").select(F.unix_timestamp("changed_at")).first()[0] == started.timestamp()
    assert report["products"].loaded_rows == 0 and report["products"].quarantined_rows == 2  # an explicit NULL is no default
    with pytest.raises(ExportShapeError):
        complete_export(BY_NAME["orders"], whole["orders"].drop("channel"))
