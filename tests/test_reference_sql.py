"""Each query against its reference SQL run by DuckDB on the same exports."""

from __future__ import annotations

import pytest

from stagehand import jobs
from stagehand.plans import reference_sql as S

from .helpers import duckdb_rows, spark_rows

CASES = [
    ("load_customers", S.LOAD_CUSTOMERS_SQL),
    ("load_products", S.LOAD_PRODUCTS_SQL),
    ("load_orders", S.LOAD_ORDERS_SQL),
    ("load_order_items", S.LOAD_ORDER_ITEMS_SQL),
    ("load_payments", S.LOAD_PAYMENTS_SQL),
    ("load_status_history", S.LOAD_STATUS_HISTORY_SQL),
    ("load_order_audit", S.LOAD_ORDER_AUDIT_SQL),
    ("large_lines", S.LARGE_LINES_SQL),
    ("orders_by_status_channel", S.ORDERS_BY_STATUS_CHANNEL_SQL),
    ("products_by_brand", S.PRODUCTS_BY_BRAND_SQL),
    ("customers_by_carrier", S.CUSTOMERS_BY_CARRIER_SQL),
    ("customers_created_before", S.CUSTOMERS_CREATED_BEFORE_SQL),
    ("zero_payments", S.ZERO_PAYMENTS_SQL),
    ("unassigned_phones", S.UNASSIGNED_PHONES_SQL),
    ("order_soft_delete_audit", S.ORDER_SOFT_DELETE_AUDIT_SQL),
    ("customer_soft_delete_audit", S.CUSTOMER_SOFT_DELETE_AUDIT_SQL),
    ("missing_status_reason", S.MISSING_STATUS_REASON_SQL),
    ("latest_status_mismatch", S.LATEST_STATUS_MISMATCH_SQL),
    ("log_row_spikes", S.LOG_ROW_SPIKES_SQL),
    ("log_unknown_clients", S.LOG_UNKNOWN_CLIENTS_SQL),
    ("log_off_hours", S.LOG_OFF_HOURS_SQL),
    ("log_hourly_activity", S.LOG_HOURLY_ACTIVITY_SQL),
    ("log_sessions", S.LOG_SESSIONS_SQL),
    ("order_payment_balance", S.ORDER_PAYMENT_BALANCE_SQL),
    ("product_margin_report", S.PRODUCT_MARGIN_REPORT_SQL),
    ("constraint_report", S.CONSTRAINT_REPORT_SQL),
    ("not_null_violations", S.NOT_NULL_VIOLATIONS_SQL),
    ("length_violations", S.LENGTH_VIOLATIONS_SQL),
    ("pattern_violations", S.PATTERN_VIOLATIONS_SQL),
    ("domain_violations", S.DOMAIN_VIOLATIONS_SQL),
    ("range_violations", S.RANGE_VIOLATIONS_SQL),
    ("soft_delete_violations", S.SOFT_DELETE_VIOLATIONS_SQL),
    ("line_total_violations", S.LINE_TOTAL_VIOLATIONS_SQL),
    ("status_reason_violations", S.STATUS_REASON_VIOLATIONS_SQL),
    ("primary_key_violations", S.PRIMARY_KEY_VIOLATIONS_SQL),
    ("unique_violations", S.UNIQUE_VIOLATIONS_SQL),
    ("foreign_key_violations", S.FOREIGN_KEY_VIOLATIONS_SQL),
    ("cast_failures", S.CAST_FAILURES_SQL),
    ("load_reconciliation", S.LOAD_RECONCILIATION_SQL),
    ("rejected_payments", S.REJECTED_PAYMENTS_SQL),
    ("orphan_causes", S.ORPHAN_CAUSES_SQL),
    ("cascade_drop_trace", S.CASCADE_DROP_TRACE_SQL),
    ("phone_duplicates", S.PHONE_DUPLICATES_SQL),
    ("duplicate_rows_report", S.DUPLICATE_ROWS_REPORT_SQL),
    ("sales_cube", S.SALES_CUBE_SQL),
    ("customer_cohort_retention", S.CUSTOMER_COHORT_RETENTION_SQL),
    ("open_orders_by_day", S.OPEN_ORDERS_BY_DAY_SQL),
]

# Jobs that write or stream, checked once at one scale (each writes its own folder).
WRITING = [
    ("core_load", S.CORE_LOAD_SQL),
    ("core_load_quarantine", S.CORE_LOAD_QUARANTINE_SQL),
    ("stage_refresh", S.STAGE_REFRESH_SQL),
    ("csv_stage_round_trip", S.CSV_STAGE_ROUND_TRIP_SQL),
    ("write_filter_layout", S.WRITE_FILTER_LAYOUT_SQL),
    ("write_key_layout", S.WRITE_KEY_LAYOUT_SQL),
    ("statement_log_ingest", S.STATEMENT_LOG_INGEST_SQL),
    ("stream_customer_load", S.LOAD_CUSTOMERS_SQL),
    ("stream_log_alerts", S.STREAM_LOG_ALERTS_SQL),
    ("stream_status_history_ingest", S.STREAM_STATUS_HISTORY_INGEST_SQL),
    ("duplicate_account_clusters", S.DUPLICATE_ACCOUNT_CLUSTERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    folder = f"{data_dir}/{scale}"
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert sum(got.values()) == sum(want.values())
    assert got == want


@pytest.mark.parametrize("name,sql", WRITING, ids=[c[0] for c in WRITING])
def test_writing_job_matches_reference_sql(spark, data_dir, name, sql):
    folder = f"{data_dir}/odd"
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert got == want


def test_email_lookup_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    email = jobs.load_customers(spark, folder).orderBy("customer_id").first()["email"]
    probe = "  " + email.upper() + " "
    got = spark_rows(jobs.customer_by_email(spark, folder, probe))
    assert got == duckdb_rows(folder, S.customer_by_email_sql(probe))
    assert sum(got.values()) == 1
