"""Profiles and approximate counts against exact pandas answers; parameter binding."""

from __future__ import annotations

import pandas as pd

import pyarrow.parquet as pq

from stagehand import jobs
from stagehand.model import DICTIONARY_MANIFEST, TABLES, TABLES
from stagehand.plans import logs as L
from stagehand.sources.raw import read_statement_log


def test_staging_profile_is_exact_except_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {(r["table_name"], r["column_name"]): r for r in jobs.staging_profile(spark, folder).collect()}
    for spec in TABLES:
        pdf = pd.read_parquet(f"{folder}/{spec.export}.parquet")
        for name in spec.export_columns:
            row = got[(spec.name, name)]
            col = pdf[name]
            assert row["rows"] == len(pdf)
            assert row["nulls"] == int(col.isna().sum())
            exact = col.dropna().nunique()
            assert abs(row["approx_distinct"] - exact) <= 0.05 * exact
            if col.dtype == object:
                text = col.dropna()
                assert row["blanks"] == int((text.str.strip(" ") == "").sum())
                assert row["max_length"] == (int(text.str.len().max()) if len(text) else None)
            else:
                assert row["blanks"] == 0 and row["max_length"] is None


def test_approx_clients_within_five_percent(spark, data_dir):
    log = read_statement_log(spark, f"{data_dir}/odd")
    pdf = log.toPandas().drop_duplicates("log_id")
    conn = pdf[(pdf.event == "connection_authorized") & pdf.client_addr.notna()].copy()
    conn["log_date"] = pd.to_datetime(conn.logged_at, utc=True).dt.date
    exact = conn.groupby(["user_name", "log_date"]).agg(n=("log_id", "size"), d=("client_addr", "nunique"))
    got = {(r["user_name"], r["log_date"]): r for r in L.approx_clients_per_user(log).collect()}
    assert len(got) == len(exact)
    for (user, day), row in exact.iterrows():
        r = got[(user, day)]
        assert r["connections"] == row.n
        assert abs(r["approx_clients"] - row.d) <= 0.05 * row.d


def test_manifest_against_dictionary(spark, data_dir):
    rows = {r["table_name"]: r for r in jobs.manifest_check(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rows) == set(DICTIONARY_MANIFEST)
    assert rows["orders"]["columns_match"] is False
    assert rows["orders"]["missing_columns"] == [] and rows["orders"]["extra_columns"] == []
    assert rows["customers"]["extra_columns"] == ["src_row"]
    assert rows["order_items"]["columns_match"] is True


def test_manifest_reports_a_missing_column(spark, data_dir, scratch_dir):
    for spec in TABLES:
        rows = pq.read_table(f"{data_dir}/odd/{spec.export}.parquet")
        if spec.name == "payments":
            rows = rows.drop_columns(["currency"])
        pq.write_table(rows, f"{scratch_dir}/{spec.export}.parquet")
    rows = {r["table_name"]: r for r in jobs.manifest_check(spark, scratch_dir).collect()}
    assert rows["payments"]["missing_columns"] == ["currency"] and not rows["payments"]["columns_match"]
    assert rows["payments"]["extra_columns"] == []


def test_email_lookup_binds_the_parameter_as_a_value(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    core = jobs.load_customers(spark, folder)
    email = core.first()["email"]
    assert jobs.customer_by_email(spark, folder, "  " + email.upper() + " ").count() == 1
    # made-up injection text: must match nothing, not every row
    assert jobs.customer_by_email(spark, folder, "x' OR '1'='1").count() == 0
