"""Statement-log analyses against brute-force versions and hand-built odd rows.

The log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import ipaddress

import pytest

from stagehand.plans import logs as L
from stagehand.plans.customers import account_links
from stagehand.operators.clusters import connected_components
from stagehand.sources.raw import read_export, read_statement_log

SCHEMA = ("log_id bigint, logged_at timestamp, received_at timestamp, server string, pid bigint, "
          "session_id string, user_name string, client_addr string, event string, query_id bigint, "
          "statement string, rows_returned bigint, duration_ms double")

UTC = dt.timezone.utc


def _line(log_id, at, event="statement", addr="192.168.1.5", query_id=1, rows=1, user="app",
          session="s1", statement="SELECT 1"):
    return (log_id, at, at, "db-000", 1, session, user, addr, event, query_id, statement, rows, 1.0)


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_row_spikes_use_exact_median_and_skip_copies(spark):
    at = dt.datetime(2026, 1, 5, 12, 0, tzinfo=UTC)
    rows = [_line(i, at, query_id=7, rows=r) for i, r in enumerate([1, 2, 3, 4, 400, 1000], 1)]
    rows.append(rows[-1])  # a resent copy of the same line
    rows.append(_line(20, at, query_id=8, rows=0))
    got = {r["log_id"]: r["median_rows"] for r in L.log_row_spikes(_log(spark, rows)).collect()}
    # median of 1, 2, 3, 4, 400, 1000 is 3.5: 400 and 1000 are at least 100 times that
    assert got == {5: 3.5, 6: 3.5}


def test_row_spikes_match_pandas_on_whole_log(spark, data_dir):
    log = read_statement_log(spark, f"{data_dir}/odd")
    pdf = log.toPandas().drop_duplicates("log_id")
    st = pdf[(pdf.event == "statement") & pdf.query_id.notna() & pdf.rows_returned.notna()]
    med = st.groupby("query_id").rows_returned.median().rename("m")
    st = st.join(med, on="query_id")
    want = set(st[(st.rows_returned > 0) & (st.rows_returned >= 100 * st.m)].log_id)
    got = {r["log_id"] for r in L.log_row_spikes(log).collect()}
    assert got == want
    approx = {r["log_id"] for r in L.approx_row_spikes(log).collect()}
    assert approx == want


def test_unknown_clients_compare_by_address_value(spark):
    at = dt.datetime(2026, 1, 5, 12, 0, tzinfo=UTC)
    addrs = ["192.168.1.7", "192.168.10.5", "10.20.1.1", "not-an-ip", "192.168.1.300", None,
             "192.168.1.255"]
    rows = [_line(i, at, event="connection_authorized", addr=a) for i, a in enumerate(addrs, 1)]
    got = sorted(r["log_id"] for r in L.log_unknown_clients(_log(spark, rows)).collect())
    assert got == [2, 3, 4, 5]
    wider = sorted(r["log_id"] for r in L.log_unknown_clients(
        _log(spark, rows), ["192.168.0.0/16", "10.0.0.0/8"]).collect())
    assert wider == [4, 5]


def test_unknown_clients_match_python_ipaddress(spark, data_dir):
    log = read_statement_log(spark, f"{data_dir}/odd")
    pdf = log.toPandas().drop_duplicates("log_id")
    net = ipaddress.IPv4Network("192.168.1.0/24")

    def outside(addr):
        try:
            return ipaddress.IPv4Address(addr) not in net
        except ValueError:
            return True

    conn = pdf[(pdf.event == "connection_authorized") & pdf.client_addr.notna()]
    want = set(conn[conn.client_addr.map(outside)].log_id)
    assert {r["log_id"] for r in L.log_unknown_clients(log).collect()} == want


@pytest.mark.parametrize("clock,listed", [((5, 59, 59), True), ((6, 0, 0), False),
                                          ((21, 59, 59), False), ((22, 0, 0), True)])
def test_off_hours_boundaries(spark, clock, listed):
    at = dt.datetime(2026, 1, 5, *clock, tzinfo=UTC)
    got = L.log_off_hours(_log(spark, [_line(1, at)])).collect()
    assert bool(got) == listed


def test_off_hours_in_another_zone(spark):
    at = dt.datetime(2026, 1, 5, 23, 30, tzinfo=UTC)  # 20:30 in Asuncion (UTC-3)
    assert L.log_off_hours(_log(spark, [_line(1, at)]), zone="America/Asuncion").count() == 0


def test_sessions_and_hourly_activity(spark):
    t0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=UTC)
    rows = [_line(1, t0, event="connection_authorized", addr=None, query_id=None, rows=None),
            _line(2, t0 + dt.timedelta(minutes=1), rows=5),
            _line(3, t0 + dt.timedelta(minutes=2), event="error", rows=None),
            _line(4, t0 + dt.timedelta(minutes=70), rows=None),
            _line(5, t0 + dt.timedelta(minutes=71), event="disconnection", query_id=None, rows=None)]
    s = L.log_sessions(_log(spark, rows)).collect()
    assert len(s) == 1 and s[0]["client_addr"] is None and s[0]["statements"] == 2
    assert s[0]["errors"] == 1 and s[0]["rows_returned"] == 5
    hours = {r["hour_start"].hour: (r["statements"], r["rows_returned"], r["sessions"])
             for r in L.log_hourly_activity(_log(spark, rows)).collect()}
    assert hours == {10: (1, 5, 1), 11: (1, 0, 1)}


def test_fingerprints_fold_literals(spark):
    import pyspark.sql.functions as F
    texts = ["SELECT * FROM t WHERE id = 42 AND name = 'O''Brien'",
             "SELECT * FROM t WHERE id = 7 AND name = 'x'",
             "SELECT a FROM t2 WHERE id IN (1, 2, 3)",
             "SELECT a FROM t2 WHERE id IN (9)"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    fps = [r[0] for r in df.select(L.fingerprint(F.col("s"))).collect()]
    assert fps[0] == fps[1] == "select * from t where id = ? and name = ?"
    assert fps[2] == fps[3] == "select a from t2 where id in (?)"


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for i, v in pairs:
        find(i)
        if v in by_value:
            a, b = find(i), find(by_value[v])
            parent[max(a, b)] = min(a, b)
        else:
            by_value[v] = i
    return {i: find(i) for i in parent}


def test_components_match_union_find(spark, data_dir):
    customers = read_export(spark, f"{data_dir}/odd", "customers")
    links = account_links(customers)
    pairs = [(r["id"], r["value"]) for r in links.collect()]
    want = _union_find(pairs)
    got = {r["id"]: r["component"] for r in connected_components(spark, links).collect()}
    assert got == want


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(5, "a"), (4, "a"), (4, "b"), (3, "b"), (3, "c"), (1, "c"),
                                   (9, "z")], "id bigint, value string")
    got = {r["id"]: r["component"] for r in connected_components(spark, links).collect()}
    assert got == {5: 1, 4: 1, 3: 1, 1: 1, 9: 9}




def test_role_violations_by_first_word(spark):
    noon = dt.datetime(2026, 1, 5, 12, tzinfo=UTC)
    rows = [_line(1, noon, user="analyst_ro", statement="\n insert into t values (1)"),
            _line(2, noon, user="app_backend", statement=" select 1"),
            _line(3, noon, user="postgres", statement="SELECT 1"),
            _line(4, noon, user="analyst_ro", statement="(SELECT 1)"),
            _line(5, noon, user="analyst_ro", event="error", statement="WITH x AS (SELECT 1) SELECT 1"),
            _line(6, noon, user="analyst_ro", event="disconnection", statement="DROP TABLE t"),
            _line(7, noon, user="analyst_ro", statement=None)]
    got = {r["log_id"]: r["command"] for r in L.log_role_violations(_log(spark, rows)).collect()}
    assert got == {1: "INSERT", 3: "SELECT", 4: "", 5: "WITH"}


def test_compromise_report_counts_signs_per_session(spark):
    noon = dt.datetime(2026, 1, 5, 12, tzinfo=UTC)
    rows = [_line(1, noon, event="connection_authorized", addr="203.0.113.9", user="analyst_ro", statement=None),
            _line(2, noon, user="analyst_ro", statement="DROP TABLE t"),
            _line(2, noon, user="analyst_ro", statement="DROP TABLE t"),
            _line(3, noon, user="app_backend", session="s2"),
            _line(4, noon.replace(hour=23), user="app_backend", session="s3")]
    got = {r["session_id"]: tuple(r)[2:] for r in L.log_compromise_report(_log(spark, rows)).collect()}
    assert got == {"s1": ("analyst_ro", "203.0.113.9", 0, 1, 0, 1, 2), "s3": ("app_backend", "192.168.1.5", 0, 0, 1, 0, 1)}
