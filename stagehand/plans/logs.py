"""Security and load analysis of the database server's statement log.

The shipped log may carry resent copies of a line (same ``log_id``) that arrive
late. Every analysis starts from :func:`distinct_log_lines`, which keeps one row
per ``log_id`` with a partial aggregate. Times are instants; hours and days are
taken on the UTC (or a given zone's) wall clock regardless of the session zone.
"""

from __future__ import annotations

import ipaddress
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.medians import exact_median

LOG_COLUMNS = ["log_id", "logged_at", "received_at", "server", "pid", "session_id", "user_name",
               "client_addr", "event", "query_id", "statement", "rows_returned", "duration_ms"]

CONNECT = "connection_authorized"
STATEMENT = "statement"
ERROR = "error"
DISCONNECT = "disconnection"


def distinct_log_lines(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per ``log_id``; copies of a line are identical, so any one will do.

    ``deduplicated`` marks a log already reduced to one row per line (such as the
    ingested table), which is then used as it is.
    """
    return log if deduplicated else log.dropDuplicates(["log_id"])


def wall_time(ts: Column, zone: str, session_zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, as timestamp_ntz."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))


def instant_of(wall: Column, zone: str, session_zone: str) -> Column:
    """The instant of a wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit(zone), F.lit(session_zone), wall).cast("timestamp")


def utc_date(ts: Column, session_zone: str) -> Column:
    return wall_time(ts, "UTC", session_zone).cast("date")


def statement_log_lines(log: DataFrame, session_zone: str, deduplicated: bool = False) -> DataFrame:
    """Distinct log lines with all columns unchanged, plus ``log_date`` (UTC date)."""
    return distinct_log_lines(log, deduplicated).select(*LOG_COLUMNS,
                                          utc_date(F.col("logged_at"), session_zone).alias("log_date"))


def _statement_rows(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    return distinct_log_lines(log, deduplicated).where(
        (F.col("event") == STATEMENT) & F.col("query_id").isNotNull()
        & F.col("rows_returned").isNotNull())


def log_row_spikes(log: DataFrame, factor: float = 100, deduplicated: bool = False) -> DataFrame:
    """Statements returning at least ``factor`` times their statement's exact median rows.

    A statement that makes up most of the log is spread over tasks: see
    :func:`~stagehand.operators.medians.exact_median`.
    """
    rows = _statement_rows(log, deduplicated)
    medians = exact_median(rows, ["query_id"], "rows_returned").withColumnRenamed("median", "median_rows")
    return (rows.join(medians, "query_id")
                .where((F.col("rows_returned") > 0)
                       & (F.col("rows_returned") >= F.lit(factor) * F.col("median_rows")))
                .select("log_id", "logged_at", "user_name", "query_id", "rows_returned", "median_rows"))


def approx_row_spikes(log: DataFrame, factor: float = 100, accuracy: int = 10000, deduplicated: bool = False) -> DataFrame:
    """As :func:`log_row_spikes` with an approximate median (rank error 1/``accuracy``)."""
    rows = _statement_rows(log, deduplicated)
    medians = rows.groupBy("query_id").agg(
        F.percentile_approx("rows_returned", 0.5, accuracy).cast("double").alias("approx_median"))
    return (rows.join(medians, "query_id")
                .where((F.col("rows_returned") > 0)
                       & (F.col("rows_returned") >= F.lit(factor) * F.col("approx_median")))
                .select("log_id", "query_id", "rows_returned", "approx_median"))


def ipv4_value(addr: Column) -> Column:
    """A dotted IPv4 address as a number, NULL when the text is not one."""
    pattern = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
    parts = [F.regexp_extract(addr, pattern, i).try_cast("bigint") for i in range(1, 5)]
    valid = addr.rlike(pattern.replace("$", r"\z"))
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, value)


def cidr_bounds(ranges) -> list[tuple[int, int]]:
    """Numeric (first, last) address of each IPv4 range in CIDR form."""
    out = []
    for r in ranges:
        net = ipaddress.IPv4Network(r, strict=False)
        out.append((int(net.network_address), int(net.broadcast_address)))
    return out


def inside_any(value: Column, bounds: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for lo, hi in bounds:
        cond = cond | value.between(F.lit(lo), F.lit(hi))
    return cond


def log_unknown_clients(log: DataFrame, allowed=("192.168.1.0/24",), deduplicated: bool = False) -> DataFrame:
    """Connections from client addresses outside every allowed range.

    The allowed ranges are a parameter, so the test is a predicate on each row (no
    join); text that is not an IPv4 address is listed, a local socket (NULL) never.
    """
    bounds = cidr_bounds(allowed)
    value = ipv4_value(F.col("client_addr"))
    inside = F.coalesce(inside_any(value, bounds), F.lit(False)) & value.isNotNull()
    return (distinct_log_lines(log, deduplicated)
            .where((F.col("event") == CONNECT) & F.col("client_addr").isNotNull() & ~inside)
            .select("log_id", "logged_at", "server", "user_name", "client_addr"))


def log_off_hours(log: DataFrame, start: int = 6, end: int = 22, zone: str = "UTC",
                  session_zone: str = "UTC", deduplicated: bool = False) -> DataFrame:
    """Log lines whose hour in ``zone`` is below ``start`` or at least ``end``."""
    hour = F.hour(wall_time(F.col("logged_at"), zone, session_zone))
    return (distinct_log_lines(log, deduplicated).withColumn("hour", hour)
            .where((F.col("hour") < start) | (F.col("hour") >= end))
            .select("log_id", "logged_at", "user_name", "event", "hour"))


# The commands each database user may run; any other user may run none.
USER_COMMANDS = {
    "app_backend": ("SELECT", "INSERT", "UPDATE", "DELETE"),
    "app_worker": ("SELECT", "INSERT", "UPDATE", "DELETE"),
    "analyst_ro": ("SELECT",),
    "report_job": ("SELECT",),
    "migrator": ("CREATE", "ALTER", "DROP"),
}


def log_role_violations(log: DataFrame, allowed: dict[str, tuple[str, ...]] = USER_COMMANDS,
                        deduplicated: bool = False) -> DataFrame:
    """Statements, failed ones too, whose first word their user may not run.

    The word is empty, and never allowed, where the text starts with anything else.
    """
    permitted = F.lit(False)
    for user, commands in allowed.items():
        permitted = permitted | ((F.col("user_name") == user) & F.col("command").isin(*commands))
    command = F.upper(F.regexp_extract("statement", r"^[ \t\r\n]*([A-Za-z]+)", 1))
    return (distinct_log_lines(log, deduplicated)
            .where(F.col("event").isin(STATEMENT, ERROR) & F.col("statement").isNotNull())
            .withColumn("command", command).where(~F.coalesce(permitted, F.lit(False)))
            .select("log_id", "logged_at", "user_name", "command"))


def log_compromise_report(log: DataFrame, session_zone: str = "UTC", deduplicated: bool = False) -> DataFrame:
    """Sessions with a sign of compromise: how many of their lines show each, and how many signs."""
    lines = distinct_log_lines(log, deduplicated)
    signs = {"row_spikes": log_row_spikes(lines, deduplicated=True),
             "unknown_clients": log_unknown_clients(lines, deduplicated=True),
             "off_hours": log_off_hours(lines, session_zone=session_zone, deduplicated=True),
             "role_violations": log_role_violations(lines, deduplicated=True)}
    marks = reduce(DataFrame.unionByName, (found.select("log_id", F.lit(name).alias("sign"))
                                           for name, found in signs.items()))
    counts = (lines.select("log_id", "server", "session_id").join(marks, "log_id").groupBy("server", "session_id")
              .agg(*(F.count_if(F.col("sign") == name).alias(name) for name in signs)))
    start = F.min(F.struct("logged_at", "log_id", "user_name", "client_addr")).alias("start")
    shown = sum((F.col(name) > 0).cast("int") for name in signs)
    return (counts.join(lines.groupBy("server", "session_id").agg(start), ["server", "session_id"])
            .select("server", "session_id", "start.user_name", "start.client_addr", *signs, shown.alias("signs")))


def log_hourly_activity(log: DataFrame, session_zone: str = "UTC", deduplicated: bool = False) -> DataFrame:
    """Activity per server, user and UTC hour: statements, errors, sessions, rows, time."""
    wall_hour = F.date_trunc("hour", wall_time(F.col("logged_at"), "UTC", session_zone))
    lines = distinct_log_lines(log, deduplicated).withColumn("hour_start", instant_of(wall_hour, "UTC", session_zone))
    is_stmt = F.col("event") == STATEMENT
    return (lines.groupBy("server", "user_name", "hour_start").agg(
        F.count_if(is_stmt).alias("statements"),
        F.count_if(F.col("event") == ERROR).alias("errors"),
        F.count_if(F.col("event") == CONNECT).alias("connections"),
        F.countDistinct("session_id").alias("sessions"),
        F.coalesce(F.sum(F.when(is_stmt, F.col("rows_returned"))), F.lit(0)).cast("bigint")
         .alias("rows_returned"),
        F.coalesce(F.sum("duration_ms"), F.lit(0.0)).cast("double").alias("total_ms")))


def log_sessions(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per (server, session_id): who, from where, when, and how much it ran."""
    is_stmt = F.col("event") == STATEMENT
    first = F.min(F.struct("logged_at", "log_id", "user_name", "client_addr")).alias("_first")
    out = distinct_log_lines(log, deduplicated).groupBy("server", "session_id").agg(
        first,
        F.min(F.when(F.col("event") == CONNECT, F.col("logged_at"))).alias("connected_at"),
        F.max(F.when(F.col("event") == DISCONNECT, F.col("logged_at"))).alias("disconnected_at"),
        F.count_if(is_stmt).alias("statements"),
        F.count_if(F.col("event") == ERROR).alias("errors"),
        F.coalesce(F.sum(F.when(is_stmt, F.col("rows_returned"))), F.lit(0)).cast("bigint")
         .alias("rows_returned"))
    return out.select("server", "session_id", F.col("_first.user_name").alias("user_name"),
                      F.col("_first.client_addr").alias("client_addr"), "connected_at",
                      "disconnected_at", "statements", "errors", "rows_returned")


def approx_clients_per_user(log: DataFrame, session_zone: str = "UTC",
                            relative_sd: float = 0.01, deduplicated: bool = False) -> DataFrame:
    """Per user and UTC day: connections, and approximately how many client addresses."""
    conns = distinct_log_lines(log, deduplicated).where(
        (F.col("event") == CONNECT) & F.col("client_addr").isNotNull())
    return (conns.groupBy("user_name", utc_date(F.col("logged_at"), session_zone).alias("log_date"))
                 .agg(F.count(F.lit(1)).alias("connections"),
                      F.approx_count_distinct("client_addr", relative_sd).cast("double")
                       .alias("approx_clients")))


# Literal forms replaced when a statement is reduced to its fingerprint, in order:
# quoted strings, numbers (not inside names), then lists of placeholders.
_STRING_LITERAL = r"'(?:[^']|'')*'"
_NUMBER_LITERAL = r"(?<![A-Za-z_0-9.])-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_PLACEHOLDER_LIST = r"\(\s*\?(?:\s*,\s*\?)*\s*\)"


def fingerprint(statement: Column) -> Column:
    """Statement text with literals replaced by ``?`` and IN lists folded to ``(?)``."""
    text = F.regexp_replace(statement, _STRING_LITERAL, "?")
    text = F.regexp_replace(text, _NUMBER_LITERAL, "?")
    text = F.regexp_replace(text, _PLACEHOLDER_LIST, "(?)")
    text = F.regexp_replace(F.trim(text), r"\s+", " ")
    return F.lower(text)


def statement_fingerprints(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Executions per statement fingerprint, for logs that carry no statement id.

    Fingerprints come from the text alone; rows are counted per fingerprint with a
    partial aggregate, with first and last time seen and rows returned.
    """
    stmts = distinct_log_lines(log, deduplicated).where(
        (F.col("event") == STATEMENT) & F.col("statement").isNotNull())
    fp = stmts.withColumn("fingerprint", fingerprint(F.col("statement")))
    return (fp.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("executions"),
        F.countDistinct("user_name").alias("users"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("bigint").alias("rows_returned"),
        F.coalesce(F.sum("duration_ms"), F.lit(0.0)).alias("total_ms"))
        .select(F.xxhash64("fingerprint").alias("fingerprint_id"), "*"))
