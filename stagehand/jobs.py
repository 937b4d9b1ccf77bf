"""Runnable jobs: each takes a session and the folder holding the raw exports.

A job reads the exports it needs, builds the load lazily and returns the report as
a DataFrame; nothing is collected. Reports that read staged and loaded tables also take a
:class:`~stagehand.plans.published.PublishedCore` in place of the folder and then load
nothing. Jobs that write (loads, layouts, ingests) take
their target folder as a parameter and default to a fresh folder under the shared
folder the session names for checkpoints.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from .plans import audits, logs, order_patterns, reports, sales
from .plans.load import OrderLoad, order_load
from .plans.published import PublishedCore, audit_core
from .session import session_time_zone
from .sources.raw import read_files, read_statement_log


def _ld(spark: SparkSession, source: str | PublishedCore) -> OrderLoad | PublishedCore:
    return source if isinstance(source, PublishedCore) else order_load(spark, source)


_LOG_SNAPSHOTS: dict[tuple, DataFrame] = {}


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement_log_lines(spark, source_dir)


def statement_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statement log with one row per line, ingested once while its files stay the same.

    Analyses read this day-partitioned table instead of removing resent copies
    from the shipped log each time (a shuffle of the whole log per query).
    """
    from .plans.ingest import ingest_statement_log
    from .session import files_state, fresh_dir
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), files_state(spark, f"{source_dir}/statement_log*"))
    if key not in _LOG_SNAPSHOTS:
        path = fresh_dir(spark, "statement_log") + "/statement_log"
        _LOG_SNAPSHOTS[key] = ingest_statement_log(spark, read_statement_log(spark, source_dir), path,
                                                   session_time_zone(spark))
    return _LOG_SNAPSHOTS[key]


# ------------------------------------------------------------- loads (core tables)

def _loaded(spark, source_dir, table, strict):
    ld = _ld(spark, source_dir)
    if strict:
        audits.enforce_table(ld, table)
    return ld.loaded(table)


def load_outcomes(spark, source_dir, table="customers"):
    """Every staged row of one table with its outcome (loaded, dropped and why, rule break) and rules."""
    return audits.row_outcomes(_ld(spark, source_dir), table)


def load_customers(spark, source_dir, strict=False):
    """Core customers: cleaned, typed, validated, first row per phone.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "customers", strict)


def load_products(spark, source_dir, strict=False):
    """Core product catalog.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "products", strict)


def load_orders(spark, source_dir, strict=False):
    """Core orders of loaded customers.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "orders", strict)


def load_order_items(spark, source_dir, strict=False):
    """Core order lines of loaded orders; unknown products break a rule.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "order_items", strict)


def load_payments(spark, source_dir, strict=False):
    """Core payments of loaded orders with a positive amount.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "payments", strict)


def load_status_history(spark, source_dir, strict=False):
    """Core status history of loaded orders, change times as instants.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "order_status_history", strict)


def load_order_audit(spark, source_dir, strict=False):
    """Core audit rows of loaded orders.

    ``strict`` refuses the table (raises ``LoadRefused`` naming the rules) when any
    row breaks a rule; :func:`load_outcomes` lists every row with its rules.
    """
    return _loaded(spark, source_dir, "order_audit", strict)


# ------------------------------------------------------------- lookups over core

def large_lines(spark, source_dir, threshold=Decimal("1000")):
    """Order lines whose line total is strictly above ``threshold``; one row per line."""
    return reports.large_lines(_ld(spark, source_dir), threshold)


def orders_by_status_channel(spark, source_dir, status="paid", channel="mobile"):
    """Orders with the given current status placed through the given channel."""
    return reports.orders_by_status_channel(_ld(spark, source_dir), status, channel)


def delivered_with_approved_payment(spark, source_dir):
    """Every pair of a delivered status entry and an approved payment of the same order."""
    return reports.delivered_with_approved_payment(_ld(spark, source_dir))


def products_by_brand(spark, source_dir, brand="Nova"):
    """Products of one brand, compared exactly and case-sensitively."""
    return reports.products_by_brand(_ld(spark, source_dir), brand)


def customers_by_carrier(spark, source_dir, prefix="+59596"):
    """Customers whose phone is the carrier prefix followed by exactly seven digits."""
    return reports.customers_by_carrier(_ld(spark, source_dir), prefix)


def orders_by_city(spark, source_dir, city="Ciudad del Este"):
    """Orders of customers whose stored city equals ``city`` exactly."""
    return reports.orders_by_city(_ld(spark, source_dir), city)


def customers_created_before(spark, source_dir, cutoff="2026-01-01 00:00:00"):
    """Customers created strictly before a wall-clock cutoff (no zone on either side)."""
    return reports.customers_created_before(_ld(spark, source_dir), cutoff)


def discount_mismatch(spark, source_dir, tolerance=Decimal("0.01")):
    """Lines whose discounted price is off list price x (1 - discount) by more than ``tolerance``."""
    return reports.discount_mismatch(_ld(spark, source_dir), tolerance)


def small_payments_by_city(spark, source_dir, limit=Decimal("50"), status="approved", city="Luque"):
    """Payments of a status below ``limit`` on orders of customers from one city."""
    return reports.small_payments_by_city(_ld(spark, source_dir), limit, status, city)


def customer_by_email(spark, source_dir, email):
    """Look up one address; case and outer spaces of the parameter do not matter."""
    return reports.customer_by_email(_ld(spark, source_dir), email)


# ------------------------------------------------------------- reconciliation

def rejected_customers(spark, source_dir):
    """Staged customers whose id is not in core, with the phone as staged."""
    return reports.rejected_customers(_ld(spark, source_dir))


def orphan_orders(spark, source_dir):
    """Staged orders whose customer id is NULL or not a core customer."""
    return reports.orphan_orders(_ld(spark, source_dir))


def rejected_audits(spark, source_dir):
    """Staged audit rows whose id did not reach core, with raw old and new values."""
    return reports.rejected_audits(_ld(spark, source_dir))


def zero_payments(spark, source_dir, include_negative=False):
    """Staged payments whose amount rounds to 0.00 (or below, optionally), orphans included."""
    return reports.zero_payments(_ld(spark, source_dir), include_negative)


def load_reconciliation(spark, source_dir):
    """Every staged row's outcome, counted per table; per table the counts sum to staged rows."""
    return audits.load_reconciliation(_ld(spark, source_dir))


def rejected_payments(spark, source_dir):
    """Every staged payment that did not load, with its raw amount and the reason."""
    return audits.rejected_payments(_ld(spark, source_dir))


def orphan_causes(spark, source_dir):
    """Staged child rows whose parent did not load: NULL, staged but rejected, or never staged."""
    return audits.orphan_causes(_ld(spark, source_dir))


def cascade_drop_trace(spark, source_dir):
    """For each customer that failed to load, the staged orders and child rows lost with it."""
    return audits.cascade_drop_trace(_ld(spark, source_dir))


def phone_duplicates(spark, source_dir):
    """Rule-passing customer rows that lost their phone to an earlier row, with the keeper."""
    return audits.phone_duplicates(_ld(spark, source_dir))


# ------------------------------------------------------------- integrity audits

def stale_order_status(spark, source_dir, statuses=("created",)):
    """Orders with an approved payment whose current status is still in ``statuses``."""
    return reports.stale_order_status(_ld(spark, source_dir), statuses)


def unassigned_phones(spark, source_dir):
    """Core customers whose digit after +5959 is not one a carrier uses (6 to 9)."""
    return reports.unassigned_phones(_ld(spark, source_dir))


def order_soft_delete_audit(spark, source_dir):
    """Staged orders (all rows) whose active flag disagrees with their deletion time."""
    return reports.order_soft_delete_audit(_ld(spark, source_dir))


def customer_soft_delete_audit(spark, source_dir):
    """Staged customers (all rows) whose active flag disagrees with their deletion time."""
    return reports.customer_soft_delete_audit(_ld(spark, source_dir))


def missing_status_reason(spark, source_dir):
    """Cancelled or refunded status entries with no reason."""
    return reports.missing_status_reason(_ld(spark, source_dir))


def latest_status_mismatch(spark, source_dir):
    """Orders whose current status differs from the latest status in their history."""
    return reports.latest_status_mismatch(_ld(spark, source_dir))


# ------------------------------------------------------------- rule violations

def not_null_violations(spark, source_dir):
    """Required columns left NULL in rows the load would check, across all seven tables."""
    return audits.not_null_violations(_ld(spark, source_dir))


def length_violations(spark, source_dir):
    """Cleaned values longer than their column's character limit."""
    return audits.length_violations(_ld(spark, source_dir))


def pattern_violations(spark, source_dir):
    """Cleaned values that miss their column's required format."""
    return audits.pattern_violations(_ld(spark, source_dir))


def domain_violations(spark, source_dir):
    """Cleaned code values outside their column's list of allowed values."""
    return audits.domain_violations(_ld(spark, source_dir))


def range_violations(spark, source_dir):
    """Numeric values outside their bounds, as plain decimal text at the column's scale."""
    return audits.range_violations(_ld(spark, source_dir))


def soft_delete_violations(spark, source_dir):
    """Checked customers, products and orders whose active flag and deletion time disagree."""
    return audits.soft_delete_violations(_ld(spark, source_dir))


def line_total_violations(spark, source_dir):
    """Checked order lines whose total is not positive or not unit price times quantity."""
    return audits.line_total_violations(_ld(spark, source_dir))


def status_reason_violations(spark, source_dir):
    """Checked status entries whose reason is not allowed for their status."""
    return audits.status_reason_violations(_ld(spark, source_dir))


def primary_key_violations(spark, source_dir):
    """Key values held by two or more rows the load would keep, per table."""
    return audits.primary_key_violations(_ld(spark, source_dir))


def unique_violations(spark, source_dir):
    """Customer e-mails (after the phone step) and product SKUs shared by several rows."""
    return audits.unique_violations(_ld(spark, source_dir))


def foreign_key_violations(spark, source_dir):
    """Staged rows (repeats included) whose non-NULL link points to no loaded parent."""
    return audits.foreign_key_violations(_ld(spark, source_dir))


def cast_failures(spark, source_dir):
    """Raw texts (all staged rows, dropped ones too) that cannot be read as their column's type."""
    return audits.cast_failures(_ld(spark, source_dir))


def constraint_report(spark, source_dir, strict=False):
    """The per-rule counts a strict load decides on.

    ``strict`` raises ``LoadRefused`` naming the broken rules when there are any.
    """
    report = audits.constraint_report(_ld(spark, source_dir))
    if strict:
        audits.enforce(report)
    return report


# ------------------------------------------------------------- profiles

def duplicate_rows_report(spark, source_dir):
    """Groups of raw rows exported more than once with identical values, per table."""
    return audits.duplicate_rows_report(_ld(spark, source_dir))


def staging_profile(spark, source_dir):
    """Per raw column: rows, NULLs, blanks, approximate distinct values and longest text."""
    return audits.staging_profile(_ld(spark, source_dir))


def manifest_check(spark, source_dir, manifest=None):
    """Each export against its expected row count and column list."""
    return audits.manifest_check(read_files(spark, source_dir), manifest)


# ------------------------------------------------------------- statement log

def log_row_spikes(spark, source_dir, factor=100.0):
    """Statements returning at least ``factor`` times their statement's exact median rows."""
    return logs.log_row_spikes(_log(spark, source_dir), factor, deduplicated=True)


def approx_row_spikes(spark, source_dir, factor=100.0):
    """As :func:`log_row_spikes` with an approximate median (rank error 1/``accuracy``)."""
    return logs.approx_row_spikes(_log(spark, source_dir), factor, deduplicated=True)


def log_unknown_clients(spark, source_dir, allowed=("192.168.1.0/24",)):
    """Connections from client addresses outside every allowed range."""
    return logs.log_unknown_clients(_log(spark, source_dir), allowed, deduplicated=True)


def log_off_hours(spark, source_dir, start=6, end=22, zone="UTC"):
    """Log lines whose hour in ``zone`` is below ``start`` or at least ``end``."""
    return logs.log_off_hours(_log(spark, source_dir), start, end, zone, session_time_zone(spark),
                              deduplicated=True)


def log_role_violations(spark, source_dir, allowed=logs.USER_COMMANDS):
    """Statements whose command the database user's role does not permit."""
    return logs.log_role_violations(_log(spark, source_dir), allowed, deduplicated=True)


def log_compromise_report(spark, source_dir):
    """Sessions with signs of compromise, counted by kind."""
    return logs.log_compromise_report(_log(spark, source_dir), session_time_zone(spark), deduplicated=True)


def log_hourly_activity(spark, source_dir):
    """Activity per server, user and UTC hour: statements, errors, sessions, rows, time."""
    return logs.log_hourly_activity(_log(spark, source_dir), session_time_zone(spark), deduplicated=True)


def log_sessions(spark, source_dir):
    """One row per (server, session_id): who, from where, when, and how much it ran."""
    return logs.log_sessions(_log(spark, source_dir), deduplicated=True)


def approx_clients_per_user(spark, source_dir):
    """Per user and UTC day: connections, and approximately how many client addresses."""
    return logs.approx_clients_per_user(_log(spark, source_dir), session_time_zone(spark),
                                        deduplicated=True)


def statement_fingerprints(spark, source_dir):
    """Executions per statement fingerprint, for logs that carry no statement id."""
    return logs.statement_fingerprints(_log(spark, source_dir), deduplicated=True)


# ------------------------------------------------------------- jobs that write

def _target(spark, target, purpose):
    from .session import fresh_dir
    return target or fresh_dir(spark, purpose)


def _exports(spark, source_dir, source_format):
    if source_format == "csv":
        from .sources.csv import read_csv_exports
        return read_csv_exports(spark, source_dir)
    from .sources.raw import read_exports
    return read_exports(spark, source_dir)


def stage_refresh(spark, source_dir, target=None, source_format="parquet"):
    """Replace the staging layer with the seven exports; ``table_name, staged_rows``.

    ``source_format="csv"`` reads CSV exports in the source dialect, one folder per
    core table name, binding columns by position and refusing ragged rows.
    """
    from .plans.core_load import stage_refresh as refresh
    return refresh(spark, _exports(spark, source_dir, source_format), _target(spark, target, "warehouse"))


def core_load(spark, source_dir, target=None, source_format="parquet"):
    """Strict load: stage, settle in key order, publish the core only if no rule breaks.

    Returns the per-table report; ``published`` tells whether the core changed. Use
    :func:`run_core_load` to end with an error when the load is refused.
    """
    from .plans.core_load import core_load as load
    from .plans.core_load import read_staging
    root = _target(spark, target, "warehouse")
    stage_refresh(spark, source_dir, root, source_format)
    report, _ = load(spark, read_staging(spark, root), root, strict=True)
    return report


def run_core_load(spark, source_dir, target, source_format="parquet"):
    """Strict load that raises :class:`~stagehand.plans.audits.LoadRefused` if refused."""
    from .plans.core_load import read_staging
    from .plans.core_load import run_core_load as run
    stage_refresh(spark, source_dir, target, source_format)
    return run(spark, read_staging(spark, target), target)


def core_load_quarantine(spark, source_dir, target=None, source_format="parquet"):
    """Lenient load: publish rule-passing rows and a quarantine of the rest together."""
    from .plans.core_load import core_load_quarantine as load
    from .plans.core_load import read_staging, stage
    root = _target(spark, target, "warehouse")
    run = stage(spark, _exports(spark, source_dir, source_format), root)
    return load(spark, read_staging(spark, root, run), root, run)


def csv_core_load(spark, source_dir, target=None):
    """Lenient load of the seven CSV exports as the source writes them.

    Customers need no row number: the first row of a phone is the first in the export.
    Returns each loaded customer with its position there and the rows loaded for it.
    """
    from .plans.core_load import loaded_customers_report, publish_with_quarantine, read_staging, stage
    root = _target(spark, target, "warehouse")
    run = stage(spark, _exports(spark, source_dir, "csv"), root)
    return loaded_customers_report(publish_with_quarantine(spark, read_staging(spark, root, run), root, run))


def core_audit_run(spark, source_dir, target=None):
    """Publish the core and run the eighteen lookups and checks over that version.

    See :func:`audit_published_core` for a core that is already published.
    """
    root = _target(spark, target, "warehouse")
    core_load_quarantine(spark, source_dir, root)
    return audit_published_core(spark, root)


def audit_published_core(spark, root, run=None):
    """Run all lookups and checks over one published version of the core and tell which checks hold."""
    import uuid
    core = PublishedCore(spark, root, run)
    return audit_core(core, f"{core.root}/audits/{core.run}-{uuid.uuid4().hex[:8]}")


def core_change_report(spark, root, earlier, later=None):
    """Every row that differs between two published versions of the core under ``root``."""
    from .plans.changes import core_changes
    return core_changes(PublishedCore(spark, root, earlier), PublishedCore(spark, root, later))


def load_delivery(spark, source_dir, target, name=None, source_format="parquet"):
    """Bring the core under ``target`` up to date with one more delivery of the exports."""
    from .plans.incremental import apply_delivery
    return apply_delivery(spark, _exports(spark, source_dir, source_format), target, name)


def csv_stage_round_trip(spark, source_dir, target=None):
    """Write each export as CSV in the source dialect and stage it back unchanged."""
    from .plans.roundtrip import csv_stage_round_trip as round_trip
    from .sources.raw import read_exports
    return round_trip(spark, read_exports(spark, source_dir), _target(spark, target, "csv"))


def write_key_layout(spark, source_dir, target=None, buckets=None):
    """Core tables bucketed and sorted by their join keys."""
    from .plans.layout import write_key_layout as write
    return write(spark, _ld(spark, source_dir), _target(spark, target, "key_layout"), buckets)


def write_filter_layout(spark, source_dir, target=None):
    """Orders, payments and status history arranged by status and time."""
    from .plans.layout import write_filter_layout as write
    return write(spark, _ld(spark, source_dir), _target(spark, target, "filter_layout"))


def statement_log_ingest(spark, source_dir, target=None):
    """Append the shipped log's new lines to a table split by day; return the table."""
    from .plans.ingest import ingest_statement_log
    path = _target(spark, target, "statement_log") + "/statement_log"
    return ingest_statement_log(spark, read_statement_log(spark, source_dir), path,
                                session_time_zone(spark))


def customer_merge_new_export(spark, source_dir, cut, target=None):
    """Merge the customer rows after position ``cut`` into the core built from those up to it."""
    from pyspark.sql import functions as F

    from .plans.customers import merge_new_export
    from .sources.raw import read_export
    rows = read_export(spark, source_dir, "customers")
    merged, _ = merge_new_export(spark, rows.where(F.col("src_row") <= cut),
                                 rows.where(F.col("src_row") > cut),
                                 _target(spark, target, "customer_merge"), session_time_zone(spark))
    return merged


def duplicate_account_clusters(spark, source_dir):
    """Customer ids linked through shared e-mails or phones, with cluster id and size."""
    from .plans.customers import duplicate_account_clusters as clusters
    return clusters(spark, _ld(spark, source_dir))


# ------------------------------------------------------------- streaming

def stream_customer_load(spark, source_dir, target=None):
    """Customer export rows read as a stream; returns the core after all arrivals."""
    from .streaming.customers import stream_customer_load as run
    from .sources.raw import export_path
    from .model import CUSTOMERS
    return run(spark, export_path(source_dir, CUSTOMERS), _target(spark, target, "stream_customers"),
               session_time_zone(spark))


def stream_log_alerts(spark, source_dir, target=None):
    """Statement log read as a stream; returns every alert raised, once per line and kind."""
    from .streaming.log_alerts import stream_log_alerts as run
    return run(spark, f"{source_dir.rstrip('/')}/statement_log.parquet",
               _target(spark, target, "stream_alerts"), session_time_zone(spark))


def stream_status_history_ingest(spark, source_dir, target=None):
    """Status rows read as a stream against the loaded orders; returns the accepted rows."""
    from .streaming.status_history import stream_status_history_ingest as run
    from .sources.raw import export_path
    from .model import ORDER_STATUS_HISTORY
    orders = _ld(spark, source_dir).loaded("orders")
    return run(spark, export_path(source_dir, ORDER_STATUS_HISTORY), orders,
               _target(spark, target, "stream_history"), session_time_zone(spark))


def order_payment_balance(spark, source_dir):
    """Orders whose total differs from the sum of their approved payments."""
    return reports.order_payment_balance(_ld(spark, source_dir))


def product_margin_report(spark, source_dir):
    """Per core product: list price, cost, margin, and what its order lines show."""
    return reports.product_margin_report(_ld(spark, source_dir))


def status_transition_times(spark, source_dir):
    """How long orders take from each status to the next."""
    return order_patterns.status_transition_times(_ld(spark, source_dir))


def status_sequence_violations(spark, source_dir):
    """Status entries, later corrections included, that go backwards or follow a closing status."""
    corrections = spark.read.parquet(f"{source_dir.rstrip('/')}/raw_status_corrections.parquet")
    return order_patterns.status_sequence_violations(_ld(spark, source_dir), corrections)


def products_bought_together(spark, source_dir, min_orders=2):
    """Pairs of products held by the same orders, with how much more often than chance."""
    return order_patterns.products_bought_together(_ld(spark, source_dir), min_orders)


# ------------------------------------------------------------- sales and order records

def sales_cube(spark, source_dir):
    """Sales by month, category, city and channel, with every subtotal ready."""
    return sales.sales_cube(_ld(spark, source_dir))


def customer_cohort_retention(spark, source_dir):
    """Per month of first order and later month: how many of its customers order again."""
    return sales.customer_cohort_retention(_ld(spark, source_dir))


def open_orders_by_day(spark, source_dir, first_day="2024-01-01", last_day="2026-12-31"):
    """Orders waiting in each open status at the end of each UTC day."""
    return sales.open_orders_by_day(_ld(spark, source_dir), session_time_zone(spark), first_day, last_day)


def order_records(spark, source_dir, target=None):
    """Write one JSON record per order with all that belongs to it; returns the records."""
    return sales.write_order_records(spark, _ld(spark, source_dir), _target(spark, target, "order_records") + "/orders")


def core_analyst_copy(spark, source_dir, target=None, secret=None):
    """Publish a copy of the core with pseudonymous customers; returns those customers."""
    from .plans.pseudonyms import core_analyst_copy as copy
    return copy(spark, _ld(spark, source_dir), _target(spark, target, "analyst_copy"), secret)
