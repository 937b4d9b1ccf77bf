"""The whole load: stage seven exports, settle them in key order, publish all or none.

``stage_refresh`` replaces the staging layer. ``core_load`` (strict) and
``core_load_quarantine`` (lenient) then settle the staged tables in foreign-key
order: each table's settled rows are written once and its children read the
written parent rows back. Per-table counts decide publication; the counts are the
only data brought to the driver (seven rows).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import CUSTOMERS, ORDERS, TABLES
from ..operators import rules as R
from ..sources.publish import Publication
from ..sources.raw import absent_defaults, complete_export
from .audits import constraint_report, enforce
from .load import OrderLoad

def write_all(frames: dict[str, DataFrame], path_of) -> None:
    """Write independent tables concurrently (one Spark job each, submitted together)."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        list(pool.map(lambda item: item[1].write.mode("errorifexists").option("compression", "zstd").parquet(path_of(item[0])),
                      frames.items()))


SILENT = (R.NULL_PARENT, R.ORPHAN, R.NONPOSITIVE_AMOUNT, R.DUPLICATE_PHONE)
BROKEN = (R.BAD_AMOUNT, R.RULE_BREAK)


def stage(spark: SparkSession, exports: dict[str, DataFrame], root: str) -> str:
    """Replace all seven staging tables together; returns the id of the staging run.

    Values are written unchanged (no trimming or casting). If any export fails to
    read, for example a CSV row with the wrong number of fields, no marker is
    written and the previous staging stays current.
    """
    pub = Publication(spark, f"{root.rstrip('/')}/staging")
    run = pub.new_run_id()
    write_all({spec.name: exports[spec.name] for spec in TABLES}, lambda name: pub.table_path(run, name))
    pub.publish(run, [s.name for s in TABLES])
    return run


def stage_refresh(spark: SparkSession, exports: dict[str, DataFrame], root: str) -> DataFrame:
    """As :func:`stage`; returns ``table_name, staged_rows``."""
    return staged_counts(read_staging(spark, root, stage(spark, exports, root)))


def staged_counts(staged: dict[str, DataFrame]) -> DataFrame:
    frames = [staged[s.name].agg(F.count(F.lit(1)).alias("staged_rows"))
                .select(F.lit(s.name).alias("table_name"), "staged_rows") for s in TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_staging(spark: SparkSession, root: str, run: str | None = None) -> dict[str, DataFrame]:
    """The staging tables of one run, by default the newest."""
    pub = Publication(spark, f"{root.rstrip('/')}/staging")
    run = run or pub.current_run()
    return {s.name: pub.read(s.name, run) for s in TABLES}


def outcome_counts(ld: OrderLoad) -> DataFrame:
    """Per table: staged, silently dropped, rule-breaking and loaded rows."""
    frames = []
    for spec in TABLES:
        o = F.col("_outcome")
        frames.append(ld.settled(spec.name).agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(o.isin(*SILENT)).alias("dropped_rows"),
            F.count_if(o.isin(*BROKEN)).alias("violations"),
            F.count_if(o == R.LOADED).alias("loaded_rows"))
            .select(F.lit(spec.name).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _settle_all(spark: SparkSession, staged: dict[str, DataFrame], pub: Publication,
                run: str) -> OrderLoad:
    ld = OrderLoad(spark, staged, store=pub.table_path(run, "_settled"))
    return ld.materialize()


def core_load(spark: SparkSession, staged: dict[str, DataFrame], root: str,
              strict: bool = True) -> tuple[DataFrame, bool]:
    """Strict load of staged tables into the core under ``root``.

    Returns the per-table report and whether the core was published. The seven
    core tables are published together only when no row breaks a rule; otherwise
    the previously published core stays readable.
    """
    report, published, _ = _core_load(spark, staged, root, strict)
    return report, published


def _core_load(spark: SparkSession, staged: dict[str, DataFrame], root: str,
               strict: bool) -> tuple[DataFrame, bool, OrderLoad]:
    pub = Publication(spark, f"{root.rstrip('/')}/core")
    run = pub.new_run_id()
    ld = _settle_all(spark, staged, pub, run)
    counts = outcome_counts(ld)
    rows = counts.collect()
    published = all(r["violations"] == 0 for r in rows) or not strict
    if published:
        write_all({spec.name: ld.loaded(spec.name) for spec in TABLES},
                  lambda name: pub.table_path(run, name))
        pub.publish(run, [s.name for s in TABLES])
    report = spark.createDataFrame(
        [(r["table_name"], r["staged_rows"], r["dropped_rows"], r["violations"],
          r["staged_rows"] - r["dropped_rows"] - r["violations"], published) for r in rows],
        "table_name string, staged_rows bigint, dropped_rows bigint, violations bigint, "
        "loaded_rows bigint, published boolean")
    return report, published, ld


def run_core_load(spark: SparkSession, staged: dict[str, DataFrame], root: str) -> DataFrame:
    """Strict load that ends with :class:`LoadRefused` when it does not publish."""
    report, published, ld = _core_load(spark, staged, root, strict=True)
    if not published:
        enforce(constraint_report(ld))
    return report


def quarantine_rows(ld: OrderLoad) -> DataFrame:
    """Rows set aside: table, the raw row as JSON, and the names of the rules broken."""
    frames = []
    for spec in TABLES:
        raw = R.raw_struct(spec)
        frames.append(ld.settled(spec.name).where(F.col("_outcome").isin(*BROKEN))
                        .select(F.lit(spec.name).alias("table_name"),
                                F.to_json(raw).alias("raw_row"),
                                F.array_distinct(F.transform("_breaks", lambda b: b["rule"]))
                                 .alias("rules")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_with_quarantine(spark: SparkSession, staged: dict[str, DataFrame], root: str,
                            staging_run: str | None = None) -> OrderLoad:
    """Lenient load: publish every rule-passing row and a quarantine of the rest, together.

    The published version records the staging run it was loaded from.
    """
    pub = Publication(spark, f"{root.rstrip('/')}/core")
    run = pub.new_run_id()
    ld = _settle_all(spark, staged, pub, run)
    tables = {spec.name: ld.loaded(spec.name) for spec in TABLES}
    tables["quarantine"] = quarantine_rows(ld)
    write_all(tables, lambda name: pub.table_path(run, name))
    pub.publish(run, [s.name for s in TABLES] + ["quarantine"], {"staging": staging_run})
    return ld


def core_load_quarantine(spark: SparkSession, staged: dict[str, DataFrame], root: str,
                         staging_run: str | None = None) -> DataFrame:
    """As :func:`publish_with_quarantine`; returns staged, dropped, quarantined and loaded rows per table."""
    counts = outcome_counts(publish_with_quarantine(spark, staged, root, staging_run))
    return counts.select("table_name", "staged_rows", "dropped_rows",
                         F.col("violations").alias("quarantined_rows"), "loaded_rows")


def default_column_load(spark: SparkSession, exports: dict[str, DataFrame], root: str,
                        started_at: dt.datetime | None = None) -> DataFrame:
    """Lenient load of exports that may lack columns with a declared default.

    The report of :func:`core_load_quarantine` with ``defaulted_columns``, the columns
    filled. ``started_at`` is the one time that every defaulted change time gets.
    """
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    run = stage(spark, {s.name: complete_export(s, exports[s.name], started_at) for s in TABLES}, root)
    report = core_load_quarantine(spark, read_staging(spark, root, run), root, run)
    filled = spark.createDataFrame([(s.name, absent_defaults(s, exports[s.name])) for s in TABLES],
                                   "table_name string, defaulted_columns array<string>")
    return report.join(filled, "table_name")


def loaded_customers_report(ld: OrderLoad) -> DataFrame:
    """Each loaded customer with its position in the export and what was loaded for it.

    Child rows are counted per order and then per customer, so no row is multiplied by a join.
    """
    customers = ld.settled(CUSTOMERS.name).where(F.col("_outcome") == R.LOADED)
    per_order = ld.loaded(ORDERS.name).select("order_id", "customer_id")
    names = {"order_items": "items_loaded", "payments": "payments_loaded",
             "order_status_history": "history_loaded", "order_audit": "audits_loaded"}
    for table, name in names.items():
        per_order = per_order.join(ld.loaded(table).groupBy("order_id").agg(F.count(F.lit(1)).alias(name)), "order_id", "left")
    counts = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_loaded"), *[F.sum(name).alias(name) for name in names.values()])
    return customers.join(counts, "customer_id", "left").select(
        *CUSTOMERS.column_names, F.col("src_row").alias("export_row"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("orders_loaded", *names.values())])
