"""Data-quality reports: rule violations, reconciliation of every staged row, profiles.

Violation reports read the ``_breaks`` arrays that assessment attaches to each row,
so every rule is evaluated once, in one projection per table, and a report is an
``explode`` plus a filter. Key-rule reports aggregate map-side before they shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import BY_NAME, CHILD_TABLES, CUSTOMERS, DICTIONARY_MANIFEST, ORDERS, PRODUCTS, TABLES
from ..operators import keys as K
from ..operators import rules as R
from ..spec import KEY, TableSpec
from .load import OrderLoad


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _exploded(ld: OrderLoad, spec: TableSpec, rows: DataFrame, rule: str,
              value: Column | None = None, value_name: str = "value") -> DataFrame:
    out = (rows.select(F.col("_row_id"), F.explode("_breaks").alias("b"))
               .where(F.col("b.rule") == rule))
    cols = [F.lit(spec.name).alias("table_name"), F.col("_row_id").alias("row_id"),
            F.col("b.column").alias("column_name")]
    if value is not None:
        cols.append(value.alias(value_name))
    return out.select(*cols)


def _rule_report(ld: OrderLoad, rule: str, value: Column | None = None,
                 value_name: str = "value", tables=TABLES) -> DataFrame:
    frames = [_exploded(ld, spec, ld.checked(spec.name), rule, value, value_name)
              for spec in tables]
    return _union(frames)


def not_null_violations(ld: OrderLoad) -> DataFrame:
    """Required columns left NULL in rows the load would check, across all seven tables."""
    return _rule_report(ld, "not_null")


def length_violations(ld: OrderLoad) -> DataFrame:
    """Cleaned values longer than their column's character limit."""
    return _rule_report(ld, "length", F.col("b.value").cast("int"), "length")


def pattern_violations(ld: OrderLoad) -> DataFrame:
    """Cleaned values that miss their column's required format."""
    return _rule_report(ld, "pattern", F.col("b.value"))


def domain_violations(ld: OrderLoad) -> DataFrame:
    """Cleaned code values outside their column's list of allowed values."""
    return _rule_report(ld, "domain", F.col("b.value"))


def range_violations(ld: OrderLoad) -> DataFrame:
    """Numeric values outside their bounds, as plain decimal text at the column's scale."""
    return _rule_report(ld, "range", F.col("b.value"))


def _has_rule(rule: str) -> Column:
    return F.exists("_breaks", lambda b: b["rule"] == F.lit(rule))


def soft_delete_violations(ld: OrderLoad) -> DataFrame:
    """Checked customers, products and orders whose active flag and deletion time disagree."""
    frames = []
    for spec in (CUSTOMERS, PRODUCTS, ORDERS):
        frames.append(ld.checked(spec.name).where(_has_rule("soft_delete"))
                        .select(F.lit(spec.name).alias("table_name"), F.col("_row_id").alias("row_id"),
                                "is_active", "deleted_at"))
    return _union(frames)


def line_total_violations(ld: OrderLoad) -> DataFrame:
    """Checked order lines whose total is not positive or not unit price times quantity."""
    return (ld.checked("order_items").where(_has_rule("line_total"))
              .select("order_item_id", "quantity", "unit_price", "line_total",
                      R.line_total_expected(F.col("quantity"), F.col("unit_price")).alias("expected")))


def status_reason_violations(ld: OrderLoad) -> DataFrame:
    """Checked status entries whose reason is not allowed for their status."""
    return (ld.checked("order_status_history").where(_has_rule("status_reason"))
              .select("status_history_id", "order_id", "status", "reason"))


def _key_population(ld: OrderLoad, spec: TableSpec) -> DataFrame:
    return ld.phone_step() if spec is CUSTOMERS else ld.checked(spec.name)


def primary_key_violations(ld: OrderLoad) -> DataFrame:
    """Key values held by two or more rows the load would keep, per table."""
    frames = []
    for spec in TABLES:
        dups = K.duplicated_values(_key_population(ld, spec), spec.key, "row_id")
        frames.append(dups.select(F.lit(spec.name).alias("table_name"), "row_id", "occurrences"))
    return _union(frames)


def unique_violations(ld: OrderLoad) -> DataFrame:
    """Customer e-mails (after the phone step) and product SKUs shared by several rows."""
    frames = []
    for spec in (CUSTOMERS, PRODUCTS):
        for column in spec.unique:
            dups = K.duplicated_values(_key_population(ld, spec), column, "value")
            frames.append(dups.select(F.lit(spec.name).alias("table_name"),
                                      F.lit(column).alias("column_name"), "value", "occurrences"))
    return _union(frames)


def _links() -> list[tuple[TableSpec, str, TableSpec]]:
    links = [(ORDERS, "customer_id", CUSTOMERS)]
    for spec in CHILD_TABLES:
        links.append((spec, "order_id", ORDERS))
    links.append((BY_NAME["order_items"], "product_id", PRODUCTS))
    return links


def foreign_key_violations(ld: OrderLoad) -> DataFrame:
    """Staged rows (repeats included) whose non-NULL link points to no loaded parent."""
    frames = []
    for child, column, parent in _links():
        keys = ld.loaded(parent.name).select(F.col(parent.key).alias(column)).distinct()
        orphans = (ld.staged[child.name].where(F.col(column).isNotNull())
                     .join(keys, column, "left_anti"))
        frames.append(orphans.select(F.lit(child.name).alias("table_name"),
                                     F.col(child.key).alias("row_id"),
                                     F.lit(column).alias("column_name"),
                                     F.col(column).alias("parent_id")))
    return _union(frames)


def cast_failures(ld: OrderLoad) -> DataFrame:
    """Raw texts (all staged rows, dropped ones too) that cannot be read as their column's type.

    Casts are checked on every staged row during assessment, so this reads the
    settled rows' ``cast`` breaks, which carry the raw text.
    """
    frames = [ld.settled(spec.name)
                .select(F.col("_row_id"), F.explode("_breaks").alias("b"))
                .where(F.col("b.rule") == "cast")
                .select(F.lit(spec.name).alias("table_name"), F.col("_row_id").alias("row_id"),
                        F.col("b.column").alias("column_name"), F.col("b.value").alias("value"))
              for spec in TABLES]
    return _union(frames)


REPORTED_RULES = ("not_null", "length", "pattern", "domain", "range", "soft_delete", "line_total",
                  "status_reason", "foreign_key", "cast", "primary_key", "unique")


def constraint_report(ld: OrderLoad) -> DataFrame:
    """Rule breaks per table, rule and column over every row the load would check.

    A row breaking several rules counts once under each; duplicate keys count every
    occurrence. Rows that drop silently are not counted, except payments whose amount
    cannot be read. The result is small (tables x rules x columns).
    """
    frames = []
    for spec in TABLES:
        settled = ld.settled(spec.name)
        exploded = settled.select(F.lit(spec.name).alias("table_name"), F.col("_survivor"),
                                  F.explode("_breaks").alias("b"))
        unreadable = (F.col("b.rule") == "cast") & (F.col("b.column") == F.lit(spec.positive_amount))
        frames.append(exploded.where(F.col("_survivor") | unreadable))
    exploded = _union(frames).where(F.col("b.rule").isin(*REPORTED_RULES))
    return (exploded.groupBy("table_name", F.col("b.rule").alias("rule"),
                             F.col("b.column").alias("column_name"))
                    .agg(F.count(F.lit(1)).alias("violations")))


class LoadRefused(RuntimeError):
    """A strict load found rule breaks and publishes nothing."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


def enforce(report: DataFrame) -> None:
    """Strict mode: raise :class:`LoadRefused` naming every broken rule, if any."""
    rows = report.where(F.col("violations") > 0).collect()
    if rows:
        names = sorted({f"{r['table_name']}.{r['rule']}"
                        + (f"({r['column_name']})" if r["column_name"] else "")
                        + f"={r['violations']}" for r in rows})
        raise LoadRefused("load refused, rules broken: " + ", ".join(names), rows)


def row_outcomes(ld: OrderLoad, table: str) -> DataFrame:
    """Every staged row of one table: its key, outcome, broken rules and the raw row.

    Rules read ``rule`` or ``rule(column)``; rows dropped silently carry their drop
    reason as the outcome and no rules.
    """
    spec = BY_NAME[table]
    names = F.transform("_breaks", lambda b: F.when(b["column"].isNull(), b["rule"])
                        .otherwise(F.concat(b["rule"], F.lit("("), b["column"], F.lit(")"))))
    rules = F.when(F.col("_outcome").isin(*R.SILENT_DROPS), F.array().cast("array<string>")).otherwise(names)
    return ld.settled(table).select(F.col("_row_id").alias("row_id"), F.col("_outcome").alias("outcome"),
                                    rules.alias("rules"), F.to_json(R.raw_struct(spec)).alias("raw_row"))


def enforce_table(ld: OrderLoad, table: str) -> None:
    """Strict mode for one table: raise :class:`LoadRefused` if any row breaks a rule.

    The decision reads one row at most; the error then names the table's rules.
    """
    broken = ld.settled(table).where(F.col("_outcome").isin(R.RULE_BREAK, R.BAD_AMOUNT))
    if broken.limit(1).count():
        enforce(constraint_report(ld).where(F.col("table_name") == table))


# ---------------------------------------------------------------- reconciliation

def load_reconciliation(ld: OrderLoad) -> DataFrame:
    """Every staged row's outcome, counted per table; per table the counts sum to staged rows."""
    frames = [ld.settled(spec.name).groupBy(F.col("_outcome").alias("outcome"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(spec.name).alias("table_name"), "outcome", "rows")
              for spec in TABLES]
    return _union(frames)


def rejected_payments(ld: OrderLoad) -> DataFrame:
    """Every staged payment that did not load, with its raw amount and the reason."""
    return (ld.settled("payments").where(F.col("_outcome") != R.LOADED)
              .select("payment_id", "order_id", F.col(R.raw_name("amount")).alias("amount"),
                      F.col("_outcome").alias("outcome")))


def orphan_causes(ld: OrderLoad) -> DataFrame:
    """Staged child rows whose parent did not load: NULL, staged but rejected, or never staged."""
    frames = []
    for child, column, parent in _links()[:-1]:
        # One row per staged parent key, so that each child table is joined once.
        key = F.col(parent.key).alias(column)
        parents = (ld.staged[parent.name].select(key, F.lit(False).alias("_loaded"))
                     .union(ld.loaded(parent.name).select(key, F.lit(True)))
                     .groupBy(column).agg(F.max("_loaded").alias("_loaded")))
        rows = (ld.staged[child.name].select(child.key, column).join(parents, column, "left")
                  .where(~F.coalesce("_loaded", F.lit(False))))
        cause = (F.when(F.col(column).isNull(), "null_parent")
                  .when(F.col("_loaded").isNotNull(), "parent_rejected").otherwise("parent_missing"))
        frames.append(rows.select(F.lit(child.name).alias("table_name"),
                                  F.col(child.key).alias("row_id"),
                                  F.col(column).alias("parent_id"), cause.alias("cause")))
    return _union(frames)


def cascade_drop_trace(ld: OrderLoad) -> DataFrame:
    """For each customer that failed to load, the staged orders and child rows lost with it.

    Child rows are counted per order id first (a partial aggregate), then attached to
    the distinct (customer, order id) pairs of the lost orders.
    """
    core_customers = ld.loaded("customers").select("customer_id")
    lost_customers = (ld.staged["customers"].select("customer_id").distinct()
                        .join(core_customers, "customer_id", "left_anti"))
    lost_orders = ld.staged["orders"].join(lost_customers, "customer_id", "left_semi")
    per_customer = lost_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_lost"))
    pairs = lost_orders.select("customer_id", "order_id").distinct()
    core_orders = ld.loaded("orders").select("order_id")
    names = {"order_items": "items_lost", "payments": "payments_lost",
             "order_status_history": "history_lost", "order_audit": "audits_lost"}
    frames = []
    for spec in CHILD_TABLES:
        per_order = (ld.staged[spec.name].select("order_id")
                       .join(core_orders, "order_id", "left_anti")
                       .groupBy("order_id").agg(F.count(F.lit(1)).alias("n")))
        frames.append(per_order.select("order_id", F.lit(names[spec.name]).alias("what"), "n"))
    counts = _union(frames)
    lost_children = (pairs.join(counts, "order_id").groupBy("customer_id")
                          .pivot("what", list(names.values())).agg(F.sum("n")))
    out = per_customer.join(lost_customers, "customer_id", "right").join(lost_children, "customer_id", "left")
    return out.select("customer_id",
                      F.coalesce(F.col("orders_lost"), F.lit(0)).cast("bigint").alias("orders_lost"),
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names.values()])


def phone_duplicates(ld: OrderLoad) -> DataFrame:
    """Rule-passing customer rows that lost their phone to an earlier row, with the keeper."""
    lost = ld.settled("customers").where(F.col("_outcome") == R.DUPLICATE_PHONE)
    return (lost.join(ld.phone_winners(), "phone")
                .select("customer_id", "src_row", "phone", "kept_customer_id", "kept_src_row"))


# ---------------------------------------------------------------- profiles and manifests

def duplicate_rows_report(ld: OrderLoad) -> DataFrame:
    """Groups of raw rows exported more than once with identical values, per table.

    NULL equals NULL and text compares exactly; customers ignore ``src_row``.
    """
    frames = []
    for spec in TABLES:
        groups = (ld.staged[spec.name].groupBy(*spec.column_names)
                    .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
        frames.append(groups.select(F.lit(spec.name).alias("table_name"),
                                    F.col(spec.key).alias("row_id"), "copies"))
    return _union(frames)


def staging_profile(ld: OrderLoad, relative_sd: float = 0.01) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, approximate distinct values and longest text.

    Each row is unpivoted into (column, value) pairs and aggregated per column; every
    aggregate merges partial results, so a column's group never gathers its values.
    """
    frames = []
    for spec in TABLES:
        df = ld.staged[spec.name]
        names = spec.export_columns
        pairs = [F.struct(F.lit(name).alias("column_name"),
                          F.col(name).cast("string").alias("value"),
                          F.lit(name in spec.column_names and spec.column(name).kind != KEY)
                           .alias("is_text"))
                 for name in names]
        cells = df.select(F.inline(F.array(*pairs)))
        text = F.col("is_text")
        frames.append(cells.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_if(text & (F.trim(F.col("value")) == "")).alias("blanks"),
            F.approx_count_distinct("value", relative_sd).cast("double").alias("approx_distinct"),
            F.max(F.when(text, F.char_length("value"))).alias("max_length"))
            .select(F.lit(spec.name).alias("table_name"), "column_name", "rows", "nulls",
                    "blanks", "approx_distinct", "max_length"))
    return _union(frames)


def manifest_check(exports: dict[str, DataFrame], manifest: dict | None = None) -> DataFrame:
    """Each export, as its files are, against its expected row count and column list."""
    manifest = manifest or DICTIONARY_MANIFEST
    frames = []
    for spec in TABLES:
        expected_rows, expected_cols = manifest[spec.name]
        actual_cols = exports[spec.name].columns
        missing = [c for c in expected_cols if c not in actual_cols]
        extra = [c for c in actual_cols if c not in expected_cols]
        counted = exports[spec.name].agg(F.count(F.lit(1)).alias("actual_rows"))
        frames.append(counted.select(
            F.lit(spec.name).alias("table_name"),
            F.lit(expected_rows).cast("bigint").alias("expected_rows"),
            "actual_rows",
            (F.col("actual_rows") == F.lit(expected_rows)).alias("rows_match"),
            F.lit(list(actual_cols) == list(expected_cols)).alias("columns_match"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns")))
    return _union(frames)
