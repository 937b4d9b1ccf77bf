"""The typed load of the order model, table by table in foreign-key order.

:class:`OrderLoad` walks customers and products, then orders, then the four child
tables. Each table goes through three steps:

1. :func:`~stagehand.operators.rules.assess_rows` types every staged row, records
   its silent-drop stage against the parent rows that actually loaded, and lists
   the row rules it breaks;
2. :func:`settle` applies the key rules (first row per phone for customers, then
   duplicate primary keys and shared unique values among the surviving rows) and
   gives each staged row exactly one outcome;
3. the loaded table is the rows whose outcome is ``loaded``.

A child reads the loaded rows of its parent, so a dropped customer takes its orders
and their children along. Frames are built once per table and shared by every
report that reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import BY_NAME, CUSTOMERS, TABLES
from ..operators import keys as K
from ..operators import rules as R
from ..session import session_time_zone
from ..spec import TableSpec


def _key_break(flag: str, rule: str, column: str | None, value) -> F.Column:
    item = F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column"),
                    value.cast("string").alias("value"))
    return F.when(F.col(flag), item)


def settle(spec: TableSpec, assessed: DataFrame,
           written: Callable[[DataFrame, str], DataFrame] = lambda values, column: values) -> DataFrame:
    """Apply key rules and give every staged row one ``_outcome``.

    Outcomes, the first that applies: the drop stage from assessment, ``rule_break``
    (a row or key rule), ``duplicate_phone`` (customers: an earlier row kept the
    phone), ``loaded``. Key rules are checked among the rows that survive the
    silent drops; for customers, among the rows that keep their phone.

    ``written`` may write the duplicated values of a column and return the written table.
    Their size is then known before the rows are joined with them, so that a short list
    is sent to the rows and the rows, with all their columns, are not shuffled.
    """
    survivor = F.col("_stage").isNull() | (F.col("_stage") == R.BAD_AMOUNT)
    clean = survivor & (F.size("_breaks") == 0)
    df = assessed.select("*", survivor.alias("_survivor"))
    if spec.first_wins:
        value, order = spec.first_wins
        winners = K.first_per_value(df.where(clean), value, order, [])
        df = df.join(winners.select(value, F.col(f"kept_{order}").alias("_kept_order")), value, "left")
        first = F.coalesce(clean & (F.col(order) == F.col("_kept_order")), F.lit(False))
        df = df.select(*[c for c in df.columns if c != "_kept_order"], first.alias("_first"))
        population = F.col("_first")
    else:
        df = df.select("*", F.lit(False).alias("_first"))
        population = F.col("_survivor")

    pop = df.where(population)
    key_rules = [(spec.key, "primary_key", None)] + [(u, "unique", u) for u in spec.unique]
    items = []
    for column, rule, label in key_rules:
        flag = f"_dup_{column}"
        dups = written(K.duplicated_values(pop, column, column).select(column), column)
        df = df.join(dups.select(column, F.lit(True).alias(flag)), column, "left")
        items.append(_key_break(flag, rule, label, F.col(column)))
    flags = [f"_dup_{column}" for column, _, _ in key_rules]
    in_population = F.coalesce(population, F.lit(False))
    key_breaks = F.when(in_population, F.filter(F.array(*items), lambda x: x.isNotNull())) \
                  .otherwise(F.array().cast(R.BREAK_TYPE))
    breaks = F.concat(F.col("_breaks"), key_breaks)
    lost_first = F.col("_survivor") & (F.size("_breaks") == 0) & ~F.col("_first") \
        if spec.first_wins else F.lit(False)
    df = df.select(*[c for c in df.columns if c not in flags and c != "_breaks"],
                   breaks.alias("_breaks"), lost_first.alias("_lost_first"))
    outcome = (F.when(F.col("_stage").isNotNull(), F.col("_stage"))
                .when(F.size("_breaks") > 0, F.lit(R.RULE_BREAK))
                .when(F.col("_lost_first"), F.lit(R.DUPLICATE_PHONE))
                .otherwise(F.lit(R.LOADED)))
    return df.select(*[c for c in df.columns if c != "_lost_first"], outcome.alias("_outcome"))


def loaded_rows(spec: TableSpec, settled: DataFrame) -> DataFrame:
    """The core table: rows whose outcome is ``loaded``, with the core columns."""
    return settled.where(F.col("_outcome") == R.LOADED).select(*spec.column_names)


class OrderLoad:
    """Frames of one load of the seven exports, built once per table.

    ``staged`` maps core table names to staged DataFrames. With a ``store`` folder
    each table's settled rows are written there once, in foreign-key order, and read
    back: children and every report then scan a written table instead of replaying
    the parents' lineage, and the scans get column pruning and filter pushdown.
    Without a store the frames stay lazy.
    """

    def __init__(self, spark: SparkSession, staged: dict[str, DataFrame],
                 session_zone: str | None = None, store: str | None = None):
        self.spark = spark
        self.staged = staged
        self.zone = session_zone or session_time_zone(spark)
        self.store = store.rstrip("/") if store else None
        self._settled: dict[str, DataFrame] = {}
        self._loaded: dict[str, DataFrame] = {}

    def assessed(self, name: str) -> DataFrame:
        spec = BY_NAME[name]
        parent = self.loaded(spec.parent[1]) if spec.parent else None
        reference = self.loaded(spec.reference[1]) if spec.reference else None
        written = (lambda values, column: self._written(values, f"missing/{name}.{column}")) if self.store else None
        return R.assess_rows(spec, self.staged[name], parent, reference, self.zone, written)

    def _prepare(self, name: str) -> tuple[DataFrame, DataFrame]:
        """The assessed rows and their settled frame; with a store, only missing and duplicated keys are written yet.

        Key-rule branches read only the key columns and the drop stage, and Catalyst
        prunes them to that, so the row rules run once. A first-row-wins step (the
        phone of customers) needs the full rule results in three branches, so those
        assessed rows are kept (memory, spilling to disk) while the table settles;
        if an executor is lost, the kept blocks are rebuilt from lineage.
        """
        spec = BY_NAME[name]
        assessed = self.assessed(name)
        if self.store and spec.first_wins:
            assessed = assessed.persist(StorageLevel.MEMORY_AND_DISK)
        return assessed, settle(spec, assessed, lambda values, column: self._written(values, f"duplicates/{name}.{column}"))

    def _written(self, df: DataFrame, part: str) -> DataFrame:
        if not self.store:
            return df
        df.write.mode("overwrite").parquet(f"{self.store}/{part}")
        return self.spark.read.schema(df.schema).parquet(f"{self.store}/{part}")

    def _store(self, name: str, prepared: tuple[DataFrame, DataFrame]) -> DataFrame:
        assessed, frame = prepared
        if self.store:
            path = f"{self.store}/settled/{name}"
            frame.write.mode("overwrite").option("compression", "zstd").parquet(path)
            if assessed.storageLevel != StorageLevel.NONE:
                assessed.unpersist()
            frame = self.spark.read.parquet(path)
        self._settled[name] = frame
        return frame

    def settled(self, name: str) -> DataFrame:
        """Every staged row with typed columns, ``_breaks`` and one ``_outcome``."""
        if name not in self._settled:
            self._store(name, self._prepare(name))
        return self._settled[name]

    def loaded(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = loaded_rows(BY_NAME[name], self.settled(name))
        return self._loaded[name]

    def checked(self, name: str) -> DataFrame:
        """Rows the table's rules apply to: every staged row not dropped silently."""
        return self.settled(name).where(F.col("_survivor"))

    def phone_winners(self) -> DataFrame:
        """Per phone, the customer row that keeps it: ``phone, kept_src_row, kept_customer_id``."""
        value, order = CUSTOMERS.first_wins
        return self.phone_step().select(value, F.col(order).alias(f"kept_{order}"),
                                        F.col(CUSTOMERS.key).alias(f"kept_{CUSTOMERS.key}"))

    def phone_step(self) -> DataFrame:
        """Customers that break no row rule and keep their phone (first src_row)."""
        return self.settled(CUSTOMERS.name).where(F.col("_first"))

    def materialize(self, parallel: bool = True) -> "OrderLoad":
        """Settle and write every table, level by level of the foreign-key graph.

        Tables of one level (customers and products; the four children of orders)
        do not depend on each other, so their jobs are submitted together and share
        the cluster instead of running one after another.
        """
        levels = key_levels()
        if not parallel:
            for level in levels:
                for name in level:
                    self.settled(name)
            return self
        from concurrent.futures import ThreadPoolExecutor
        for level in levels:
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                list(pool.map(lambda name: self._store(name, self._prepare(name)), level))
        return self


def key_levels() -> list[list[str]]:
    """Tables grouped by depth in the foreign-key graph (parents in earlier groups)."""
    depth: dict[str, int] = {}

    def level(spec: TableSpec) -> int:
        if spec.name not in depth:
            ups = [BY_NAME[link[1]] for link in (spec.parent, spec.reference) if link]
            depth[spec.name] = 1 + max((level(u) for u in ups), default=-1)
        return depth[spec.name]

    for spec in TABLES:
        level(spec)
    return [[s.name for s in TABLES if depth[s.name] == d] for d in range(max(depth.values()) + 1)]


_SNAPSHOTS: dict[tuple, OrderLoad] = {}


def order_load(spark: SparkSession, source_dir: str, store: str | None = None,
               reuse: bool = True) -> OrderLoad:
    """The load of the exports in ``source_dir``, written under ``store``.

    A load is shared by later jobs of the application while the paths, sizes and
    modification times of the exports stay the same; changed exports are loaded anew.
    Pass ``reuse=False`` to load them again in any case. The default store is a fresh folder under the session's
    shared checkpoint folder.
    """
    from ..session import files_state, fresh_dir
    from ..sources.raw import read_exports
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), files_state(spark, f"{source_dir}/raw_*"))
    if reuse and store is None and key in _SNAPSHOTS:
        return _SNAPSHOTS[key]
    ld = OrderLoad(spark, read_exports(spark, source_dir), store=store or fresh_dir(spark, "load"))
    if store is None:
        _SNAPSHOTS[key] = ld
    return ld


__all__ = ["OrderLoad", "order_load", "settle", "loaded_rows", "key_levels"]
