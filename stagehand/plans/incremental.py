"""Keep the published core up to date with deliveries, without loading earlier ones again.

Each delivery's rows are kept as they arrived, next to the core, with the cleaned values that
rows compete for (phone, e-mail, SKU). A delivery can change more than its own rows: an order
loads once its customer does, an earlier customer row takes over a phone, an e-mail that turns
out to be shared withdraws both rows, and a withdrawn parent takes its children along. So for
each table, in foreign-key order:

1. find the keys that the delivery can affect: its own, those of rows that compete with them,
   and those of rows whose parent or referenced row has come or gone;
2. settle the rows with these keys again, together with the rows they compete with, by the
   same rules as a full load;
3. copy the core's other rows and pass the keys that came or went on to the child tables.

The search for affected keys reads key columns only; rules run on affected rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import BY_NAME, TABLES
from ..operators import rules as R
from ..session import session_time_zone
from ..sources.publish import Publication
from ..spec import TableSpec
from .load import key_levels, loaded_rows, settle

ROW = ["_delivery", "_row"]


def contested(spec: TableSpec) -> list[str]:
    """Columns whose values rows compete for: unique ones, then that of the first-row-wins rule."""
    return [*spec.unique, *(spec.first_wins[:1] if spec.first_wins else ())]


def delivered_rows(pub: Publication, spec: TableSpec, deliveries: list[dict]) -> DataFrame:
    """All rows that the given deliveries brought for one table."""
    return pub.spark.read.parquet(*(pub.table_path(d["run"], f"_delivered/{spec.name}") for d in deliveries))


class Delivery:
    """One delivery on its way into the core under ``root``."""

    def __init__(self, spark: SparkSession, exports: dict[str, DataFrame], root: str, name: str | None = None):
        self.spark, self.exports = spark, exports
        self.zone = session_time_zone(spark)
        self.pub = Publication(spark, f"{root.rstrip('/')}/core")
        self.before = self.pub.current_run()
        self.earlier = self.pub.details(self.before).get("deliveries", []) if self.before else []
        if self.before and not self.earlier:
            raise ValueError(f"the core under {root} was not built from deliveries")
        self.run = self.pub.new_run_id()
        self.name = name or self.run
        self.changes: dict[str, DataFrame] = {}

    def written(self, df: DataFrame, part: str, table: str) -> DataFrame:
        path = self.pub.table_path(self.run, f"_{part}/{table}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, spec: TableSpec) -> DataFrame:
        """Write the delivered rows and return those of all deliveries so far."""
        rows = self.exports[spec.name].select(*spec.export_columns)
        values = [R.typed_value(spec.column(c), F.col(c), self.zone).alias(f"_{c}") for c in contested(spec)]
        self.written(rows.select("*", *values, F.lit(len(self.earlier)).alias("_delivery"),
                                 F.monotonically_increasing_id().alias("_row")), "delivered", spec.name)
        return delivered_rows(self.pub, spec, [*self.earlier, {"run": self.run}])

    def affected_keys(self, spec: TableSpec, known: DataFrame) -> DataFrame:
        """Keys of all rows whose outcome the delivery or its changes to other tables can alter."""
        columns = [spec.key, *(f"_{c}" for c in contested(spec))]
        parts = [known.where(F.col("_delivery") == len(self.earlier)).select(*columns)]
        for column, table in (link for link in (spec.parent, spec.reference) if link):
            parts.append(known.join(self.changes[table].select(F.col("key").alias(column)), column, "left_semi").select(*columns))
        touched = reduce(DataFrame.union, parts)
        for column in reversed(columns[1:]):  # who gains or loses a phone can then clash by e-mail
            touched = touched.union(known.join(touched.select(column).distinct(), column, "left_semi").select(*columns))
        return self.written(touched.select(spec.key).where(F.col(spec.key).isNotNull()).distinct(), "keys", spec.name)

    def with_rivals(self, spec: TableSpec, known: DataFrame, keys: DataFrame) -> DataFrame:
        """The rows with the given keys and all rows that decide on them."""
        if not contested(spec):
            return known.join(keys, spec.key, "left_semi")
        columns = [*ROW, *(f"_{c}" for c in contested(spec))]
        rows = known.join(keys, spec.key, "left_semi").select(*columns)
        for column in columns[2:]:
            rows = rows.union(known.join(rows.select(column).distinct(), column, "left_semi").select(*columns))
        return known.join(rows.select(*ROW).distinct(), ROW, "left_semi")

    def apply(self, name: str) -> None:
        """Bring one table up to date; its parents are already."""
        spec = BY_NAME[name]
        known = self.keep(spec)
        keys = self.affected_keys(spec, known) if self.earlier else None
        rows = self.with_rivals(spec, known, keys) if self.earlier else known
        if spec.first_wins:
            rows = self.written(rows, "rows", name)  # several branches read them
        parent, reference = (self.pub.read(link[1], self.run) if link else None for link in (spec.parent, spec.reference))
        settled = settle(spec, R.assess_rows(spec, rows, parent, reference, self.zone),
                         lambda values, column: self.written(values, f"duplicates_{column}", name))
        fresh = loaded_rows(spec, settled)
        if keys is None:
            fresh.write.parquet(self.pub.table_path(self.run, name))
            came = self.pub.read(name, self.run).select(F.col(spec.key).alias("key"), F.lit(True).alias("added"))
            self.changes[name] = self.written(came, "changes", name)
            return
        fresh = self.written(fresh.join(keys, spec.key, "left_semi"), "fresh", name)
        old = self.pub.read(name, self.before)
        fresh.unionByName(old.join(keys, spec.key, "left_anti")).write.parquet(self.pub.table_path(self.run, name))
        was = old.join(keys, spec.key, "left_semi").select(F.col(spec.key).alias("key"))
        now = fresh.select(F.col(spec.key).alias("key"))
        self.changes[name] = self.written(
            now.join(was, "key", "left_anti").select("key", F.lit(True).alias("added"))
            .union(was.join(now, "key", "left_anti").select("key", F.lit(False))), "changes", name)

    def report(self) -> DataFrame:
        """``table_name, added_rows, removed_rows, loaded_rows`` for this delivery."""
        frames = []
        for spec in TABLES:
            changed = self.changes[spec.name].select(F.when(F.col("added"), "added").otherwise("removed").alias("kind"))
            kinds = changed.union(self.pub.read(spec.name, self.run).select(F.lit("loaded")))
            counts = [F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in ("added", "removed", "loaded")]
            frames.append(kinds.agg(*counts).select(F.lit(spec.name).alias("table_name"), "*"))
        return reduce(DataFrame.unionByName, frames)


def apply_delivery(spark: SparkSession, exports: dict[str, DataFrame], root: str, name: str | None = None) -> DataFrame:
    """Bring the core under ``root`` up to date with one more delivery of the seven exports.

    Afterwards the core equals a lenient load of all rows delivered so far. Its seven tables
    are published together; a delivery that stops before that leaves the core and what is
    known of earlier deliveries as they were, and can be run again. A ``name`` that was
    loaded before is refused. Returns what came and went per table.
    """
    delivery = Delivery(spark, exports, root, name)
    if delivery.name in [d["name"] for d in delivery.earlier]:
        raise ValueError(f"delivery {delivery.name} is already in the core")
    for level in key_levels():
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(delivery.apply, level))
    delivery.pub.publish(delivery.run, [s.name for s in TABLES],
                         {"deliveries": [*delivery.earlier, {"name": delivery.name, "run": delivery.run}]})
    return delivery.report()
