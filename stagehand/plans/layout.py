"""Physical layouts of the core tables for cheap joins, lookups and filters.

Key layout: each table is bucketed and sorted by its join key, so two tables with
the same bucket count join on that key with no exchange on either side. Order
lines also carry a Parquet bloom filter on ``product_id``, so a lookup by product
skips row groups that cannot hold it.

Filter layout: orders and payments are split into folders by status (an equality
filter reads one folder) and sorted by time inside them; status history is range
partitioned and sorted by ``changed_at`` so each file covers a narrow time span and
Parquet min/max statistics skip files and row groups outside a time filter. Range
partitioning, rather than hashing the status, keeps a status that holds a third of
all rows from landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import BY_NAME, TABLES
from ..sources.publish import Publication
from .load import OrderLoad

# Bucket (join) key, sort columns and bloom-filtered lookup columns per table.
KEY_LAYOUT = {
    "customers": ("customer_id", ["customer_id"], []),
    "products": ("product_id", ["product_id"], []),
    "orders": ("order_id", ["order_id"], ["customer_id"]),
    "order_items": ("order_id", ["order_id"], ["product_id"]),
    "payments": ("order_id", ["order_id"], []),
    "order_status_history": ("order_id", ["order_id"], []),
    "order_audit": ("order_id", ["order_id"], []),
}

# The key each table is looked up or joined by first.
KEY_COLUMN = {"customers": "customer_id", "products": "product_id", "orders": "customer_id",
              "order_items": "order_id", "payments": "order_id",
              "order_status_history": "order_id", "order_audit": "order_id"}


def write_key_layout(spark: SparkSession, ld: OrderLoad, root: str, buckets: int | None = None,
                     database: str = "default") -> DataFrame:
    """Write the seven core tables bucketed by key as tables of the session catalog.

    Table names carry the run id; the set is published as one run. Returns
    ``table_name, key_column, rows``.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pub = Publication(spark, root)
    run = pub.new_run_id()
    suffix = run.replace("-", "_")
    frames = []
    for spec in TABLES:
        bucket_key, sort_cols, bloom = KEY_LAYOUT[spec.name]
        # One task per bucket, so that each bucket is one file.
        writer = (ld.loaded(spec.name).repartition(buckets, bucket_key).write.mode("errorifexists")
                  .bucketBy(buckets, bucket_key).sortBy(*sort_cols)
                  .option("path", pub.table_path(run, spec.name)))
        for column in bloom:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        table = f"{database}.{spec.name}_{suffix}"
        writer.saveAsTable(table)
        frames.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(spec.name).alias("table_name"),
                              F.lit(KEY_COLUMN[spec.name]).alias("key_column"), "rows"))
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(pub.table_path(run, "_buckets"))
    pub.publish(run, [f"{s.name}_{suffix}" for s in TABLES])
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_layout_tables(spark: SparkSession, root: str, database: str = "default") -> dict[str, DataFrame]:
    """The current key-layout tables, re-registered in this session's catalog if needed."""
    pub = Publication(spark, root)
    run = pub.current_run()
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    suffix = run.replace("-", "_")
    buckets = pub.read("_buckets", run).first()["buckets"]
    out = {}
    for spec in TABLES:
        table = f"{database}.{spec.name}_{suffix}"
        if not spark.catalog.tableExists(table):
            bucket_key, sort_cols, _ = KEY_LAYOUT[spec.name]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pub.read(spec.name, run).schema)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
                      f"CLUSTERED BY ({bucket_key}) SORTED BY ({', '.join(sort_cols)}) INTO {buckets} BUCKETS "
                      f"LOCATION '{pub.table_path(run, spec.name)}'")
        out[spec.name] = spark.table(table)
    return out


FILTER_LAYOUT = {
    "orders": ("current_status", "order_datetime"),
    "payments": ("payment_status", "payment_datetime"),
    "order_status_history": (None, "changed_at"),
}


def write_filter_layout(spark: SparkSession, ld: OrderLoad, root: str,
                        partitions: int | None = None) -> DataFrame:
    """Write orders, payments and status history arranged by status and time.

    Returns ``table_name, rows`` over the written tables.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pub = Publication(spark, root)
    run = pub.new_run_id()
    frames = []
    for name, (status, time_col) in FILTER_LAYOUT.items():
        df = ld.loaded(name)
        columns = BY_NAME[name].column_names
        path = pub.table_path(run, name)
        if status:
            arranged = (df.repartitionByRange(partitions, status, time_col)
                          .sortWithinPartitions(status, time_col))
            arranged.write.mode("errorifexists").partitionBy(status).parquet(path)
        else:
            arranged = df.repartitionByRange(partitions, time_col).sortWithinPartitions(time_col)
            arranged.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path).select(*columns)
        frames.append(written.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    pub.publish(run, list(FILTER_LAYOUT))
    return reduce(lambda a, b: a.unionByName(b), frames)
