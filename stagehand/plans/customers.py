"""Customer-specific jobs: merging a later export, and linked-account clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean as C
from ..model import CUSTOMERS
from ..operators import keys as K
from ..operators import rules as R
from ..operators.clusters import connected_components
from ..sources.publish import Publication
from .load import OrderLoad, loaded_rows, settle

CUSTOMER_COLUMNS = CUSTOMERS.column_names


def merge_new_export(spark: SparkSession, existing_rows: DataFrame, new_rows: DataFrame,
                     root: str | None = None, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Merge a later customer export into the core built from ``existing_rows``.

    The existing core is the load of ``existing_rows``. New rows are cleaned and
    checked by the row rules; per phone not yet in the core, the rule-passing row with
    the smallest ``src_row`` is a candidate. A candidate whose id or e-mail is already
    in the core, or shared with another candidate, is rejected. Existing rows never
    change. Returns ``(merged, rejected)``; with ``root`` both are published together.
    """
    pub = Publication(spark, root) if root else None
    run = pub.new_run_id() if pub else None

    def written(df: DataFrame, name: str) -> DataFrame:
        # Both inputs are read by several branches below; with a target they are
        # written once into the run folder and read back.
        if pub is None:
            return df
        path = pub.table_path(run, f"_work_{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    existing = written(loaded_rows(CUSTOMERS, settle(CUSTOMERS, R.assess_rows(
        CUSTOMERS, existing_rows, session_zone=zone))), "existing")
    assessed = written(R.assess_rows(CUSTOMERS, new_rows, session_zone=zone), "assessed")
    broken = assessed.where(F.size("_breaks") > 0).select(
        "customer_id", "src_row", F.lit("rule_break").alias("reason"))
    passing = assessed.where(F.size("_breaks") == 0)
    known_phones = existing.select("phone").withColumn("_known", F.lit(True))
    passing = passing.join(known_phones, "phone", "left")
    phone_taken = passing.where(F.col("_known")).select(
        "customer_id", "src_row", F.lit("phone_in_core").alias("reason"))
    fresh = passing.where(F.col("_known").isNull()).drop("_known")
    winners = K.first_per_value(fresh, "phone", "src_row", [])
    fresh = fresh.join(winners, "phone").withColumn("_first", F.col("src_row") == F.col("kept_src_row"))
    later = fresh.where(~F.col("_first")).select(
        "customer_id", "src_row", F.lit("duplicate_phone").alias("reason"))
    candidates = fresh.where(F.col("_first"))
    core_ids = existing.select("customer_id").withColumn("_id_in_core", F.lit(True))
    core_emails = existing.select("email").withColumn("_email_in_core", F.lit(True))
    dup_ids = K.duplicated_values(candidates, "customer_id", "customer_id").select(
        "customer_id", F.lit(True).alias("_id_shared"))
    dup_emails = K.duplicated_values(candidates, "email", "email").select(
        "email", F.lit(True).alias("_email_shared"))
    judged = (candidates.join(core_ids, "customer_id", "left").join(core_emails, "email", "left")
                        .join(dup_ids, "customer_id", "left").join(dup_emails, "email", "left"))
    reason = (F.when(F.col("_id_in_core"), "id_in_core").when(F.col("_email_in_core"), "email_in_core")
               .when(F.col("_id_shared"), "id_shared").when(F.col("_email_shared"), "email_shared"))
    judged = judged.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select(*CUSTOMER_COLUMNS)
    rejected = (broken.unionByName(phone_taken).unionByName(later)
                .unionByName(judged.where(F.col("reason").isNotNull())
                             .select("customer_id", "src_row", "reason")))
    merged = existing.unionByName(accepted)
    if pub is not None:
        merged.write.parquet(pub.table_path(run, "customers"))
        rejected.write.parquet(pub.table_path(run, "rejected"))
        pub.publish(run, ["customers", "rejected"])
        return pub.read("customers", run), pub.read("rejected", run)
    return merged, rejected


def account_links(staged_customers: DataFrame) -> DataFrame:
    """``id, value`` pairs: each staged row's cleaned e-mail and phone, tagged by kind."""
    email = C.normalize_email(F.col("email"))
    phone = C.clean_trim(F.col("phone"))
    pairs = F.array(F.struct(F.lit("email").alias("kind"), email.alias("v")),
                    F.struct(F.lit("phone").alias("kind"), phone.alias("v")))
    links = staged_customers.select(F.col("customer_id").alias("id"), F.inline(pairs))
    return (links.where(F.col("v").isNotNull() & (F.col("v") != ""))
                 .select("id", F.concat_ws(":", "kind", "v").alias("value")))


def duplicate_account_clusters(spark: SparkSession, ld: OrderLoad) -> DataFrame:
    """Customer ids linked, directly or through others, by a shared e-mail or phone.

    One row per id in a cluster of two or more ids: ``customer_id, cluster_id``
    (smallest id of the cluster), ``cluster_size``.
    """
    components = connected_components(spark, account_links(ld.staged["customers"]))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes.where(F.col("cluster_size") >= 2), "component")
                      .select(F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"),
                              "cluster_size"))
