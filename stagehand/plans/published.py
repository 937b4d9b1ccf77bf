"""Queries over a core that a load has published, without loading again."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLES
from ..sources.publish import Publication
from . import reports
from .core_load import read_staging, write_all
from .incremental import delivered_rows


class PublishedCore:
    """One published version of the core and the staging it came from.

    The version is chosen once, by default the newest. Loads that publish later do not
    change what this object reads. It serves every report that reads staged and loaded tables.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.publication = Publication(spark, f"{self.root}/core")
        self.run = run or self.publication.current_run()
        if self.run is None:
            raise FileNotFoundError(f"no core is published under {self.root}")
        self._staged: dict[str, DataFrame] | None = None

    def loaded(self, name: str) -> DataFrame:
        return self.publication.read(name, self.run)

    @property
    def staged(self) -> dict[str, DataFrame]:
        if self._staged is None:
            details = self.publication.details(self.run)
            if "deliveries" in details:
                self._staged = {spec.name: delivered_rows(self.publication, spec, details["deliveries"]).select(*spec.export_columns)
                                for spec in TABLES}
            elif details.get("staging"):
                self._staged = read_staging(self.spark, self.root, details["staging"])
            else:
                raise LookupError(f"version {self.run} does not name the staging it was loaded from")
        return self._staged


#: The lookups, reconciliations and integrity checks of an audit, with their default parameters.
AUDITS: dict[str, Callable[[PublishedCore], DataFrame]] = {report.__name__: report for report in (
    reports.large_lines, reports.orders_by_status_channel, reports.delivered_with_approved_payment,
    reports.products_by_brand, reports.customers_by_carrier, reports.orders_by_city,
    reports.customers_created_before, reports.discount_mismatch, reports.small_payments_by_city,
    reports.rejected_customers, reports.orphan_orders, reports.rejected_audits, reports.zero_payments,
    reports.stale_order_status, reports.unassigned_phones, reports.order_soft_delete_audit,
    reports.customer_soft_delete_audit, reports.missing_status_reason)}

#: Checks that find nothing in a healthy core.
EXPECTED_EMPTY = ("discount_mismatch", "rejected_audits", "order_soft_delete_audit",
                  "customer_soft_delete_audit", "missing_status_reason")


def audit_core(core: PublishedCore, folder: str) -> DataFrame:
    """``query_name, rows, expected_empty, passed``: run all audits over one published version.

    The rows of each query are written to ``<folder>/<query_name>``. ``passed`` is NULL for
    queries that may well find rows.
    """
    write_all({name: report(core) for name, report in AUDITS.items()}, lambda name: f"{folder}/{name}")
    counts = [core.spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("query_name"), "rows", F.lit(name in EXPECTED_EMPTY).alias("expected_empty"))
              for name in AUDITS]
    return reduce(DataFrame.unionByName, counts).select(
        "*", F.when(F.col("expected_empty"), F.col("rows") == 0).alias("passed"))
