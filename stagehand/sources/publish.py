"""All-or-nothing publication of a set of tables.

A run writes every table to its own immutable folder ``<root>/runs/<run_id>/<table>``.
Only when all of them are written does it add a one-row marker under
``<root>/_published/<run_id>``. Readers resolve the newest marker once and read that
run's folders, so they see the previous set or the new set, never a mix. A run that
fails or is stopped leaves no marker and nothing changes for readers; rerunning
writes a new run folder. The marker is written with Spark's own committed file
output, so no file-system calls are needed. One writer per root is assumed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


MARKER = "run_id string, tables string, details string"


class Publication:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_run_id() -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def publish(self, run_id: str, tables: list[str], details: dict | None = None) -> None:
        """Make a run current; ``details`` stay readable with it."""
        marker = self.spark.createDataFrame([(run_id, ",".join(tables), json.dumps(details or {}))], MARKER)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_published/{run_id}")

    def current_run(self) -> str | None:
        """The newest published run (one small read of the markers), or None."""
        try:
            markers = self.spark.read.schema(MARKER).json(f"{self.root}/_published/*")
        except AnalysisException:
            return None
        row = markers.agg(F.max("run_id").alias("run_id")).first()
        return row["run_id"] if row else None

    def details(self, run_id: str) -> dict:
        """What was recorded when the run was published."""
        row = self.spark.read.schema(MARKER).json(f"{self.root}/_published/{run_id}").first()
        return json.loads(row["details"] or "{}")

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(self.table_path(run_id, table))
