"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution coalesces small shuffle outputs,
# splits skewed join partitions and turns a join into a broadcast only after it has
# measured the small side at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "stagehand",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


# Folders chosen for local-mode sessions that name no shared folder, per application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its own,
    which is what tests use; a cluster session must name shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write intermediate tables "
            "need a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="stagehand-")
    spark.sparkContext.setCheckpointDir(folder)
    _LOCAL_FOLDERS[app] = folder
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def files_state(spark: SparkSession, pattern: str) -> tuple:
    """Path, size and modification time of every file below the paths that match ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    state = []
    for match in system.globStatus(path) or []:
        files = system.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))
