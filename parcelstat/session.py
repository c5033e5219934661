"""Spark session settings the library relies on, and the shared table folder."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings every job expects: timestamps without zone are compared as written,
# ANSI errors surface bad data, and AQE re-plans joins and skewed partitions.
# Python call-site capture is off: it inspects the stack on every column
# function call, which dominates planning time of wide check suites.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TABLE_ROOT_CONF = "parcelstat.tables.dir"


def build_session(app_name: str = "parcelstat", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def is_shared(path: str) -> bool:
    """Whether a path names a file system other than the machine's own."""
    return urlparse(path).scheme not in ("", "file")


def table_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables.

    `parcelstat.tables.dir` wins when set; otherwise the tables go to a
    sub-folder of the cluster's shared checkpoint folder, and without one to
    a sub-folder of the session's warehouse folder.
    """
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/parcelstat-tables"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not is_shared(warehouse) and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {TABLE_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return warehouse.rstrip("/") + "/parcelstat"
