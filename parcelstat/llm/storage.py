"""Intermediate tables in the folder that every executor of the cluster shares."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# For actions whose result nothing else computes again: their shuffle files go as soon as they end,
# and Python tasks get their rows in small batches, which both sides hold in memory.
ONE_USE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}
ROWS_A_FILE = 1 << 12  # of small tables


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`.

    Where it is unset, a session on one machine gets a temporary folder of its own; on a
    cluster a local folder would lose rows, so the call stops with a clear message.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the shared folder; nothing is created yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def used_once(spark: SparkSession):
    """Run the actions inside with the settings of `ONE_USE`; the session's own come back afterwards."""
    before = {name: spark.conf.get(name) for name in ONE_USE}
    try:
        for name, value in ONE_USE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, name: str, rows: int | None = None, **options) -> DataFrame:
    """Write `df` as Parquet, with any writer `options`, in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation, and the
    planner knows the real size of the table. The files belong to the folder's owner,
    who clears it between runs. `rows`, a rough number, keeps a small table in few files
    whatever the number of shuffle partitions: opening a file costs more than filling it.
    """
    if rows is not None:
        df = df.coalesce(max(1, -(-rows // ROWS_A_FILE)))
    path = new_folder(df.sparkSession, name)
    with used_once(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
