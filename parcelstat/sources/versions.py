"""Stored tables that are replaced in one step.

A folder of stored data holds two versions, `a` and `b`. A new version is written to the one not in
use; only when it is complete and checked does a log name it the current one. A stopped write thus
leaves the earlier version as it was, and a version stays readable until the second write after it.
The log gets a row for each new version. One job at a time may write to a folder.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number bigint, version string"


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files at `path`, or None before the first write."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    log = read_if_written(spark, f"{folder}/versions", LOG_SCHEMA)
    last = log.agg(F.max(F.struct("number", "version"))).first()[0] if log is not None else None
    return tuple(last) if last else (0, None)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version in use, or None before the first complete write."""
    version = _latest(spark, folder)[1]
    return version and f"{folder}/{version}"


class NewVersion(NamedTuple):
    """A version that is being written to `path`. Overwrite what is there."""
    number: int
    path: str


def next_version(spark: SparkSession, folder: str) -> NewVersion:
    """The version to write next."""
    number, version = _latest(spark, folder)
    return NewVersion(number + 1, f"{folder}/{'b' if version == 'a' else 'a'}")


def switch_version(spark: SparkSession, new: NewVersion) -> None:
    """Make a complete version the current one."""
    folder, version = new.path.rsplit("/", 1)
    row = spark.range(1, numPartitions=1).select(F.lit(new.number).cast("bigint").alias("number"), F.lit(version).alias("version"))
    row.write.mode("append").parquet(f"{folder}/versions")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of the table that was written as `name` below `root`."""
    path = current_version(spark, f"{root.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no complete table {name} below {root}")
    return spark.read.parquet(path)
