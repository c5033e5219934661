"""Monthly late-rate alert kept current as orders arrive (Structured Streaming).

Orders are read as a file stream with the declared schema. A stateful
aggregate keeps, per purchase month, the delivered and late counts; there is
no watermark, so an order arriving late still updates its (old) month. The
state holds one row per month, so it stays small however many orders flow.

Each micro-batch upserts its updated months into a versioned result table:
batch k reads version k-1 (the newest older version), replaces the updated
months and writes version k. A replayed batch rewrites the same version from
the same input, so a restart from the checkpoint never counts an order twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.functions.columns import count_true, ratio
from parcelstat.operators.model import order_timeline
from parcelstat.session import checkpoint_dir, table_root
from parcelstat.sources.raw import RAW_SCHEMAS, source_tag
from parcelstat.sources.versions import read_if_written

DEFAULT_THRESHOLD = 0.10
VERSION_PREFIX = "version="
# Order tables of the source folder, each a file or a folder of part files: the initial
# table and any later arrivals.
ORDER_FILES = "shop_orders*.parquet"


def monthly_late_counts(orders: DataFrame) -> DataFrame:
    """Delivered and late counts per purchase month (works on batch and stream)."""
    d = order_timeline(orders).filter(F.col("is_delivered"))
    return d.groupBy(F.col("purchase_month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), count_true("is_late").alias("late_orders"))


def with_alert(counts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add late_rate and the alert flag (late_rate above the threshold)."""
    rate = ratio(F.col("late_orders"), F.col("orders"))
    return counts.select("month", "orders", "late_orders", rate.alias("late_rate"),
                         (rate > F.lit(threshold)).alias("alert"))


def late_rate_alert_batch(orders: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The same result computed in one batch over the whole table."""
    return with_alert(monthly_late_counts(orders), threshold)


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """Newest committed version of the result table (optionally older than `below`).

    Versions are `version=<batch>` folders, so partition discovery exposes
    them as a column and only committed files are read.
    """
    table = read_if_written(spark, table_dir)
    if table is None:
        return None
    if below is not None:
        table = table.filter(F.col("version") < below)
    return table.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(table_dir).filter(F.col("version") == version).drop("version")


def read_result(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of the monthly result table."""
    version = latest_version(spark, table_dir)
    return None if version is None else read_version(spark, table_dir, version)


def upsert_batch(table_dir: str):
    """foreachBatch function merging updated months into the versioned table."""
    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        previous = latest_version(spark, table_dir, below=batch_id)
        if previous is not None:
            current = read_version(spark, table_dir, previous)
            merged = current.join(updates.select("month"), "month", "left_anti").unionByName(updates)
        else:
            merged = updates
        # One row per month: a single small file per version.
        merged.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/{VERSION_PREFIX}{batch_id}")
    return merge


def run_late_rate_alert(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                        out_dir: str | None = None, state_dir: str | None = None,
                        max_files_per_trigger: int = 1000,
                        file_glob: str = ORDER_FILES) -> DataFrame:
    """Process every order file available now, upserting months, and return the result.

    Progress is saved under `state_dir` when given, else under the cluster's
    shared checkpoint folder (the session's checkpoint directory or
    `spark.checkpoint.dir`), else beside the result table,
    always at a path keyed by the source and the result table, so a later run
    writing the same table resumes after the last committed batch.
    """
    tag = source_tag(data_dir)
    table_dir = f"{(out_dir or table_root(spark)).rstrip('/')}/late_rate_alert/{tag}"
    # Progress belongs to one result table: key it by source and table location.
    state_tag = source_tag(f"{data_dir}|{table_dir}")
    shared = state_dir or checkpoint_dir(spark)
    progress = (f"{shared.rstrip('/')}/parcelstat/late_rate_alert/{state_tag}" if shared
                else f"{table_dir}/_progress")
    stream = (spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(f"{data_dir.rstrip('/')}/{file_glob}"))
    query = (monthly_late_counts(stream).writeStream.outputMode("update")
             .foreachBatch(upsert_batch(table_dir))
             .option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = read_result(spark, table_dir)
    if result is None:
        result = spark.createDataFrame([], "month string, orders bigint, late_orders bigint")
    return with_alert(result, threshold)
