"""Keep a stored order fact current from batches of changes instead of rebuilding it.

The fact is stored by purchase month. A batch rewrites only the months that its orders were
purchased in: new orders are inserted and known ones replaced by order_id. Applying a batch again
leaves the table as it was, so a batch that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelstat.functions.columns import count_true, month_label, ratio
from parcelstat.operators.model import order_timeline
from parcelstat.sources import read_if_written
from parcelstat.sources.versions import next_version, switch_version

REPORT_SCHEMA = "month string, new_orders bigint, updated_orders bigint, known_orders bigint, delivered_orders bigint, late_orders bigint, late_rate double"


def order_changes(orders: DataFrame) -> DataFrame:
    """The order fact's rows for a batch of raw orders; of several rows for an order the one delivered last counts."""
    rest = [c for c in orders.columns if c not in ("order_id", "order_delivered_customer_date")]
    latest = orders.where("order_id is not null").groupBy("order_id").agg(F.max(F.struct("order_delivered_customer_date", *rest)).alias("o"))
    return order_timeline(latest.select("order_id", "o.*"))


def apply_changes(orders: DataFrame, path: str, first: bool = False) -> tuple[int, int]:
    """Insert and update the stored fact at `path` by order_id; returns how many orders were new and how many changed.

    `orders` are raw order rows. An order's purchase date never changes. With `first`, the table starts anew.
    """
    spark = orders.sparkSession
    changes = order_changes(orders)
    stored = None if first else read_if_written(spark, path, changes.schema)
    new = changes.select("order_id", F.struct(*changes.columns).alias("new"))
    if stored is None:
        both = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    else:
        months = [row[0] for row in orders.select(month_label("order_purchase_timestamp")).distinct().collect()]
        old = stored.where(F.col("purchase_month").isin(months)).select("order_id", F.struct(*changes.columns).alias("old"))
        both = new.join(old, "order_id", "full")
    seen = Observation("changes")
    merged = (both.observe(seen, F.count_if(F.col("old").isNull()).alias("new"),
                           F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).alias("updated"))
              .select(F.coalesce("new", "old").alias("o")).select("o.*"))
    (merged.hint("rebalance", "purchase_month").write.mode("overwrite").option("partitionOverwriteMode", "static" if first else "dynamic")
     .partitionBy("purchase_month").parquet(path))
    return seen.get["new"], seen.get["updated"]


def replay_batches(spark: SparkSession, batches: DataFrame, folder: str) -> DataFrame:
    """Build the order fact from monthly batches and report what was known after each.

    `batches` are raw order rows with their month of arrival ('yyyy-MM'). Every month from the
    first to the last is reported, also without changes. When all batches are in, the fact becomes
    the current version in `folder`.
    """
    bounds = batches.agg(F.min("arrival_month"), F.max("arrival_month")).select(
        F.explode(F.sequence(*(F.to_date(F.concat(c, F.lit("-01"))) for c in ("min(arrival_month)", "max(arrival_month)")), F.expr("interval 1 month"))).alias("m"))
    months = [row[0] for row in bounds.select(month_label("m")).collect()]
    version, report, known = next_version(spark, folder), [], (0, 0, 0)
    filled = {row[0] for row in batches.select("arrival_month").distinct().collect()}
    for month in months:
        new = updated = 0
        if month in filled:
            new, updated = apply_changes(batches.where(F.col("arrival_month") == month).drop("arrival_month"), version.path, first=month == months[0])
            known = spark.read.parquet(version.path).agg(F.count(F.lit(1)), count_true("is_delivered"), count_true("is_late")).first()
        report.append((month, new, updated, *known))
    if months:
        switch_version(spark, version)
    found = spark.createDataFrame(report, REPORT_SCHEMA.rsplit(",", 1)[0])
    return found.withColumn("late_rate", ratio(F.col("late_orders"), F.col("delivered_orders")))
