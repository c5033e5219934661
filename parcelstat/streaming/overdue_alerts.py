"""One alert for each order whose promised day passes without a delivery, while events keep arriving.

Purchases, handoffs and deliveries are read as a stream of dated events, in order of their days.
The latest day seen is the clock: an order's promised day has passed when the clock is beyond it.
Each batch reads the orders left open by the batch before it, writes the alerts that fell due and
the orders that stay open. Both are stored under the batch's number, so a batch that is repeated
after a stop replaces its own results and alerts nobody twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.functions.columns import flag
from parcelstat.sources import read_if_written

# kind is 'purchase' (with the promised day), 'handoff' or 'delivery'. An event without an order moves the clock only.
EVENT_SCHEMA = "order_id string, kind string, day date, promised_day date"
OPEN_SCHEMA = "order_id string, bought date, promised_day date, handed date, delivered date, alerted boolean, clock date"
ALERT_SCHEMA = "order_id string, promised_day date, alert_day date, waiting_for string"


def is_due() -> Column:
    """Whether an order, not alerted yet, wasn't delivered by the end of a promised day that has passed."""
    missed = (F.col("clock") > F.col("promised_day")) & (F.col("delivered").isNull() | (F.col("delivered") > F.col("promised_day")))
    return flag(~F.col("alerted") & F.col("bought").isNotNull() & missed)


def alerts_for(orders: DataFrame) -> DataFrame:
    """The alert of each order: on the day after the promised one, or on the purchase day if that is later."""
    alert_day = F.greatest(F.date_add("promised_day", 1), F.col("bought"))
    return orders.select("order_id", "promised_day", alert_day.alias("alert_day"), F.when(F.col("handed") < alert_day, "carrier").otherwise("seller").alias("waiting_for"))


def with_events(open_orders: DataFrame, events: DataFrame) -> DataFrame:
    """The open orders after new events, all with the latest day seen so far. Repeated events change nothing."""
    day = lambda kind: F.when(F.col("kind") == kind, F.col("day"))
    news = events.select("order_id", day("purchase").alias("bought"), "promised_day", day("handoff").alias("handed"), day("delivery").alias("delivered"),
                         F.lit(False).alias("alerted"), F.col("day").alias("clock"))
    both = open_orders.unionByName(news)
    clock = both.agg(F.max("clock").alias("clock")).first()[0]
    merged = both.where("order_id is not null").groupBy("order_id").agg(*(F.min(c).alias(c) for c in ("bought", "promised_day", "handed", "delivered")), F.max("alerted").alias("alerted"))
    return merged.withColumn("clock", F.lit(clock).cast("date"))


def _stored(spark: SparkSession, folder: str, schema: str, batch: int) -> DataFrame:
    """What batches before `batch` have stored, with their numbers."""
    found = read_if_written(spark, folder, f"{schema}, batch bigint")
    return spark.createDataFrame([], f"{schema}, batch bigint") if found is None else found.where(F.col("batch") < batch)


def alert_batch(folder: str):
    """foreachBatch function: store the alerts that fall due with a batch of events, and the orders still open."""
    def process(events: DataFrame, batch: int) -> None:
        spark = events.sparkSession
        earlier = _stored(spark, f"{folder}/open", OPEN_SCHEMA, batch)
        last = earlier.agg(F.max("batch")).first()[0]
        orders = with_events(earlier.where(F.col("batch") == F.lit(last)).drop("batch"), events).persist()
        alerts_for(orders.where(is_due())).write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch}")
        still_open = orders.withColumn("alerted", F.col("alerted") | is_due()).where("bought is null or delivered is null")
        still_open.write.mode("overwrite").parquet(f"{folder}/open/batch={batch}")
        orders.unpersist()
    return process


def run_overdue_alerts(spark: SparkSession, event_dir: str, folder: str) -> DataFrame:
    """Process all event files that have arrived since the last run and return every alert so far.

    Files may lie in sub-folders of `event_dir`. Those of one run are one batch; no later run may
    bring events of days before it. Alerts, open orders and the progress are kept in `folder`.
    """
    events = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", True).parquet(event_dir)
    (events.writeStream.foreachBatch(alert_batch(folder)).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return _stored(spark, f"{folder}/alerts", ALERT_SCHEMA, 1 << 62).drop("batch")
