"""Streaming job entry: the monthly late-rate alert over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstat.streaming.late_rate_alert import DEFAULT_THRESHOLD, run_late_rate_alert


def late_rate_alert_stream(spark: SparkSession, data_dir: str,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stream the orders of `data_dir`, upsert monthly counts, return months with alert flags."""
    return run_late_rate_alert(spark, data_dir, threshold)
