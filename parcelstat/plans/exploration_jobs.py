"""Exploration and dashboard jobs over the raw sources of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstat.plans import exploration as X
from parcelstat.sources import RawTables, source_tables


def spike_by_state(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Spike-month versus other-month late rate per customer state."""
    raw = source_tables(spark, data_dir)
    return X.spike_by_state(raw["shop_orders"], raw["shop_customers"])


def seller_carrier_matrix(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late handoff versus late delivery, two by two."""
    raw = source_tables(spark, data_dir)
    return X.seller_carrier_matrix(raw["shop_orders"], raw["order_lines"])


def owner_diagnostics(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Orders with several sellers or deadlines."""
    return X.owner_diagnostics(source_tables(spark, data_dir)["order_lines"])


def score_distribution_by_lateness(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Review score distribution of late and on-time orders."""
    raw = source_tables(spark, data_dir)
    return X.score_distribution_by_lateness(raw["shop_orders"], raw["order_reviews"])


def late_rule_sensitivity(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Calendar-day versus exact-time lateness, with and without suspicious orders."""
    return X.late_rule_sensitivity(source_tables(spark, data_dir)["shop_orders"])


def workbook_pivots(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Chart-ready summaries by month, state and lateness band."""
    raw = source_tables(spark, data_dir)
    return X.workbook_pivots(raw["shop_orders"], raw["shop_customers"])


def kpi_measures(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """The dashboard measure set in one row."""
    raw = source_tables(spark, data_dir)
    return X.kpi_measures(raw["shop_orders"], raw["order_lines"], raw["order_reviews"])


def kpi_measures_by_state(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """The main measures sliced by customer state."""
    raw = source_tables(spark, data_dir)
    return X.kpi_measures_by_state(raw["shop_orders"], raw["shop_customers"], raw["order_reviews"])


def drillthrough_orders(spark: SparkSession, data_dir: str | RawTables, seller_id: str | None = None) -> DataFrame:
    """Late delivered orders of one seller (default: the seller with most lines)."""
    raw = source_tables(spark, data_dir)
    return X.drillthrough_orders(raw["shop_orders"], raw["order_lines"], raw["order_reviews"],
                                 seller_id)


def drillthrough_state_orders(spark: SparkSession, data_dir: str | RawTables, state: str | None = None) -> DataFrame:
    """Delivered orders of one customer state (default: the state with most late ones)."""
    raw = source_tables(spark, data_dir)
    return X.drillthrough_state_orders(raw["shop_orders"], raw["order_lines"], raw["order_reviews"],
                                       raw["shop_customers"], state)


def reconcile_two_paths(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Dashboard measures by the DataFrame API and by Spark SQL, with agreement."""
    raw = source_tables(spark, data_dir)
    return X.reconcile_two_paths(raw["shop_orders"], raw["order_lines"], raw["order_reviews"])


def approx_persons_by_state(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Estimated distinct persons per customer state."""
    return X.approx_persons_by_state(source_tables(spark, data_dir)["shop_customers"])


def approx_delivery_quantiles_by_state(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Estimated median and 90th-percentile delivery days per state."""
    raw = source_tables(spark, data_dir)
    return X.approx_delivery_quantiles_by_state(raw["shop_orders"], raw["shop_customers"])


def band_coverage(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Coverage of the lateness and weight bands."""
    raw = source_tables(spark, data_dir)
    return X.band_coverage(raw["shop_orders"], raw["order_lines"], raw["products"])


def freight_share_weighted_vs_mean(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Weighted versus mean freight share."""
    raw = source_tables(spark, data_dir)
    return X.freight_share_weighted_vs_mean(raw["shop_orders"], raw["order_lines"])


def weekday_late_rate(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late rate by weekday of purchase and of the promised delivery day."""
    return X.late_rate_by_weekday(source_tables(spark, data_dir)["shop_orders"])


def seller_state_lane_late_rate(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late rate per seller-state to customer-state lane of single-seller orders."""
    raw = source_tables(spark, data_dir)
    return X.late_rate_by_lane(raw["shop_orders"], raw["order_lines"], raw["sellers"],
                               raw["shop_customers"])


def delivery_days_percentiles_by_state_exact(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of delivery days per customer state."""
    raw = source_tables(spark, data_dir)
    return X.delivery_quantiles_by_state(raw["shop_orders"], raw["shop_customers"])
