"""Business-question jobs: each reads the raw sources of a data folder and
returns the answer DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstat.plans import questions as q
from parcelstat.sources import RawTables, source_tables


def q1_baseline(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Overall delivery baseline: late count and rate, delivery and transit medians."""
    return q.delivery_baseline(source_tables(spark, data_dir)["shop_orders"])


def q2_late_vs_on_time(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Review scores of late versus on-time delivered orders."""
    raw = source_tables(spark, data_dir)
    return q.reviews_late_vs_on_time(raw["shop_orders"], raw["order_reviews"])


def q2_by_lateness_group(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Review scores by band of days early or late."""
    raw = source_tables(spark, data_dir)
    return q.reviews_by_lateness_group(raw["shop_orders"], raw["order_reviews"])


def q3_late_rate_by_month(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late rate per purchase month."""
    return q.late_rate_by_month(source_tables(spark, data_dir)["shop_orders"])


def q3_spike_share(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Share of late deliveries purchased in the spike months."""
    return q.spike_share(source_tables(spark, data_dir)["shop_orders"])


def q4_by_state(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late deliveries per customer state."""
    raw = source_tables(spark, data_dir)
    return q.late_rate_by_state(raw["shop_orders"], raw["shop_customers"])


def q5_seller_vs_carrier(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Seller delay versus carrier delay, spike months versus the rest."""
    raw = source_tables(spark, data_dir)
    return q.seller_vs_carrier(raw["shop_orders"], raw["order_lines"])


def q6_seller_late_handoffs(spark: SparkSession, data_dir: str | RawTables, min_orders: int = 50) -> DataFrame:
    """Per-seller late-handoff record for sellers with enough single-seller orders."""
    raw = source_tables(spark, data_dir)
    return q.seller_late_handoffs(raw["shop_orders"], raw["order_lines"], min_orders)


def q6_concentration(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Concentration of late handoffs in the top tenth of sellers."""
    raw = source_tables(spark, data_dir)
    return q.late_handoff_concentration(raw["shop_orders"], raw["order_lines"])


def q6_top_sellers(spark: SparkSession, data_dir: str | RawTables, min_orders: int = 50, k: int = 10) -> DataFrame:
    """Top sellers by late handoffs with shortened ids."""
    raw = source_tables(spark, data_dir)
    return q.top_late_sellers(raw["shop_orders"], raw["order_lines"], min_orders, k)


def q7_by_category(spark: SparkSession, data_dir: str | RawTables, min_orders: int = 500) -> DataFrame:
    """Late rate by product category for categories with enough orders."""
    raw = source_tables(spark, data_dir)
    return q.late_rate_by_category(raw["shop_orders"], raw["order_lines"], raw["products"],
                                   raw["category_names"], min_orders)


def q7_furniture_categories(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late rate of every furniture category."""
    raw = source_tables(spark, data_dir)
    return q.furniture_categories(raw["shop_orders"], raw["order_lines"], raw["products"],
                                  raw["category_names"])


def q7_by_weight(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late rate and median delivery days by order weight band."""
    raw = source_tables(spark, data_dir)
    return q.late_rate_by_weight(raw["shop_orders"], raw["order_lines"], raw["products"])


def q8_by_quintile(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Late rate by quintile of freight cost, order value and freight share."""
    raw = source_tables(spark, data_dir)
    return q.late_rate_by_quintile(raw["shop_orders"], raw["order_lines"])


def q8_freight_within_state(spark: SparkSession, data_dir: str | RawTables, state: str = "SP") -> DataFrame:
    """Freight-cost quintiles within one customer state."""
    raw = source_tables(spark, data_dir)
    return q.freight_quintiles_within_state(raw["shop_orders"], raw["order_lines"],
                                            raw["shop_customers"], state)


def q8_freight_by_state_extremes(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """States with the highest and lowest median freight cost."""
    raw = source_tables(spark, data_dir)
    return q.freight_by_state_extremes(raw["shop_orders"], raw["order_lines"], raw["shop_customers"])


def q9_overall(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Accuracy of delivery promises overall."""
    return q.promise_accuracy(source_tables(spark, data_dir)["shop_orders"])


def q9_by_state(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Promise padding and late rate per customer state."""
    raw = source_tables(spark, data_dir)
    return q.promise_by_state(raw["shop_orders"], raw["shop_customers"])


def q9_correlation(spark: SparkSession, data_dir: str | RawTables) -> DataFrame:
    """Correlation across states between promise padding and late rate."""
    raw = source_tables(spark, data_dir)
    return q.padding_late_correlation(raw["shop_orders"], raw["shop_customers"])
