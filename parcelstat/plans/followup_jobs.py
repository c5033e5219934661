"""Follow-up jobs: each reads the raw sources of a data folder and returns the answer DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelstat.plans import audits as A
from parcelstat.plans import causes as C
from parcelstat.plans import followups as U
from parcelstat.plans import late_risk as R
from parcelstat.session import table_root
from parcelstat.sources import RawTables, write_table


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, waiting, travelling and overdue orders at the end of each day."""
    return U.order_backlog_by_day(RawTables(spark, data_dir)["shop_orders"])


def late_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness and freight by distance between seller and customer."""
    raw = RawTables(spark, data_dir)
    return U.late_rate_by_distance(raw["shop_orders"], raw["shop_customers"], raw["order_lines"], raw["sellers"], raw["zip_points"])


def repeat_purchase_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons who buy again after a late or an on-time first order."""
    raw = RawTables(spark, data_dir)
    return U.repeat_purchase_by_lateness(raw["shop_orders"], raw["shop_customers"], raw["order_lines"])


def review_gap_within_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review gap of late orders within the same seller, category or state."""
    raw = RawTables(spark, data_dir)
    return U.review_gap_within_groups(raw["shop_orders"], raw["shop_customers"], raw["order_lines"], raw["products"], raw["category_names"], raw["order_reviews"])


def recalibrate_promises(spark: SparkSession, data_dir: str, cutoff: dt.date = U.PROMISE_CUTOFF, on_time_pct: int = 95) -> DataFrame:
    """Delivery promises per state that meet an on-time target, tested on later orders."""
    raw = RawTables(spark, data_dir)
    return U.recalibrate_promises(raw["shop_orders"], raw["shop_customers"], cutoff, on_time_pct)


def one_star_words_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of one-star messages for late and for on-time orders."""
    raw = RawTables(spark, data_dir)
    return U.one_star_words_by_lateness(raw["shop_orders"], raw["order_reviews"])


def inner_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each analysis loses where tables are joined."""
    raw = RawTables(spark, data_dir)
    return U.inner_join_losses(raw["shop_orders"], raw["shop_customers"], raw["order_lines"], raw["order_reviews"])


def late_risk_scores(spark: SparkSession, data_dir: str, cutoff: dt.date = R.CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Risk of a late delivery for every order bought from the cutoff day on.

    Writes the scores, and in late_risk_quality the share of pairs of a late and an on-time order
    that they put in the right order.
    """
    raw, root = RawTables(spark, data_dir), f"{(out_dir or table_root(spark)).rstrip('/')}/late_risk"
    facts = write_table(R.facts_at_purchase(raw["shop_orders"], raw["shop_customers"], raw["order_lines"], raw["products"], raw["sellers"]), root, "facts_at_purchase")
    scores = write_table(R.late_risk_scores(facts, cutoff), root, "late_risk_scores")
    write_table(spark.createDataFrame([(cutoff, R.ordered_pairs(scores))], "cutoff date, ordered_pairs double"), root, "late_risk_quality")
    return scores


def seller_lateness_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders per seller beside those that destinations and months explain."""
    raw = RawTables(spark, data_dir)
    return C.seller_lateness_vs_expected(raw["shop_orders"], raw["shop_customers"], raw["order_lines"])


def find_route_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and months in which carriers failed although sellers handed over on time."""
    raw = RawTables(spark, data_dir)
    return C.find_route_disruptions(raw["shop_orders"], raw["shop_customers"], raw["order_lines"], raw["sellers"])


def delivery_curve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders delivered within any number of days, per state."""
    raw = RawTables(spark, data_dir)
    return C.delivery_curve_by_state(raw["shop_orders"], raw["shop_customers"])


def late_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per customer city."""
    raw = RawTables(spark, data_dir)
    return C.late_rate_by_city(raw["shop_orders"], raw["shop_customers"], raw["zip_points"])


def rank_lateness_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected causes of lateness on one scale."""
    raw = RawTables(spark, data_dir)
    return C.rank_lateness_factors(raw["shop_orders"], raw["shop_customers"], raw["order_lines"], raw["products"], raw["category_names"])


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments don't match their items plus freight."""
    raw = RawTables(spark, data_dir)
    return A.reconcile_order_payments(raw["shop_orders"], raw["order_lines"], raw["order_payments"])


def data_problems_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders touched by each known data problem per purchase month."""
    raw = RawTables(spark, data_dir)
    return A.data_problems_by_month(raw["shop_orders"], raw["order_lines"], raw["order_payments"], raw["order_reviews"], raw["products"], raw["category_names"])


def draw_test_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random test group of customers in every state."""
    raw = RawTables(spark, data_dir)
    return A.draw_test_groups(raw["shop_orders"], raw["shop_customers"])
