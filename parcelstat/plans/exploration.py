"""Exploration and dashboard queries: spike by state, seller/carrier matrix,
rule sensitivity, chart-ready pivots, the KPI measure set and its slices,
drill-through detail, two-path reconciliation, fast estimates and band checks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.functions.bands import LATENESS_BANDS, WEIGHT_BANDS, band_label
from parcelstat.functions.columns import approx_quantile, count_true, days_between, pct, ratio
from parcelstat.operators.frames import collapse_rows
from parcelstat.operators.model import (BULK_DELIVERY_DAY, SUSPICIOUS_MIN_DAYS, delivered_orders,
                                        latest_review, line_summary, single_seller_orders, with_latest_review)
from parcelstat.operators.quantiles import aggregate_with_medians, aggregate_with_quantiles
from parcelstat.plans.questions import (delivered_with_lines, late_group_label, reviewed_delivered,
                                        with_state)


def spike_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: late rate in the spike months versus other months, share of spike lateness."""
    d = with_state(delivered_orders(orders), customers)
    spike, late = F.col("is_spike"), F.col("is_late")
    per_state = d.groupBy("customer_state").agg(
        F.count_if(spike).alias("spike_orders"),
        F.count_if(spike & late).alias("spike_late_orders"),
        F.count_if(~spike).alias("other_orders"),
        F.count_if(~spike & late).alias("_other_late"),
    )
    # The window spans one row per state (an aggregated, small frame).
    all_spike_late = F.sum("spike_late_orders").over(Window.partitionBy())
    return per_state.select(
        "customer_state", "spike_orders", "spike_late_orders",
        ratio(F.col("spike_late_orders"), F.col("spike_orders")).alias("spike_late_rate"),
        "other_orders", ratio(F.col("_other_late"), F.col("other_orders")).alias("other_late_rate"),
        pct(F.col("spike_late_orders"), all_spike_late).alias("share_of_spike_late_pct"))


def seller_carrier_matrix(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Late handoff versus late delivery for single-seller delivered orders."""
    base = single_seller_orders(orders, lines, delivered_only=True)
    out = base.groupBy("seller_late").agg(F.count(F.lit(1)).alias("orders"),
                                          count_true("is_late").alias("late_orders"))
    all_late = F.sum("late_orders").over(Window.partitionBy())
    return out.select("seller_late", "orders", "late_orders",
                      ratio(F.col("late_orders"), F.col("orders")).alias("late_rate"),
                      pct(F.col("late_orders"), all_late).alias("share_of_late_pct"))


def owner_diagnostics(lines: DataFrame) -> DataFrame:
    """How often orders have several sellers or several shipping deadlines."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"),
        F.min("shipping_limit_date").alias("first_deadline"),
        F.max("shipping_limit_date").alias("last_deadline"))
    multi_deadline = F.col("first_deadline") != F.col("last_deadline")
    return per_order.agg(
        F.count(F.lit(1)).alias("orders_with_lines"),
        F.count_if(F.col("sellers") > 1).alias("multi_seller_orders"),
        F.count_if(multi_deadline).alias("multi_deadline_orders"),
        F.count_if(multi_deadline & (F.col("sellers") == 1)).alias("multi_deadline_single_seller"),
        F.max("sellers").alias("max_sellers_per_order"),
        F.max("items").alias("max_items_per_order"))


def score_distribution_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review score distribution of late and on-time delivered orders (row percentages)."""
    r = reviewed_delivered(orders, reviews).withColumn("group", late_group_label())
    out = r.groupBy("group", "review_score").agg(F.count(F.lit(1)).alias("orders"))
    group_total = F.sum("orders").over(Window.partitionBy("group"))
    return out.withColumn("pct", pct(F.col("orders"), group_total))


def late_rule_sensitivity(orders: DataFrame) -> DataFrame:
    """Late rate by calendar day versus exact time, with and without suspicious orders."""
    d = delivered_orders(orders)
    exact = F.col("delivered_date") > F.col("estimated_date")
    suspicious = ((F.to_date("delivered_date") == F.lit(BULK_DELIVERY_DAY))
                  & (days_between("purchase_date", "delivered_date") > SUSPICIOUS_MIN_DAYS))
    keep = ~F.coalesce(suspicious, F.lit(False))
    one = d.agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if("is_late").alias("cal_all"),
        F.count_if(exact).alias("ex_all"),
        F.count_if(keep).alias("n_keep"), F.count_if(keep & F.col("is_late")).alias("cal_keep"),
        F.count_if(keep & exact).alias("ex_keep"))
    scopes = [("all", "n_all", "cal_all", "ex_all"), ("without_suspicious", "n_keep", "cal_keep", "ex_keep")]
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("scope"), F.col(n).alias("orders"), F.col(c).alias("late_calendar"),
                 F.col(e).alias("late_exact")) for s, n, c, e in scopes])).alias("r")).select("r.*")
    return rows.withColumns({
        "late_rate_calendar_pct": pct(F.col("late_calendar"), F.col("orders")),
        "late_rate_exact_pct": pct(F.col("late_exact"), F.col("orders"))})


def workbook_pivots(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders summarised by purchase month, customer state and lateness band.

    Each order is exploded into its three (dimension, value) pairs so all
    three summaries come out of one aggregate with one shuffle.
    """
    d = delivered_orders(orders)
    if "customer_state" not in d.columns:
        d = d.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    pairs = F.array(
        F.struct(F.lit("month").alias("dimension"), F.col("purchase_month").alias("value")),
        F.struct(F.lit("state").alias("dimension"), F.col("customer_state").alias("value")),
        F.struct(F.lit("lateness").alias("dimension"),
                 band_label("delivery_variance", LATENESS_BANDS).alias("value")))
    exploded = d.select(F.explode(pairs).alias("p"), "is_late", "total_delivery_time") \
        .select("p.dimension", "p.value", "is_late", "total_delivery_time") \
        .filter(F.col("value").isNotNull())
    out = aggregate_with_medians(exploded, ["dimension", "value"], [
        F.count(F.lit(1)).alias("orders"), count_true("is_late").alias("late_orders"),
        F.avg("total_delivery_time").alias("avg_delivery_days")],
        {"median_delivery_days": "total_delivery_time"})
    return out.select("dimension", "value", "orders", "late_orders",
                      pct(F.col("late_orders"), F.col("orders")).alias("late_rate_pct"),
                      "avg_delivery_days", "median_delivery_days")


KPI_COLUMNS = [
    "delivered_orders", "late_orders", "late_rate_pct", "on_time_rate_pct", "median_delivery_days",
    "avg_delivery_days", "median_transit_days", "median_variance_days", "reviewed_orders",
    "avg_score", "one_star_pct", "handoff_orders", "late_handoffs", "seller_late_pct",
    "median_fulfillment_days", "median_promised_days", "freight_pct_weighted",
]


def _delivery_kpis():
    return [
        F.count(F.lit(1)).alias("delivered_orders"),
        count_true("is_late").alias("late_orders"),
        pct(count_true("is_late"), F.count(F.lit(1))).alias("late_rate_pct"),
        F.avg("total_delivery_time").alias("avg_delivery_days"),
        F.count("review_score").alias("reviewed_orders"),
        F.avg("review_score").cast("double").alias("avg_score"),
        (F.avg(F.when(F.col("review_score").isNotNull(),
                      (F.col("review_score") == 1).cast("double"))) * 100.0).alias("one_star_pct"),
    ]


def kpi_measures(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """The dashboard measure set in one row.

    Three one-row aggregates (delivered orders with their latest review, the
    single-seller handoff base, and lines of delivered orders) are folded into
    one row without a cross join.
    """
    d = with_latest_review(delivered_orders(orders), reviews, "left")
    delivery = aggregate_with_medians(d, [], _delivery_kpis(), {
        "median_delivery_days": "total_delivery_time",
        "median_transit_days": "transit_time",
        "median_variance_days": "delivery_variance",
        "median_fulfillment_days": F.when(F.col("approval_date").isNotNull()
                                          & F.col("carrier_handoff_date").isNotNull(),
                                          F.col("fulfillment_time")),
        "median_promised_days": "promised_days",
    }).withColumn("on_time_rate_pct", F.lit(100.0) - F.col("late_rate_pct"))
    sellers = single_seller_orders(orders, lines, delivered_only=False).agg(
        F.count(F.lit(1)).alias("handoff_orders"), count_true("seller_late").alias("late_handoffs"))
    sellers = sellers.withColumn("seller_late_pct", pct(F.col("late_handoffs"), F.col("handoff_orders")))
    if "order_value" in orders.columns:
        freight = delivered_orders(orders).agg(pct(F.sum("freight_cost"), F.sum("order_value")).alias("freight_pct_weighted"))
    else:
        freight = lines.join(delivered_orders(orders).select("order_id"), "order_id", "left_semi").agg(
            pct(F.sum("freight_value"), F.sum("price")).alias("freight_pct_weighted"))
    return collapse_rows([delivery, sellers, freight], KPI_COLUMNS)


def kpi_measures_by_state(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """The main delivery and review measures per customer state."""
    d = with_state(delivered_orders(orders), customers).join(latest_review(reviews), "order_id", "left")
    out = aggregate_with_medians(d, ["customer_state"], _delivery_kpis(),
                                 {"median_delivery_days": "total_delivery_time"})
    return out.select(
        "customer_state", "delivered_orders", "late_orders", "late_rate_pct", "median_delivery_days",
        "avg_delivery_days", "reviewed_orders", "avg_score", "one_star_pct")


def busiest_seller(lines: DataFrame) -> DataFrame:
    """The seller with the most lines (ties: smaller id), as a one-row DataFrame."""
    return (lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("lines").desc(), F.col("seller_id").asc()).limit(1).select("seller_id"))


def drillthrough_orders(orders: DataFrame, lines: DataFrame, reviews: DataFrame,
                        seller_id: str | None = None) -> DataFrame:
    """Late delivered orders whose lines all have one seller (default: the busiest)."""
    chosen = (busiest_seller(lines) if seller_id is None
              else lines.sparkSession.createDataFrame([(seller_id,)], "seller_id string"))
    summary = line_summary(lines).filter(F.col("seller_count") == 1).join(chosen, "seller_id", "left_semi")
    late = delivered_orders(orders).filter(F.col("is_late"))
    return _late_order_details(late.join(summary.select("order_id", "seller_count", "shipping_deadline"), "order_id"), reviews)


def drillthrough_state_orders(orders: DataFrame, lines: DataFrame, reviews: DataFrame, customers: DataFrame,
                              state: str | None = None) -> DataFrame:
    """Every delivered order of one customer state (default: the one with most late orders, ties: smaller code)."""
    delivered = with_state(delivered_orders(orders), customers)
    if state is None:
        top = (delivered.filter("is_late").groupBy("customer_state").count()
               .orderBy(F.desc("count"), "customer_state").limit(1).select("customer_state"))
        chosen = delivered.join(top, "customer_state", "left_semi")
    else:
        chosen = delivered.filter(F.col("customer_state") == state)
    return (chosen.join(line_summary(lines).select("order_id", "seller_id"), "order_id", "left")
            .join(latest_review(reviews), "order_id", "left")
            .select("order_id", "customer_state", "seller_id", "purchase_date", "carrier_handoff_date", "delivered_date",
                    "estimated_date", "delivery_variance", "is_late", "review_score"))


def _late_order_details(late: DataFrame, reviews: DataFrame) -> DataFrame:
    """Dates, variance, late handoff of a single seller and latest review score of each order."""
    handed_late = (F.col("seller_count") == 1) & (F.col("carrier_handoff_date") > F.col("shipping_deadline"))
    return late.join(latest_review(reviews), "order_id", "left").select(
        "order_id", "purchase_date", "carrier_handoff_date", "delivered_date", "estimated_date",
        "delivery_variance", F.coalesce(handed_late, F.lit(False)).alias("seller_late"), "review_score")


RECONCILE_TOLERANCE = 1e-9

_KPI_SQL = """
WITH latest AS (
  SELECT order_id, max_by(review_score, struct(review_creation_date, review_answer_timestamp, review_id)) AS score
  FROM {reviews} GROUP BY order_id
), d AS (
  SELECT o.order_id,
         to_date(o.order_delivered_customer_date) > to_date(o.order_estimated_delivery_date) AS late,
         timestampdiff(MICROSECOND, o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS days,
         l.score
  FROM {orders} o LEFT JOIN latest l ON l.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT order_id, max(shipping_limit_date) AS deadline FROM {lines}
  GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), h AS (
  SELECT o.order_delivered_carrier_date > s.deadline AS seller_late
  FROM {orders} o JOIN s ON s.order_id = o.order_id WHERE o.order_delivered_carrier_date IS NOT NULL
), v AS (
  SELECT days, floor(days) AS whole, count(*) AS n FROM d WHERE days IS NOT NULL GROUP BY days
), w AS (
  SELECT whole, sum(n) AS own, sum(sum(n)) OVER (ORDER BY whole) AS upto, sum(sum(n)) OVER () AS total
  FROM v GROUP BY whole
), m AS (
  SELECT v.days, v.n, w.total,
         w.upto - w.own + sum(v.n) OVER (PARTITION BY v.whole ORDER BY v.days) AS upto
  FROM v JOIN w ON w.whole = v.whole
  WHERE w.upto > (w.total - 1) DIV 2 AND w.upto - w.own <= w.total DIV 2
)
SELECT 'delivered_orders' AS metric, CAST(count(*) AS DOUBLE) AS value FROM d
UNION ALL SELECT 'late_orders', CAST(count_if(late) AS DOUBLE) FROM d
UNION ALL SELECT 'late_rate_pct', 100.0 * count_if(late) / count(*) FROM d
UNION ALL SELECT 'median_delivery_days', avg(days) FROM m
          WHERE upto > (total - 1) DIV 2 AND upto - n <= total DIV 2
UNION ALL SELECT 'avg_delivery_days', avg(days) FROM d
UNION ALL SELECT 'reviewed_orders', CAST(count(score) AS DOUBLE) FROM d
UNION ALL SELECT 'avg_score', avg(score) FROM d
UNION ALL SELECT 'one_star_pct', 100.0 * count_if(score = 1) / count(score) FROM d
UNION ALL SELECT 'handoff_orders', CAST(count(*) AS DOUBLE) FROM h
UNION ALL SELECT 'late_handoffs', CAST(count_if(seller_late) AS DOUBLE) FROM h
"""

RECONCILED_METRICS = ["delivered_orders", "late_orders", "late_rate_pct", "median_delivery_days",
                      "avg_delivery_days", "reviewed_orders", "avg_score", "one_star_pct",
                      "handoff_orders", "late_handoffs"]


def reconcile_two_paths(orders: DataFrame, lines: DataFrame, reviews: DataFrame,
                        tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Dashboard measures from the DataFrame path and from an independent Spark SQL
    statement, side by side: metric, api_value, sql_value, difference, tolerance, result."""
    spark = orders.sparkSession
    api = kpi_measures(orders, lines, reviews)
    api_rows = api.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("api_value"))
        for m in RECONCILED_METRICS])).alias("r")).select("r.*")
    suffix = uuid.uuid4().hex[:12]
    names = {"orders": f"orders_{suffix}", "lines": f"lines_{suffix}", "reviews": f"reviews_{suffix}"}
    orders.createOrReplaceTempView(names["orders"])
    lines.createOrReplaceTempView(names["lines"])
    reviews.createOrReplaceTempView(names["reviews"])
    sql_rows = spark.sql(_KPI_SQL.format(**names)).withColumnRenamed("value", "sql_value")
    out = api_rows.join(sql_rows, "metric", "full")
    diff = F.abs(F.col("api_value") - F.col("sql_value"))
    return out.select(
        "metric", "api_value", "sql_value", diff.alias("difference"),
        F.lit(tolerance).alias("tolerance"),
        F.when(F.coalesce(diff <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs("sql_value")),
                          F.col("api_value").isNull() & F.col("sql_value").isNull()),
               F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"))


def approx_persons_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and a HyperLogLog++ estimate of distinct persons per state."""
    return (customers.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("persons_estimate")))


def approx_delivery_quantiles_by_state(orders: DataFrame, customers: DataFrame,
                                       accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of delivery days per state from bounded sketches."""
    d = with_state(delivered_orders(orders), customers)
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        approx_quantile("total_delivery_time", 0.5, accuracy).alias("median_days"),
        approx_quantile("total_delivery_time", 0.9, accuracy).alias("p90_days"))


def band_base_counts(orders: DataFrame, lines: DataFrame, products: DataFrame,
                     band_set: str) -> DataFrame:
    """Base, banded and outside counts and empty bands for one band set."""
    if band_set == "lateness":
        base = delivered_orders(orders)
        label = band_label("delivery_variance", LATENESS_BANDS)
        n_bands = len(LATENESS_BANDS)
    else:
        empty = products.sparkSession.createDataFrame(
            [], "product_category_name string, product_category_name_english string")
        base = delivered_with_lines(orders, lines, products, empty).filter(
            F.col("order_weight_kg").isNotNull())
        label = band_label("order_weight_kg", WEIGHT_BANDS)
        n_bands = len(WEIGHT_BANDS)
    out = base.select(label.alias("band")).agg(
        F.count(F.lit(1)).alias("base_orders"), F.count("band").alias("banded_orders"),
        F.countDistinct("band").alias("_bands_hit"))
    return out.select(
        F.lit(band_set).alias("band_set"), "base_orders", "banded_orders",
        (F.col("base_orders") - F.col("banded_orders")).alias("outside"),
        (F.lit(n_bands) - F.col("_bands_hit")).cast("bigint").alias("empty_bands"))


def band_coverage(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Do the lateness and weight bands cover their base and add back to the total?"""
    parts = [band_base_counts(orders, lines, products, s) for s in ("lateness", "weight")]
    out = parts[0].unionByName(parts[1])
    return out.withColumn("result", F.when(F.col("outside") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def freight_share_weighted_vs_mean(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Freight share of item value: weighted over all delivered orders versus per-order mean."""
    base = delivered_with_lines(orders, lines).withColumn(
        "share", F.try_divide(F.col("freight_cost").cast("double") * 100.0,
                              F.col("order_value").cast("double")))
    out = aggregate_with_medians(base, [], [
        F.count(F.lit(1)).alias("orders"),
        pct(F.sum("freight_cost"), F.sum("order_value")).alias("weighted_pct"),
        F.avg("share").alias("mean_pct")], {"median_pct": "share"})
    return out.select("orders", "weighted_pct", "mean_pct", "median_pct")


# Which day of a delivered order the weekday is read from.
WEEKDAY_SOURCES = [("purchase", "purchase_date"), ("promised", "estimated_date")]


def iso_weekday(c: str) -> Column:
    """ISO weekday number: 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(c) + 5) % 7) + 1


def late_rate_by_weekday(orders: DataFrame) -> DataFrame:
    """Late rate of delivered orders by weekday of the purchase and of the promised day.

    Each delivered order contributes one row per weekday source (an explode,
    no second scan); the fourteen groups are pre-counted on every executor, so
    a weekday holding most orders costs one small partial row per task.
    """
    d = delivered_orders(orders)
    rows = d.select("is_late", F.explode(F.array(*[
        F.struct(F.lit(source).alias("weekday_of"), iso_weekday(c).alias("weekday"),
                 F.date_format(c, "EEEE").alias("weekday_name"))
        for source, c in WEEKDAY_SOURCES])).alias("w")).select("w.*", "is_late")
    out = rows.filter(F.col("weekday").isNotNull()).groupBy("weekday_of", "weekday", "weekday_name").agg(
        F.count(F.lit(1)).alias("orders"), count_true("is_late").alias("late_orders"))
    return out.withColumn("late_rate_pct", pct(F.col("late_orders"), F.col("orders")))


def late_rate_by_lane(orders: DataFrame, lines: DataFrame, sellers: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Delivered single-seller orders per (seller state, customer state) lane:
    volume, late count and rate, exact median delivery days.

    Lanes separate distance from seller behaviour: a seller's own state is
    the short lane. Only orders with exactly one seller have a seller state;
    the line summary is one aggregate per order before any join, and the
    seller lookup is broadcast only behind a bounded row count.
    """
    one_seller = line_summary(lines).filter(F.col("seller_count") == 1) \
        .select("order_id", "seller_id")
    states = sellers.select("seller_id", "seller_state").filter(F.col("seller_state").isNotNull())
    base = with_state(delivered_orders(orders), customers).join(one_seller, "order_id", "inner")
    base = base.join(states, "seller_id")
    out = aggregate_with_medians(base, ["seller_state", "customer_state"], [
        F.count(F.lit(1)).alias("orders"), count_true("is_late").alias("late_orders")],
        {"median_delivery_days": "total_delivery_time"})
    return out.select("seller_state", "customer_state",
                      (F.col("seller_state") == F.col("customer_state")).alias("same_state"),
                      "orders", "late_orders",
                      pct(F.col("late_orders"), F.col("orders")).alias("late_rate_pct"),
                      "median_delivery_days")


def delivery_quantiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of delivery days per customer state.

    The exact counterpart of `approx_delivery_quantiles_by_state`: the three
    quantiles share one pass, and a state holding a large share of the orders
    is spread over the executors rather than held in one aggregation buffer.
    """
    d = with_state(delivered_orders(orders), customers)
    return aggregate_with_quantiles(d, ["customer_state"], [F.count(F.lit(1)).alias("orders")], {
        "days": ("total_delivery_time", {"p10_days": 0.1, "median_days": 0.5, "p90_days": 0.9})})
