"""The business questions about late deliveries.

Each function takes raw DataFrames (orders, customers, lines, reviews, products,
categories) and returns a small result DataFrame. Orders may carry what would be joined
to them (see `summarised_orders`). Every one is a partial
aggregate on executors, one shuffle on the group key and a final aggregate; the
Spark driver only sees the result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.functions.bands import (LATENESS_BANDS, WEIGHT_BANDS, quantile_groups,
                                        with_band)
from parcelstat.functions.columns import count_true, nan_to_null, pct, ratio, short_id
from parcelstat.operators.model import (delivered_orders, single_seller_orders, with_latest_review,
                                        with_line_summary)
from parcelstat.operators.quantiles import aggregate_with_medians

SPIKE_PERIOD = "Feb-Mar 2018"
OTHER_PERIOD = "Other months"
CONCENTRATION_THRESHOLDS = (20, 50, 100)
TOP_SHARE = 0.1


def _late_measures(prefix_orders: str = "orders"):
    return [F.count(F.lit(1)).alias(prefix_orders), count_true("is_late").alias("late_orders")]


def delivery_baseline(orders: DataFrame) -> DataFrame:
    """Delivered orders, late count and rate, delivery and transit medians."""
    d = delivered_orders(orders)
    out = aggregate_with_medians(d, [], [
        F.count(F.lit(1)).alias("delivered_orders"),
        count_true("is_late").alias("late_orders"),
        pct(count_true("is_late"), F.count(F.lit(1))).alias("late_rate_pct"),
        F.avg("total_delivery_time").alias("average_delivery_days"),
    ], {"median_delivery_days": "total_delivery_time", "median_transit_days": "transit_time",
        "median_days_vs_promise": "delivery_variance"})
    return out.select("delivered_orders", "late_orders", "late_rate_pct", "median_delivery_days",
                      "average_delivery_days", "median_transit_days", "median_days_vs_promise")


def reviewed_delivered(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders with a review, carrying their latest review score."""
    return with_latest_review(delivered_orders(orders), reviews)


def _score_measures():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").cast("double").alias("avg_score"),
        F.avg((F.col("review_score") == 1).cast("double")).alias("one_star_rate"),
    ]


def late_group_label():
    return F.when(F.col("is_late"), F.lit("Late")).otherwise(F.lit("On time"))


def reviews_late_vs_on_time(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Average score and one-star share of late versus on-time reviewed orders."""
    r = reviewed_delivered(orders, reviews).withColumn("group", late_group_label())
    out = r.groupBy("group").agg(*_score_measures())
    return out.withColumn("one_star_pct", F.col("one_star_rate") * 100.0)


def reviews_by_lateness_group(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores per band of days early or late."""
    r = with_band(reviewed_delivered(orders, reviews), "delivery_variance", LATENESS_BANDS,
                  "lateness_group")
    out = (r.filter(F.col("lateness_group").isNotNull())
           .groupBy("lateness_group", "band_order").agg(*_score_measures()))
    return out.withColumn("one_star_pct", F.col("one_star_rate") * 100.0)


def late_rate_by_month(orders: DataFrame) -> DataFrame:
    """Late rate of delivered orders per purchase month."""
    d = delivered_orders(orders)
    out = d.groupBy(F.col("purchase_month").alias("month")).agg(*_late_measures())
    out = out.withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    return out.withColumn("late_rate_pct", F.col("late_rate") * 100.0)


def spike_share(orders: DataFrame) -> DataFrame:
    """Share of all late deliveries purchased in the spike months."""
    d = delivered_orders(orders)
    out = d.agg(count_true(F.col("is_late") & F.col("is_spike")).alias("spike_late_orders"),
                count_true("is_late").alias("late_orders"))
    return out.withColumn("spike_share_pct", pct(F.col("spike_late_orders"), F.col("late_orders")))


def with_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach customer_state (as stored) unless it is there, and drop orders without one."""
    if "customer_state" not in df.columns:
        df = df.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return df.filter(F.col("customer_state").isNotNull())


def late_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late count, late rate and median delivery days per state."""
    d = with_state(delivered_orders(orders), customers)
    out = aggregate_with_medians(d, ["customer_state"], _late_measures(),
                                 {"median_delivery_days": "total_delivery_time"})
    out = out.withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    return out.select("customer_state", "orders", "late_orders", "late_rate",
                      "median_delivery_days", (F.col("late_rate") * 100.0).alias("late_rate_pct"))


def period_label():
    return F.when(F.col("is_spike"), F.lit(SPIKE_PERIOD)).otherwise(F.lit(OTHER_PERIOD))


def seller_vs_carrier(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Late handoff and late delivery rates, spike months versus the rest."""
    base = single_seller_orders(orders, lines, delivered_only=True).withColumn("period", period_label())
    on_time_seller = ~F.col("seller_late")
    return base.groupBy("period").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg(F.col("seller_late").cast("double")) * 100.0).alias("seller_late_pct"),
        (F.avg(F.col("is_late").cast("double")) * 100.0).alias("customer_late_pct"),
        (F.avg(F.when(on_time_seller, F.col("is_late").cast("double"))) * 100.0)
        .alias("late_when_seller_on_time_pct"),
    )


def seller_handoff_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: single-seller orders with a handoff, late handoffs, rates."""
    base = single_seller_orders(orders, lines, delivered_only=False)
    out = base.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_true("seller_late").alias("late_handoffs"),
        F.avg(F.when(~F.col("is_spike"), F.col("seller_late").cast("double")))
        .alias("late_rate_outside_spike"),
    )
    return out.withColumn("late_rate", ratio(F.col("late_handoffs"), F.col("orders"))).select(
        "seller_id", "orders", "late_handoffs", "late_rate", "late_rate_outside_spike")


def seller_late_handoffs(orders: DataFrame, lines: DataFrame, min_orders: int = 50) -> DataFrame:
    """Sellers with at least `min_orders` single-seller orders and their handoff record."""
    return seller_handoff_stats(orders, lines).filter(F.col("orders") >= min_orders)


def _seller_rank_order():
    return [F.col("late_handoffs").desc(), F.col("orders").desc(), F.col("seller_id").asc()]


def late_handoff_concentration(orders: DataFrame, lines: DataFrame,
                               thresholds=CONCENTRATION_THRESHOLDS) -> DataFrame:
    """Share of orders and late handoffs held by the top tenth of sellers, per size threshold.

    The per-seller table is aggregated first (one row per seller); the
    thresholds are exploded over it so all of them are answered in one pass.
    Sellers are ranked by late handoffs, then orders, then id; sellers with
    the same late handoffs and orders are interchangeable for the shares, so
    they are counted as one tier. The top tenth takes whole tiers in rank
    order and part of one boundary tier, which needs only a running count
    over the tiers of a threshold (distinct value pairs, not sellers).
    """
    sellers = seller_handoff_stats(orders, lines)
    t = F.explode(F.array(*[F.lit(int(x)) for x in thresholds])).alias("min_orders")
    big = sellers.select(t, "*").filter(F.col("orders") >= F.col("min_orders"))
    tiers = big.groupBy("min_orders", "late_handoffs", "orders").agg(
        F.count(F.lit(1)).alias("_tier_sellers"))
    w = Window.partitionBy("min_orders")
    above = w.orderBy(F.col("late_handoffs").desc(), F.col("orders").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    tiers = tiers.withColumns({
        "_sellers": F.sum("_tier_sellers").over(w),
        "_before": F.coalesce(F.sum("_tier_sellers").over(above), F.lit(0)),
    })
    tiers = tiers.withColumn(
        "_n", F.greatest(F.lit(1), F.bround(F.col("_sellers") * TOP_SHARE, 0).cast("bigint")))
    taken = F.greatest(F.lit(0), F.least(F.col("_tier_sellers"), F.col("_n") - F.col("_before")))
    shares = tiers.groupBy("min_orders").agg(
        F.max("_sellers").alias("sellers"),
        F.max("_n").alias("top_10pct_sellers"),
        F.sum(taken * F.col("orders")).alias("_top_orders"),
        F.sum(F.col("_tier_sellers") * F.col("orders")).alias("_orders"),
        F.sum(taken * F.col("late_handoffs")).alias("_top_late"),
        F.sum(F.col("_tier_sellers") * F.col("late_handoffs")).alias("_late"),
    )
    rates = aggregate_with_medians(big, ["min_orders"], [
        F.count_if(F.col("late_rate") > 0.20).alias("sellers_over_20pct_late"),
    ], {"_median_rate": "late_rate"})
    out = shares.join(rates, "min_orders", "inner")
    return out.select(
        F.col("min_orders").cast("int"), "sellers", "top_10pct_sellers",
        pct(F.col("_top_orders"), F.col("_orders")).alias("share_of_orders_pct"),
        pct(F.col("_top_late"), F.col("_late")).alias("share_of_late_handoffs_pct"),
        (F.col("_median_rate") * 100.0).alias("median_seller_late_rate_pct"),
        "sellers_over_20pct_late")


def top_late_sellers(orders: DataFrame, lines: DataFrame, min_orders: int = 50,
                     k: int = 10) -> DataFrame:
    """The k sellers with most late handoffs (a top-k report), with shortened ids."""
    top = seller_late_handoffs(orders, lines, min_orders).orderBy(*_seller_rank_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_seller_rank_order())))
    return ranked.select(
        F.col("rank").cast("int"), short_id("seller_id").alias("seller_short"), "orders",
        "late_handoffs", (F.col("late_rate") * 100.0).alias("late_rate_pct"),
        (F.col("late_rate_outside_spike") * 100.0).alias("outside_spike_pct"))


def delivered_with_lines(orders: DataFrame, lines: DataFrame, products=None,
                         categories=None) -> DataFrame:
    """Delivered orders that have at least one line, with their line summary."""
    return with_line_summary(delivered_orders(orders), lines, products, categories)


def _category_table(orders, lines, products, categories) -> DataFrame:
    base = delivered_with_lines(orders, lines, products, categories)
    base = base.filter(F.col("main_category").isNotNull()).withColumnRenamed("main_category", "category")
    out = aggregate_with_medians(base, ["category"], _late_measures(),
                                 {"median_weight_kg": "order_weight_kg"})
    out = out.withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    return out.select("category", "orders", "late_orders", "late_rate", "median_weight_kg",
                      (F.col("late_rate") * 100.0).alias("late_rate_pct"))


def late_rate_by_category(orders, lines, products, categories, min_orders: int = 500) -> DataFrame:
    """Late rate of single-category delivered orders, categories with enough orders."""
    return _category_table(orders, lines, products, categories).filter(
        F.col("orders") >= min_orders)


def furniture_categories(orders, lines, products, categories, text: str = "furniture") -> DataFrame:
    """Late rate of every category whose English name contains `text`."""
    return _category_table(orders, lines, products, categories).filter(
        F.col("category").contains(text))


def late_rate_by_weight(orders, lines, products) -> DataFrame:
    """Late rate and median delivery days per order weight band."""
    base = delivered_with_lines(orders, lines, products)
    banded = with_band(base.filter(F.col("order_weight_kg").isNotNull()), "order_weight_kg",
                       WEIGHT_BANDS, "weight_band")
    out = aggregate_with_medians(banded.filter(F.col("weight_band").isNotNull()),
                                 ["weight_band", "band_order"], _late_measures(),
                                 {"median_delivery_days": "total_delivery_time"})
    out = out.withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    return out.select("weight_band", "band_order", "orders", "late_rate", "median_delivery_days",
                      (F.col("late_rate") * 100.0).alias("late_rate_pct"))


def order_money(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered orders with lines and their freight cost, value and freight share."""
    base = delivered_with_lines(orders, lines)
    return base.withColumn("freight_pct", F.try_divide(F.col("freight_cost").cast("double") * 100.0,
                                                        F.col("order_value").cast("double")))


QUINTILE_MEASURES = ("freight_cost", "order_value", "freight_pct")


def late_rate_by_quintile(orders: DataFrame, lines: DataFrame,
                          measures=QUINTILE_MEASURES) -> DataFrame:
    """Late rate by quintile of each measure with its value range.

    The measures are unpivoted and orders are counted per measure and value. The edges of
    all measures and the groups between them both come from these counts.
    """
    base = order_money(orders, lines)
    stacked = base.select("is_late", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("_m")).select("is_late", "_m.measure", "_m.value")
    counted = stacked.groupBy("measure", "value").agg(*_late_measures())
    grouped = quantile_groups(counted, "value", by="measure", rows="orders")
    out = grouped.groupBy("measure", "group").agg(
        F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"), F.min("value").alias("from_value"), F.max("value").alias("to_value"))
    out = out.withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    return out.select("measure", "group", "orders", "from_value", "to_value", "late_rate",
                      (F.col("late_rate") * 100.0).alias("late_rate_pct"))


def freight_quintiles_within_state(orders, lines, customers, state: str = "SP") -> DataFrame:
    """Freight-cost quintiles computed within one customer state."""
    base = with_state(order_money(orders, lines), customers).filter(F.col("customer_state") == state)
    grouped = quantile_groups(base, "freight_cost")
    out = grouped.groupBy("group").agg(*_late_measures())
    out = out.withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    return out.select("group", "orders", "late_rate",
                      (F.col("late_rate") * 100.0).alias("late_rate_pct"))


def freight_by_state_extremes(orders, lines, customers, k: int = 3) -> DataFrame:
    """The k states with the highest and the k with the lowest median freight cost."""
    base = with_state(order_money(orders, lines), customers)
    per_state = aggregate_with_medians(base, ["customer_state"], [F.count(F.lit(1)).alias("orders")],
                                       {"median_freight": "freight_cost"})
    order = [F.col("median_freight").desc(), F.col("customer_state").asc()]
    # The window runs over one row per state (an aggregated, small frame).
    ranked = per_state.withColumns({"_rank": F.row_number().over(Window.orderBy(*order)),
                                    "_states": F.count(F.lit(1)).over(Window.partitionBy())})
    high = ranked.filter(F.col("_rank") <= k).withColumn("side", F.lit("highest"))
    low = ranked.filter(F.col("_rank") > F.col("_states") - k).withColumn("side", F.lit("lowest"))
    return high.unionByName(low).select("side", "customer_state", "median_freight", "orders")


def _promise_medians():
    return {"promised_days": "promised_days", "actual_days": "total_delivery_time",
            "days_early": -F.col("delivery_variance")}


def promise_accuracy(orders: DataFrame) -> DataFrame:
    """Promised, actual and early days (medians) and share within three days."""
    d = delivered_orders(orders)
    out = aggregate_with_medians(d, [], [
        F.count(F.lit(1)).alias("orders"),
        (F.avg((F.abs("delivery_variance") <= 3).cast("double")) * 100.0).alias("within_3_days_pct"),
    ], _promise_medians())
    return out.select("orders", "promised_days", "actual_days", "days_early", "within_3_days_pct")


def promise_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Promise padding and late rate per customer state."""
    d = with_state(delivered_orders(orders), customers)
    out = aggregate_with_medians(d, ["customer_state"], [
        F.count(F.lit(1)).alias("orders"), count_true("is_late").alias("_late")], _promise_medians())
    out = out.withColumn("late_rate", ratio(F.col("_late"), F.col("orders")))
    return out.select("customer_state", "orders", "promised_days", "actual_days", "days_early",
                      "late_rate", (F.col("late_rate") * 100.0).alias("late_rate_pct"))


def padding_late_correlation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Pearson correlation across states between days early and late rate."""
    s = promise_by_state(orders, customers)
    out = s.agg(F.count(F.lit(1)).alias("states"),
                F.corr("days_early", "late_rate").alias("correlation"))
    return out.withColumn("correlation", F.when(F.col("states") >= 2,
                                                nan_to_null(F.col("correlation"))))
