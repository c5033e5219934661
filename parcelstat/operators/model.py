"""Dimensional model: order timeline flags, child summaries, facts and dimensions.

Child tables (lines, reviews) are summarised per order before they are joined,
so no join can multiply an order. All three order-level inputs are keyed by
order_id, so Spark hash-partitions them once on that key and the sort-merge
joins reuse the partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.functions.columns import (calendar_days, days_between, flag, month_label)
from parcelstat.operators.clean import UNKNOWN, apply_fixes, clean_payments, clean_products

# Calendar day on which a block of old orders was bulk-marked delivered.
BULK_DELIVERY_DAY = _dt.date(2017, 9, 19)
# Deliveries on the bulk day that took longer than this many days are suspicious.
SUSPICIOUS_MIN_DAYS = 60
# Purchase months with the delivery slowdown.
SPIKE_MONTHS = ("2018-02", "2018-03")

# Review score -> sentiment group.
REVIEW_GROUPS = [((1, 2), "Negative"), ((3,), "Neutral"), ((4, 5), "Positive")]


# What orders carry besides their own columns once `summarised_orders` has joined it.
CARRIED_COLUMNS = ["customer_state", "seller_id", "seller_count", "order_item_count", "shipping_deadline", "order_value",
                   "freight_cost", "main_category", "order_weight_kg", "review_score"]


def order_timeline(orders: DataFrame) -> DataFrame:
    """Rename the order timestamps and add flags and durations (no shuffle).

    is_delivered: status 'delivered' and a delivery date. is_late: delivered on
    a calendar day after the promised day. valid_transit_time: delivered with a
    handoff that is not after the delivery. Durations are fractional days;
    flags are never null.
    """
    o = orders.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_timestamp").alias("purchase_date"),
        F.col("order_approved_at").alias("approval_date"),
        F.col("order_delivered_carrier_date").alias("carrier_handoff_date"),
        F.col("order_delivered_customer_date").alias("delivered_date"),
        F.col("order_estimated_delivery_date").alias("estimated_date"),
        *(c for c in CARRIED_COLUMNS if c in orders.columns),
    )
    is_delivered = flag((F.col("order_status") == "delivered") & F.col("delivered_date").isNotNull())
    o = o.withColumn("is_delivered", is_delivered)
    o = o.withColumns({
        "is_late": flag(F.col("is_delivered")
                        & (F.to_date("delivered_date") > F.to_date("estimated_date"))),
        "valid_transit_time": flag(F.col("is_delivered")
                                   & F.col("carrier_handoff_date").isNotNull()
                                   & (F.col("carrier_handoff_date") <= F.col("delivered_date"))),
        "approval_time": days_between("purchase_date", "approval_date"),
        "fulfillment_time": days_between("approval_date", "carrier_handoff_date"),
        "total_delivery_time": F.when(F.col("is_delivered"),
                                      days_between("purchase_date", "delivered_date")),
        "delivery_variance": F.when(F.col("is_delivered"),
                                    calendar_days("estimated_date", "delivered_date")),
        "promised_days": calendar_days("purchase_date", "estimated_date"),
        "purchase_month": month_label("purchase_date"),
    })
    return o.withColumns({
        "transit_time": F.when(F.col("valid_transit_time"),
                               days_between("carrier_handoff_date", "delivered_date")),
        "suspicious_date": flag(F.col("is_delivered")
                                & (F.to_date("delivered_date") == F.lit(BULK_DELIVERY_DAY))
                                & (F.col("total_delivery_time") > SUSPICIOUS_MIN_DAYS)),
        "is_spike": F.col("purchase_month").isin(list(SPIKE_MONTHS)),
    })


def delivered_filter():
    """Plain predicate for delivered orders on the raw columns (pushed to the scan)."""
    return (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders with status 'delivered' and a delivery date, with their timeline fields.

    The filter runs on the raw columns before the timeline is derived, so the
    Parquet reader receives it as pushed filters and skips row groups.
    """
    return order_timeline(orders.filter(delivered_filter()))


def product_attributes(products: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """product_id with its English category (lookup, else source name, else 'unknown')
    and its weight in grams (0 treated as unknown). Without `categories` names stay as they are."""
    fixed = apply_fixes(products.select("product_id", "product_category_name", "product_weight_g"), "products")
    name = F.col("product_category_name")
    if categories is not None:
        fixed = fixed.join(categories.select("product_category_name", "product_category_name_english"),
                           "product_category_name", "left")
        name = F.coalesce("product_category_name_english", name)
    return fixed.select("product_id", name.alias("line_category"), F.col("product_weight_g").alias("line_weight_g"))


def line_summary(lines: DataFrame, products: DataFrame | None = None,
                 categories: DataFrame | None = None) -> DataFrame:
    """One row per order with lines: counts, sums, latest deadline, single seller,
    and (when products are given) single category and all-known weight.

    One aggregate and one shuffle of the lines: an order's few sellers are gathered
    as a set, and a single category shows as min = max.
    """
    l = lines
    aggs = [
        F.count(F.lit(1)).alias("order_item_count"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("seller_count"),
        F.sum("price").cast("decimal(18,2)").alias("order_value"),
        F.sum("freight_value").cast("decimal(18,2)").alias("freight_cost"),
        F.max("shipping_limit_date").alias("shipping_deadline"),
        F.min("seller_id").alias("_min_seller"),
    ]
    if products is not None:
        attrs = product_attributes(products, categories)
        l = l.join(attrs, "product_id", "left")
        category = F.coalesce("line_category", F.lit(UNKNOWN))
        aggs += [
            F.min(category).alias("_min_cat"),
            F.max(category).alias("_max_cat"),
            F.count("line_weight_g").alias("_weights_known"),
            F.sum("line_weight_g").alias("_weight_g"),
        ]
    s = l.groupBy("order_id").agg(*aggs)
    s = s.withColumn("seller_id", F.when(F.col("seller_count") == 1, F.col("_min_seller")))
    if products is not None:
        s = s.withColumns({
            "main_category": F.when(F.col("_min_cat") == F.col("_max_cat"), F.col("_min_cat")),
            "order_weight_kg": F.when(F.col("_weights_known") == F.col("order_item_count"),
                                      F.col("_weight_g") / 1000.0),
        })
    return s.drop("_min_seller", "_min_cat", "_max_cat", "_weights_known", "_weight_g")


def review_rank_key():
    """Ordering of reviews within an order: creation date, then answer time, then id."""
    return F.struct("review_creation_date", "review_answer_timestamp", "review_id")


def latest_review(reviews: DataFrame) -> DataFrame:
    """Score of each order's latest review (order_id, review_score).

    `max_by` keeps one value per order in the aggregation buffer and combines map-side.
    """
    return reviews.groupBy("order_id").agg(
        F.max_by("review_score", review_rank_key()).alias("review_score"))


def with_line_summary(orders: DataFrame, lines: DataFrame, products: DataFrame | None = None,
                      categories: DataFrame | None = None) -> DataFrame:
    """Orders that have lines, with their line summary; nothing is joined if they carry it."""
    if "order_item_count" in orders.columns:
        return orders.filter(F.col("order_item_count") > 0)
    return orders.join(line_summary(lines, products, categories), "order_id", "inner")


def with_latest_review(orders: DataFrame, reviews: DataFrame, how: str = "inner") -> DataFrame:
    """Orders with the score of their latest review; nothing is joined if they carry it."""
    if "review_score" in orders.columns:
        return orders if how == "left" else orders.filter(F.col("review_score").isNotNull())
    return orders.join(latest_review(reviews), "order_id", how)


def review_group(score_col="review_score"):
    expr = None
    for scores, label in REVIEW_GROUPS:
        cond = F.col(score_col).isin(list(scores))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def single_seller_orders(orders: DataFrame, lines: DataFrame, delivered_only: bool) -> DataFrame:
    """Orders whose lines have exactly one seller and whose handoff is set,
    with seller_late = handoff after the latest shipping deadline."""
    source = orders.filter(F.col("order_delivered_carrier_date").isNotNull())
    if delivered_only:
        source = source.filter(delivered_filter())
    timeline = order_timeline(source)
    joined = with_line_summary(timeline, lines).filter(F.col("seller_count") == 1).select(
        *dict.fromkeys([*timeline.columns, "seller_id", "shipping_deadline"]))
    return joined.withColumn("seller_late",
                             flag(F.col("carrier_handoff_date") > F.col("shipping_deadline")))


FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "seller_id", "order_status", "purchase_date", "approval_date",
    "carrier_handoff_date", "delivered_date", "estimated_date", "shipping_deadline",
    "is_delivered", "is_late", "suspicious_date", "valid_transit_time", "seller_late",
    "approval_time", "fulfillment_time", "transit_time", "total_delivery_time",
    "delivery_variance", "order_item_count", "seller_count", "order_value", "freight_cost",
    "freight_pct", "review_score", "review_group", "main_category", "order_weight_kg",
]


def build_fact_orders(orders: DataFrame, lines: DataFrame, products: DataFrame,
                      categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order: timeline flags, line summary, latest review, product attributes."""
    timeline = order_timeline(orders)
    summary = line_summary(lines, products, categories)
    fact = (timeline.join(summary, "order_id", "left")
            .join(latest_review(reviews), "order_id", "left"))
    fact = fact.withColumns({
        "order_item_count": F.coalesce("order_item_count", F.lit(0)).cast("bigint"),
        "seller_count": F.coalesce("seller_count", F.lit(0)).cast("bigint"),
        "seller_late": flag((F.col("seller_count") == 1)
                            & (F.col("carrier_handoff_date") > F.col("shipping_deadline"))),
        "freight_pct": F.try_divide(F.col("freight_cost").cast("double") * 100.0,
                                    F.col("order_value").cast("double")),
        "review_group": review_group(),
    })
    return fact.select(*FACT_ORDER_COLUMNS)


def summarised_orders(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders as in their source, carrying their state, line summary and latest score from the order fact.

    Questions about orders take this table in place of the source, and then join nothing.
    """
    return fact_orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", "customer_id", "order_status",
        F.col("purchase_date").alias("order_purchase_timestamp"),
        F.col("approval_date").alias("order_approved_at"),
        F.col("carrier_handoff_date").alias("order_delivered_carrier_date"),
        F.col("delivered_date").alias("order_delivered_customer_date"),
        F.col("estimated_date").alias("order_estimated_delivery_date"),
        *CARRIED_COLUMNS)


def build_fact_order_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line plus seller_late: its order's handoff after this line's deadline."""
    handoff = orders.select("order_id", F.col("order_delivered_carrier_date").alias("_handoff"))
    joined = lines.join(handoff, "order_id", "left")
    return joined.select(
        *lines.columns,
        flag(F.col("_handoff") > F.col("shipping_limit_date")).alias("seller_late"))


def build_fact_reviews(reviews: DataFrame) -> DataFrame:
    """Every review plus is_latest_for_order (exactly one per order)."""
    latest = F.max(review_rank_key()).over(Window.partitionBy("order_id"))
    return reviews.withColumn("is_latest_for_order", flag(review_rank_key() == latest))


def build_fact_payments(payments: DataFrame) -> DataFrame:
    """Payments with 'not_defined' type -> 'unknown' and 0 installments -> null."""
    return clean_payments(payments).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


DIM_PRODUCT_COLUMNS = [
    "product_id", "product_category_name", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_category_name_english",
]


def build_dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with 'unknown' for a missing category, English name, 0 weight -> null,
    and the misspelt length columns renamed."""
    lookup = categories.select("product_category_name", "product_category_name_english")
    out = clean_products(products).join(lookup, "product_category_name", "left").withColumn(
        "product_category_name_english", F.coalesce("product_category_name_english", "product_category_name"))
    return out.select(*DIM_PRODUCT_COLUMNS)


ORDER_DATE_COLUMNS = ["order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"]


def build_dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day between the earliest and latest order date of any kind."""
    days = [F.to_date(c) for c in ORDER_DATE_COLUMNS]
    bounds = orders.agg(F.min(F.least(*days)).alias("first"), F.max(F.greatest(*days)).alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day")))
                             .alias("date"))
    return calendar.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.date_format("date", "EEEE").alias("weekday"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )
