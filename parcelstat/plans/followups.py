"""Follow-up questions to the late deliveries: open orders, distance, lost customers, fairer comparisons.

Like the business questions, each function takes raw DataFrames and returns a small result. Rows
are summed up before they are joined or ranked, so windows run over days, groups or words only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.functions.bands import with_band
from parcelstat.functions.columns import calendar_days, count_true, ratio
from parcelstat.functions.text import simplify
from parcelstat.operators.frames import union_all
from parcelstat.operators.model import delivered_orders, latest_review, line_summary, review_rank_key
from parcelstat.operators.quantiles import aggregate_with_medians
from parcelstat.plans.profiling import LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN
from parcelstat.plans.questions import late_group_label, reviewed_delivered, with_state

# Orders with these statuses are not waited for.
CLOSED_STATUSES = ("canceled", "unavailable")

EARTH_RADIUS_KM = 6371.0
DISTANCE_BANDS = [
    ("0-100 km", -1, 100),
    ("100-500 km", 100, 500),
    ("500-1000 km", 500, 1000),
    ("1000-2000 km", 1000, 2000),
    ("over 2000 km", 2000, 100_000),
]
UNKNOWN_DISTANCE = ("unknown", len(DISTANCE_BANDS) + 1)

FOLLOW_UP_DAYS = 180
PROMISE_CUTOFF = dt.date(2018, 6, 1)


def beside_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row frame beside every row."""
    return df.withColumn("_one", F.lit(1)).join(one_row.withColumn("_one", F.lit(1)), "_one").drop("_one")


def awaited_orders(orders: DataFrame) -> DataFrame:
    """Orders whose delivery is or was waited for: not canceled or unavailable, nor delivered without a date."""
    status = F.coalesce("order_status", F.lit(""))
    return orders.where(~status.isin(*CLOSED_STATUSES) & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull()))


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Open orders at the end of each day from the first to the last purchase day.

    An order is open from its purchase day until the day before its delivery: waiting for the
    handoff to the carrier, then in transit; overdue from the day after the promised one.
    Each order becomes a few dated changes, and running totals of the daily changes give the counts.
    """
    bought, handed, arrived, promised = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"))
    spans = {
        "waiting_handoff": (bought, F.least(handed, arrived)),
        "in_transit": (F.when(handed.isNotNull(), F.greatest(bought, handed)), arrived),
        "overdue": (F.when(promised.isNotNull(), F.greatest(bought, F.date_add(promised, 1))), arrived),
    }
    changes = []
    for name, (start, end) in spans.items():
        happens = start.isNotNull() & (end.isNull() | (start < end))
        for day, change in ((start, 1), (end, -1)):
            changes.append(F.struct(F.when(happens, day).alias("day"), *(F.lit(change if name == other else 0).alias(other) for other in spans)))
    daily = (awaited_orders(orders).select(F.explode(F.array(*changes)).alias("change")).select("change.*").where("day is not null")
             .groupBy("day").agg(*(F.sum(name).alias(name) for name in spans)))
    days = orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    counts = days.join(daily, "day", "left").select("day", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in spans))
    return counts.select("day", (F.col("waiting_handoff") + F.col("in_transit")).alias("open_orders"), *spans)


def prefix_points(zip_points: DataFrame) -> DataFrame:
    """One point for each zip prefix: the mean of its distinct rows within the plausible area."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return (zip_points.where(lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)).distinct()
            .groupBy(F.col("geolocation_zip_code_prefix").alias("prefix")).agg(F.avg(lat).alias("lat"), F.avg(lng).alias("lng")))


def great_circle_km(lat_a, lng_a, lat_b, lng_b) -> Column:
    """Distance along the surface between two points in degrees; null if a coordinate is."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(c) for c in (lat_a, lng_a, lat_b, lng_b))
    half = lambda a, b: F.pow(F.sin((b - a) / 2), 2)
    chord = F.sqrt(half(lat_a, lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(lng_a, lng_b))
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 1, 1.0).otherwise(chord))


def with_distance(orders: DataFrame, customers: DataFrame, sellers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Add km between the customer's and the seller's zip prefix; null if one has no point."""
    points = prefix_points(zip_points)
    place = lambda side: points.select(F.col("prefix").alias(f"{side}_prefix"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
    return (orders.join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_prefix")), "customer_id", "left")
            .join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_prefix")), "seller_id", "left")
            .join(place("customer"), "customer_prefix", "left").join(place("seller"), "seller_prefix", "left")
            .withColumn("km", great_circle_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"))
            .drop(*(f"{side}_{c}" for side in ("customer", "seller") for c in ("prefix", "lat", "lng"))))


def late_rate_by_distance(orders: DataFrame, customers: DataFrame, lines: DataFrame, sellers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Lateness, delivery time and freight of single-seller orders by distance to the seller.

    Within each band the late rate is also given for orders up to the band's median freight and
    above it, which shows whether freight matters at equal distance.
    """
    base = delivered_orders(orders).join(line_summary(lines).where("seller_count = 1").select("order_id", "seller_id", "freight_cost"), "order_id")
    banded = with_band(with_distance(base, customers, sellers, zip_points), "km", DISTANCE_BANDS, "distance_band").select(
        F.coalesce("distance_band", F.lit(UNKNOWN_DISTANCE[0])).alias("distance_band"),
        F.coalesce("band_order", F.lit(UNKNOWN_DISTANCE[1])).alias("band_order"),
        "is_late", "total_delivery_time", F.col("freight_cost").cast("double").alias("freight"))
    group = ["distance_band", "band_order"]
    found = aggregate_with_medians(banded, group, [F.count(F.lit(1)).alias("orders"), F.avg(F.col("is_late").cast("double")).alias("late_rate")],
                                   {"median_delivery_days": "total_delivery_time", "median_freight": "freight"})
    late_when = lambda which: F.avg(F.when(which, F.col("is_late").cast("double")))
    by_freight = (banded.join(found.select("band_order", "median_freight"), "band_order").groupBy("band_order").agg(
        late_when(F.col("freight") <= F.col("median_freight")).alias("late_rate_low_freight"),
        late_when(F.col("freight") > F.col("median_freight")).alias("late_rate_high_freight")))
    return found.join(by_freight, "band_order", "left").select(
        *group, "orders", "late_rate", "median_delivery_days", "median_freight", "late_rate_low_freight", "late_rate_high_freight")


def repeat_purchase_by_lateness(orders: DataFrame, customers: DataFrame, lines: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """How many persons buy again within `days` after their first order arrived, late or on time.

    Only persons whose follow-up time has passed by the latest purchase count, so everybody is
    followed equally long.
    """
    window = F.make_dt_interval(F.lit(days))
    all_orders = (orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"))
                  .join(customers.select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id").where("person is not null"))
    first = all_orders.groupBy("person").agg(F.min(F.struct("bought", "order_id"))["order_id"].alias("order_id"))
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    arrived = beside_row(delivered_orders(orders).select("order_id", F.col("delivered_date").alias("arrived"), late_group_label().alias("group")), latest)
    followed = first.join(arrived, "order_id").where(F.col("arrived") + window <= F.col("latest")).select("person", F.col("order_id").alias("first_order"), "arrived", "group")
    later = (all_orders.join(followed, "person")
             .where((F.col("order_id") != F.col("first_order")) & (F.col("bought") > F.col("arrived")) & (F.col("bought") <= F.col("arrived") + window))
             .select("order_id", "person"))
    value = lines.groupBy("order_id").agg(F.sum("price").alias("price"))
    returned = later.join(value, "order_id", "left").groupBy("person").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("value"))
    found = followed.join(returned, "person", "left").groupBy("group").agg(
        F.count(F.lit(1)).alias("persons"), F.count("value").alias("returned"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(18,2)").alias("later_value"))
    return found.select("group", "persons", "returned", ratio(F.col("returned"), F.col("persons")).alias("return_rate"), "later_value")


def review_gap_within_groups(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """How much lower late orders score, overall and compared within the same seller, category or state.

    The adjusted gap is the mean of the groups' own gaps, weighted by their late orders. Groups
    without a late or without an on-time order say nothing and are left out of both gaps.
    """
    factors = {"seller": "seller_id", "category": "main_category", "customer_state": "customer_state"}
    base = (reviewed_delivered(orders, reviews)
            .join(line_summary(lines, products, categories).select("order_id", "seller_id", "main_category"), "order_id", "left")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    score = lambda late: F.when(F.col("is_late") == late, F.col("review_score"))
    groups = (base.select("is_late", "review_score", F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(c).alias("value")) for f, c in factors.items()))).alias("f"))
              .select("is_late", "review_score", "f.*").where("value is not null")
              .groupBy("factor", "value").agg(F.count(score(True)).alias("late"), F.sum(score(True)).alias("late_score"),
                                              F.count(score(False)).alias("on_time"), F.sum(score(False)).alias("on_time_score"))
              .where("late > 0 and on_time > 0"))
    gap = F.col("late_score") / F.col("late") - F.col("on_time_score") / F.col("on_time")
    found = groups.groupBy("factor").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("late").alias("late_orders"), F.sum("on_time").alias("on_time_orders"),
        (F.sum("late_score") / F.sum("late") - F.sum("on_time_score") / F.sum("on_time")).alias("raw_gap"),
        (F.sum(gap * F.col("late")) / F.sum("late")).alias("adjusted_gap"))
    always = orders.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return always.join(found, "factor", "left").select(
        "factor", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("groups", "late_orders", "on_time_orders")), "raw_gap", "adjusted_gap")


def recalibrate_promises(orders: DataFrame, customers: DataFrame, cutoff: dt.date = PROMISE_CUTOFF, on_time_pct: int = 95) -> DataFrame:
    """Per state, the shortest promise that would have kept `on_time_pct` per cent of earlier orders on time.

    Orders purchased from the cutoff day on only test the proposal.
    """
    base = with_state(delivered_orders(orders), customers).withColumn("days", calendar_days("purchase_date", "delivered_date"))
    before = F.to_date("purchase_date") < F.lit(cutoff)
    late = F.avg(F.col("is_late").cast("double"))
    history = aggregate_with_medians(base.where(before), ["customer_state"], [F.count(F.lit(1)).alias("orders"), late.alias("late_rate")],
                                     {"promised_days": "promised_days"})
    state = Window.partitionBy("customer_state")
    reached = (base.where(before).groupBy("customer_state", F.greatest("days", F.lit(0)).alias("proposed_days")).count()
               .withColumns({"within": F.sum("count").over(state.orderBy("proposed_days")), "all": F.sum("count").over(state)})
               .where(100 * F.col("within") >= on_time_pct * F.col("all")))
    proposed = history.join(reached.groupBy("customer_state").agg(F.min("proposed_days").alias("proposed_days")), "customer_state")
    tested = (base.where(~before).join(proposed.select("customer_state", "proposed_days"), "customer_state").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("test_orders"), late.alias("test_late_rate"),
        F.avg((F.col("days") > F.col("proposed_days")).cast("double")).alias("test_late_rate_proposed")))
    return proposed.join(tested, "customer_state", "left").select(
        "customer_state", "orders", "promised_days", "late_rate", "proposed_days", F.coalesce("test_orders", F.lit(0)).alias("test_orders"),
        "test_late_rate", "test_late_rate_proposed")


def one_star_words_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """In how many one-star messages each word occurs, for late and for on-time orders.

    Case and accents don't matter. Messages are counted first, so each distinct one is simplified
    and split once.
    """
    latest = reviews.groupBy("order_id").agg(F.max_by(F.struct("review_score", "review_comment_message"), review_rank_key()).alias("r")).select("order_id", "r.*")
    base = delivered_orders(orders).select("order_id", "is_late").join(latest.where("review_score = 1 and review_comment_message is not null"), "order_id")
    messages = base.groupBy("review_comment_message").agg(count_true("is_late").alias("late"), count_true(~F.col("is_late")).alias("on_time"))
    words = F.array_distinct(F.regexp_extract_all(simplify("review_comment_message"), F.lit(r"(\p{L}+)"), F.lit(1)))
    found = messages.select(F.explode(words).alias("word"), "late", "on_time").groupBy("word").agg(F.sum("late").alias("late_orders"), F.sum("on_time").alias("on_time_orders"))
    totals = base.agg(count_true("is_late").alias("late"), count_true(~F.col("is_late")).alias("on_time"))
    return beside_row(found, totals).select("word", "late_orders", "on_time_orders", ratio(F.col("late_orders"), F.col("late")).alias("late_share"),
                                         ratio(F.col("on_time_orders"), F.col("on_time")).alias("on_time_share"))


def join_losses(left: DataFrame, right: DataFrame, key: str, right_side: str) -> DataFrame:
    """Matched and dropped rows of both sides of an inner join, from one shuffle of the keys."""
    keys = left.select(F.col(key).alias("key"), F.lit(1).alias("l"), F.lit(0).alias("r")).union(right.select(F.col(key), F.lit(0), F.lit(1)))
    by_key = keys.groupBy("key").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    met = F.col("key").isNotNull() & (F.col("l") > 0) & (F.col("r") > 0)
    total = lambda c, which=F.lit(True): F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0))
    return by_key.agg(total("l").alias("left_rows"), total("r").alias("right_rows"), total("l", met).alias("joined_rows"),
                      total("l", ~met).alias("left_dropped"), total("r", ~met).alias("right_dropped")).select(F.lit(right_side).alias("right_side"), "*")


def inner_join_losses(orders: DataFrame, customers: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many delivered orders each analysis loses because a review, a customer or a single seller is missing."""
    delivered = delivered_orders(orders).select("order_id", "customer_id")
    return union_all([
        join_losses(delivered, latest_review(reviews), "order_id", "latest_reviews"),
        join_losses(delivered, customers, "customer_id", "customers"),
        join_losses(delivered, line_summary(lines).where("seller_count = 1"), "order_id", "single_seller_orders"),
    ])
