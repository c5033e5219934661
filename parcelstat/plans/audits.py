"""Audits of money and data, and the draw of test groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.functions.columns import flag, ratio
from parcelstat.operators.model import order_timeline

DRAW_BITS = 16  # the hash range is cut into 2 to this power parts


def reconcile_order_payments(orders: DataFrame, lines: DataFrame, payments: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Every order whose payments differ from its items plus freight by at least `tolerance`.

    Lines and payments are each summed up per order before they meet.
    """
    total = lambda c: F.sum(c).cast("decimal(38,2)")
    items = lines.groupBy("order_id").agg(total(F.col("price") + F.col("freight_value")).alias("items_total"))
    paid = payments.groupBy("order_id").agg(total("payment_value").alias("paid_total"))
    zero = F.lit(0).cast("decimal(38,2)")
    difference = (F.coalesce("paid_total", zero) - F.coalesce("items_total", zero)).cast("decimal(38,2)")
    finding = (F.when(F.col("items_total").isNull(), "no lines").when(F.col("paid_total").isNull(), "no payment")
               .when(F.col("difference") > 0, "overpaid").otherwise("underpaid"))
    return (items.join(paid, "order_id", "full").withColumn("difference", difference).where(F.abs("difference") >= F.lit(tolerance).cast("decimal(18,2)"))
            .join(orders.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "order_status", "items_total", "paid_total", "difference", finding.alias("finding")))


def data_problems_by_month(orders: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders touched by each known data problem per purchase month, also where there are none."""
    any_row = lambda condition: F.max(flag(condition).cast("int")) == 1
    named = products.select("product_id", F.lit(True).alias("known"), "product_weight_g", "product_category_name").join(
        categories.select("product_category_name", F.lit(True).alias("translated")), "product_category_name", "left")
    category, weight = F.col("product_category_name"), F.col("product_weight_g")
    by_lines = lines.join(named, "product_id", "left").groupBy("order_id").agg(
        (F.size(F.collect_set("seller_id")) > 1).alias("several_sellers"), any_row(F.col("freight_value") == 0).alias("free_freight"),
        any_row(category.isNull()).alias("no_category"), any_row(category.isNotNull() & F.col("translated").isNull()).alias("untranslated"),
        any_row(weight.isNull() | (weight == 0)).alias("no_weight"))
    by_payments = payments.groupBy("order_id").agg(any_row((F.col("payment_type") == "not_defined") | (F.col("payment_installments") == 0)).alias("bad_payment"))
    by_reviews = reviews.groupBy("order_id").count()
    delivered, handed = F.col("is_delivered"), F.col("carrier_handoff_date")
    problems = {
        "delivered_undated": (F.col("order_status") == "delivered") & F.col("delivered_date").isNull(),
        "dated_undelivered": ~F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & F.col("delivered_date").isNotNull(),
        "bulk_dated": F.col("suspicious_date"),
        "over_60_days": F.col("total_delivery_time") > 60,
        "no_handoff": delivered & handed.isNull(),
        "delivered_before_handoff": delivered & (handed > F.col("delivered_date")),
        "handoff_before_approval": handed < F.col("approval_date"),
        "no_approval": F.col("approval_date").isNull(),
        "several_reviews": F.col("count") > 1,
        "no_review": delivered & F.col("count").isNull(),
        **{name: F.col(name) for name in ("several_sellers", "free_freight", "bad_payment", "no_category", "untranslated", "no_weight")},
    }
    all_orders = order_timeline(orders).where("purchase_month is not null")
    for children in (by_lines, by_payments, by_reviews):
        all_orders = all_orders.join(children, "order_id", "left")
    months = all_orders.groupBy(F.col("purchase_month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.array(*(F.struct(F.lit(name).alias("problem"), F.count_if(which).alias("affected_orders")) for name, which in problems.items())).alias("found"))
    return months.select("month", "orders", F.explode("found").alias("p")).select(
        "month", "p.problem", "p.affected_orders", "orders", ratio(F.col("p.affected_orders"), F.col("orders")).alias("affected_share"))


def draw_test_groups(orders: DataFrame, customers: DataFrame, test_pct: int = 10, seed: int = 1) -> DataFrame:
    """A random test group of `test_pct` per cent of the persons in every state, rounded up.

    Persons are drawn in order of a hash of their id and the seed. Only those in the part of the
    hash range where a state's group ends are ranked one by one, so a state's persons are never
    gathered in one task.
    """
    placed = (orders.select("order_id", "customer_id", "order_purchase_timestamp").join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
              .where("customer_unique_id is not null").groupBy("customer_unique_id")
              .agg(F.max(F.struct("order_purchase_timestamp", "order_id", "customer_state"))["customer_state"].alias("customer_state")))
    draw = F.xxhash64(F.lit(seed), F.md5(F.concat_ws("/", F.lit(seed), "customer_unique_id")))
    people = placed.withColumns({"draw": draw, "bucket": F.shiftrightunsigned(draw, 64 - DRAW_BITS).cast("int")})
    state = Window.partitionBy("customer_state")
    buckets = people.groupBy("customer_state", "bucket").count().withColumns({
        "upto": F.sum("count").over(state.orderBy("bucket")), "wanted": F.ceil(F.sum("count").over(state) * test_pct / F.lit(100).cast("decimal(3,0)")).cast("bigint")})
    place = buckets.select(F.col("customer_state").alias("of_state"), F.col("bucket").alias("of_bucket"), "upto", (F.col("wanted") - F.col("upto") + F.col("count")).alias("room"), "count")
    dealt = people.join(place, people.customer_state.eqNullSafe(place.of_state) & (people.bucket == place.of_bucket))
    ends_here = (F.col("room") > 0) & (F.col("room") < F.col("count"))
    ranked = dealt.where(ends_here).withColumn("in_test", F.row_number().over(Window.partitionBy("customer_state", "bucket").orderBy("draw", "customer_unique_id")) <= F.col("room"))
    rest = dealt.where(~ends_here).withColumn("in_test", F.col("room") >= F.col("count"))
    return ranked.unionByName(rest).select("customer_unique_id", "customer_state", "in_test")
