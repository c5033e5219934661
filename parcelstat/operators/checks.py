"""Data-quality checks over raw and modelled tables.

Every check is a one-row aggregate tagged with its name; a family of checks is
the union of those aggregates, so Spark runs it as one job and the driver only
receives the check rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstat.operators.frames import union_all

PASS, FAIL = "PASS", "FAIL"


def result_col(passed: Column) -> Column:
    return F.when(F.coalesce(passed, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL))


def _tagged(df: DataFrame, name: str, side: str, value: Column) -> DataFrame:
    return df.agg(value.alias("v")).select(F.lit(name).alias("check_name"),
                                           F.lit(side).alias("side"), "v")


def expected_vs_actual(items, dtype: str = "bigint") -> DataFrame:
    """Pair expected and actual one-row aggregates by check name.

    `items` holds (check_name, expected_df, expected_expr, actual_df, actual_expr).
    All aggregates are unioned and pivoted on the side, in one job.
    """
    order = {name: i for i, (name, *_) in enumerate(items)}
    parts = []
    for name, exp_df, exp_expr, act_df, act_expr in items:
        parts.append(_tagged(exp_df, name, "expected", exp_expr.cast(dtype)))
        parts.append(_tagged(act_df, name, "actual", act_expr.cast(dtype)))
    both = union_all(parts).groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("v"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("v"))).alias("actual"))
    position = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (both.withColumn("result", result_col(F.col("expected") == F.col("actual")))
            .withColumn("_pos", position[F.col("check_name")]).orderBy("_pos").drop("_pos"))


def zero_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Checks that count violating rows of one table (expected 0), in one aggregate."""
    one_row = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                       for i, (_, cond) in enumerate(checks)])
    structs = [F.struct(F.lit(name).alias("check_name"), F.lit(0).cast("bigint").alias("expected"),
                        F.col(f"c{i}").cast("bigint").alias("actual"))
               for i, (name, _) in enumerate(checks)]
    out = one_row.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    return out.withColumn("result", result_col(F.col("actual") == 0))


def unmatched_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: `actual`, the child rows whose non-null key no parent has. Rows are counted per key first."""
    per_key = child.filter(F.col(key).isNotNull()).groupBy(key).count()
    return (per_key.join(parent.select(key), key, "left_anti")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("actual")))


# Modelled table -> raw source whose rows it keeps.
ROW_COUNT_PAIRS = [
    ("shop_orders", "fact_orders"), ("shop_customers", "dim_customer"),
    ("order_lines", "fact_order_items"), ("order_payments", "fact_payments"),
    ("order_reviews", "fact_reviews"), ("products", "dim_product"), ("sellers", "dim_seller"),
]

MODEL_KEYS = {
    "fact_orders": ["order_id"], "fact_order_items": ["order_id", "order_item_id"],
    "fact_payments": ["order_id", "payment_sequential"], "fact_reviews": ["review_id", "order_id"],
    "dim_customer": ["customer_id"], "dim_seller": ["seller_id"], "dim_product": ["product_id"],
    "dim_date": ["date"],
}


def check_row_counts(raw, model) -> DataFrame:
    """Every modelled table keeps exactly the rows of its raw source."""
    one = F.count(F.lit(1))
    return expected_vs_actual([(f"rows {m}", raw[r], one, model[m], one)
                               for r, m in ROW_COUNT_PAIRS])


def check_money_totals(raw, model) -> DataFrame:
    """Money totals survive modelling to the cent."""
    def total(c):
        return F.sum(F.col(c)).cast("decimal(38,2)")
    items = [
        ("item prices", raw["order_lines"], total("price"), model["fact_orders"], total("order_value")),
        ("freight", raw["order_lines"], total("freight_value"), model["fact_orders"], total("freight_cost")),
        ("item prices in item fact", raw["order_lines"], total("price"),
         model["fact_order_items"], total("price")),
        ("payments", raw["order_payments"], total("payment_value"),
         model["fact_payments"], total("payment_value")),
    ]
    return expected_vs_actual(items, "decimal(38,2)")


def check_unique_keys(model, keys=MODEL_KEYS) -> DataFrame:
    """rows - distinct keys for every modelled table (nulls count as equal values)."""
    parts = []
    for table, key in keys.items():
        per_key = model[table].groupBy(*key).count()
        parts.append(per_key.agg((F.sum("count") - F.count(F.lit(1))).cast("bigint").alias("actual"))
                     .select(F.lit(f"unique {table}").alias("check_name"),
                             F.lit(0).cast("bigint").alias("expected"),
                             F.coalesce("actual", F.lit(0).cast("bigint")).alias("actual")))
    return union_all(parts).withColumn("result", result_col(F.col("actual") == 0))


def null_iff_checks():
    return [
        ("seller_id null iff seller_count <> 1", F.col("seller_id").isNull(),
         F.col("seller_count") != 1),
        ("transit_time null iff not valid_transit_time", F.col("transit_time").isNull(),
         ~F.col("valid_transit_time")),
        ("delivery_variance null iff not is_delivered", F.col("delivery_variance").isNull(),
         ~F.col("is_delivered")),
        ("total_delivery_time null iff not is_delivered", F.col("total_delivery_time").isNull(),
         ~F.col("is_delivered")),
        ("review_group null iff review_score null", F.col("review_group").isNull(),
         F.col("review_score").isNull()),
    ]


def check_null_iff(fact_orders: DataFrame) -> DataFrame:
    """Fields are null exactly when their rule says so."""
    return zero_checks(fact_orders, [(name, F.coalesce(cond, F.lit(False)) != is_null)
                                     for name, is_null, cond in null_iff_checks()])


def check_in_dimension(model) -> DataFrame:
    """Fact references resolve in their dimensions (unmatched non-null rows)."""
    found = [unmatched_rows(model[fact], model[dim], key).select(
        F.lit(name).alias("check_name"), F.lit(0).cast("bigint").alias("expected"), "actual")
        for name, fact, dim, key in (("customers in dim_customer", "fact_orders", "dim_customer", "customer_id"),
                                     ("sellers in dim_seller", "fact_order_items", "dim_seller", "seller_id"),
                                     ("products in dim_product", "fact_order_items", "dim_product", "product_id"))]
    return union_all(found).withColumn("result", result_col(F.col("actual") == 0))


def check_one_latest_review(fact_reviews: DataFrame) -> DataFrame:
    """Each reviewed order has exactly one review flagged latest."""
    per_order = fact_reviews.groupBy("order_id").agg(F.count_if("is_latest_for_order").alias("n"))
    out = per_order.agg(F.count(F.lit(1)).alias("reviewed_orders"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("flagged_rows"),
                        F.count_if(F.col("n") != 1).alias("bad_orders"))
    return out.withColumn("result", result_col((F.col("bad_orders") == 0)
                                                & (F.col("flagged_rows") == F.col("reviewed_orders"))))


def flag_consistency_checks():
    delivered = F.col("is_delivered")
    late_by_text = delivered & (F.date_format("delivered_date", "yyyy-MM-dd")
                                > F.date_format("estimated_date", "yyyy-MM-dd"))
    return [
        ("transit_time not negative", F.col("transit_time") < 0),
        ("total_delivery_time not negative", F.col("total_delivery_time") < 0),
        ("approval_time not negative", F.col("approval_time") < 0),
        ("late implies delivered", F.col("is_late") & ~delivered),
        ("late by date text", F.col("is_late") != F.coalesce(late_by_text, F.lit(False))),
        ("late agrees with variance",
         delivered & (F.col("is_late") != F.coalesce(F.col("delivery_variance") > 0, F.lit(False)))),
    ]


def check_flag_consistency(fact_orders: DataFrame) -> DataFrame:
    """Delivery flags and durations against recalculations and implications."""
    return zero_checks(fact_orders, flag_consistency_checks())


FREIGHT_PCT_TOLERANCE = 1e-6
RATE_SUM_TOLERANCE = 1e-9


def check_freight_pct_recalculated(fact_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recalculate freight_pct from the items within a tolerance; late + on-time = 100."""
    recalc = lines.groupBy("order_id").agg(
        F.try_divide(F.sum("freight_value").cast("double") * 100.0,
                     F.sum("price").cast("double")).alias("recalc"))
    stored = fact_orders.filter(F.col("freight_pct").isNotNull()).select("order_id", "freight_pct")
    diff = stored.join(recalc, "order_id", "left")
    bad_pct = diff.agg(F.count_if(F.coalesce(F.abs(F.col("freight_pct") - F.col("recalc"))
                                             > FREIGHT_PCT_TOLERANCE, F.col("recalc").isNull()))
                       .alias("actual"))
    delivered = fact_orders.filter(F.col("is_delivered"))
    rates = delivered.agg((F.avg(F.col("is_late").cast("double")) * 100.0).alias("late"),
                          (F.avg((~F.col("is_late")).cast("double")) * 100.0).alias("on_time"))
    bad_sum = rates.select(F.when(F.abs(F.col("late") + F.col("on_time") - 100.0) > RATE_SUM_TOLERANCE,
                                  F.lit(1)).otherwise(F.lit(0)).alias("actual"))
    out = union_all([
        bad_pct.select(F.lit("freight_pct recalculated").alias("check_name"),
                       F.col("actual").cast("bigint")),
        bad_sum.select(F.lit("late and on-time rates add to 100").alias("check_name"),
                       F.col("actual").cast("bigint")),
    ])
    return out.select("check_name", F.lit(0).cast("bigint").alias("expected"), "actual",
                      result_col(F.col("actual") == 0).alias("result"))


PAYMENT_TOLERANCE = 1.00


def check_largest_payment(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """The order with the largest single payment paid what its items plus freight cost."""
    top = (payments.orderBy(F.col("payment_value").desc(), F.col("order_id").asc(),
                            F.col("payment_sequential").asc())
           .limit(1).select("order_id", "payment_value"))
    paid = (payments.join(top.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(F.sum("payment_value").cast("decimal(38,2)").alias("order_paid")))
    total = (lines.join(top.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value"))
                                      .cast("decimal(38,2)").alias("order_total")))
    out = top.join(paid, "order_id", "left").join(total, "order_id", "left")
    out = out.withColumn("difference", (F.col("order_paid") - F.col("order_total"))
                         .cast("decimal(38,2)"))
    return out.select("order_id", "payment_value", "order_paid", "order_total", "difference",
                      result_col(F.abs("difference") < PAYMENT_TOLERANCE).alias("result"))


def scenario_predicates():
    delivered = F.col("is_delivered")
    same_day = F.to_date("delivered_date") == F.to_date("estimated_date")
    return [
        ("A. Early", delivered & (F.col("delivery_variance") < -5)),
        ("B. On the promised day, afternoon", delivered & same_day & (F.hour("delivered_date") >= 12)),
        ("C. One day late", delivered & (F.col("delivery_variance") == 1)),
        ("D. Very late", delivered & (F.col("delivery_variance") > 30)),
        ("E. Canceled", F.col("order_status") == "canceled"),
        ("F. Delivered before carrier pickup",
         delivered & (F.col("carrier_handoff_date") > F.col("delivered_date"))),
    ]


SCENARIO_COLUMNS = ["order_id", "order_status", "is_delivered", "is_late", "delivery_variance",
                    "valid_transit_time", "transit_time"]


def scenario_examples(fact_orders: DataFrame) -> DataFrame:
    """The smallest order_id matching each named scenario, in one pass.

    Each row carries the array of scenario labels it matches; the array is
    exploded and `min_by` keeps one row per scenario, combining map-side.
    """
    labels = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in scenario_predicates()]),
                      lambda x: x.isNotNull())
    tagged = fact_orders.select(F.explode(labels).alias("scenario"),
                                F.struct(*SCENARIO_COLUMNS).alias("row"))
    out = tagged.groupBy("scenario").agg(F.min_by("row", F.col("row.order_id")).alias("row"))
    return out.select("scenario", "row.*").orderBy("scenario")
