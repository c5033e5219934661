"""Profiling jobs over the nine raw fulfilment sources of a data folder.

They bind the generic operators of `parcelstat.operators.profile` to the raw
tables: declared keys, references between tables, date rules, numeric and
text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstat.functions.columns import days_between, hours_between
from parcelstat.functions.text import simplify
from parcelstat.operators import profile as P
from parcelstat.operators.frames import collapse_rows, union_all
from parcelstat.operators.model import BULK_DELIVERY_DAY, delivered_filter
from parcelstat.operators.quantiles import aggregate_with_medians
from parcelstat.session import table_root
from parcelstat.sources import RAW_GRAIN, RAW_KEYS, RAW_TABLES, RawTables, read_if_written, write_many, write_table

# References between raw tables: (child table, child column, parent table, parent column).
REFERENCES = [
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("shop_customers", "customer_zip_code_prefix", "zip_points", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "zip_points", "geolocation_zip_code_prefix"),
]

# Extra candidate keys tested besides the declared ones.
EXTRA_KEY_CANDIDATES = [("order_reviews", ("review_id",)),
                        ("zip_points", ("geolocation_zip_code_prefix",))]

# Order date rules (label, earlier column, later column), in report order.
DATE_RULES = [
    ("purchase <= approved", "order_purchase_timestamp", "order_approved_at"),
    ("approved <= carrier", "order_approved_at", "order_delivered_carrier_date"),
    ("carrier <= delivered", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("purchase <= delivered", "order_purchase_timestamp", "order_delivered_customer_date"),
    ("purchase <= estimated", "order_purchase_timestamp", "order_estimated_delivery_date"),
]

NUMERIC_COLUMNS = [
    ("order_lines", ["price", "freight_value"]),
    ("order_payments", ["payment_value", "payment_installments"]),
    ("order_reviews", ["review_score"]),
    ("products", ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
                  "product_photos_qty"]),
]

TEXT_COLUMNS = [("shop_customers", "customer_city"), ("sellers", "seller_city"),
                ("zip_points", "geolocation_city"), ("shop_customers", "customer_state"),
                ("sellers", "seller_state")]

CITY_COLUMNS = [("shop_customers", "customer_city"), ("sellers", "seller_city"),
                ("zip_points", "geolocation_city")]

DATE_COLUMNS = [
    ("shop_orders", "order_purchase_timestamp"), ("shop_orders", "order_approved_at"),
    ("shop_orders", "order_delivered_carrier_date"), ("shop_orders", "order_delivered_customer_date"),
    ("shop_orders", "order_estimated_delivery_date"), ("order_lines", "shipping_limit_date"),
    ("order_reviews", "review_creation_date"), ("order_reviews", "review_answer_timestamp"),
]

# Plausible area of the geolocation points (latitude and longitude bounds).
LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN = 5.3, -33.8, -34.8, -73.99


def _key_label(keys) -> str:
    return "+".join(keys) if keys else "none"


def table_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw table: key, rows, columns, exact duplicate rows, grain."""
    raw = RawTables(spark, data_dir)
    parts = []
    for name in RAW_TABLES:
        dup = P.duplicate_rows(raw[name], name)
        parts.append(dup.select(
            "table_name", F.lit(_key_label(RAW_KEYS[name])).alias("key_columns"), "rows",
            F.lit(len(raw[name].columns)).alias("columns"),
            F.col("duplicate_rows").alias("exact_duplicate_rows"), F.lit(RAW_GRAIN[name]).alias("grain")))
    return union_all(parts)


def profile_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared and extra candidate keys: rows, distinct keys, surplus rows, status."""
    raw = RawTables(spark, data_dir)
    candidates = [(t, k) for t, k in RAW_KEYS.items() if k] + EXTRA_KEY_CANDIDATES
    return union_all([P.primary_key_test(raw[t], t, list(k)) for t, k in candidates])


def profile_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that repeat: review ids and zip prefixes."""
    raw = RawTables(spark, data_dir)
    return union_all([P.repeated_keys(raw["order_reviews"], "order_reviews", "review_id"),
                      P.repeated_keys(raw["zip_points"], "zip_points", "geolocation_zip_code_prefix")])


def sample_repeated_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the smallest review id that occurs on several rows."""
    return P.rows_of_one_repeated_key(RawTables(spark, data_dir)["order_reviews"], "review_id")


def filter_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders before and after the delivered base-set filter, and orders removed."""
    orders = RawTables(spark, data_dir)["shop_orders"]
    return P.filter_report(orders, delivered_filter(), "status delivered with a delivery date")


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows of every raw table."""
    raw = RawTables(spark, data_dir)
    return union_all([P.duplicate_rows(raw[t], t) for t in RAW_TABLES])


def profile_same_except_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews repeated across orders: identical in every column except the order."""
    return P.same_except_one(RawTables(spark, data_dir)["order_reviews"], "review_id", "order_id")


def profile_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference between raw tables: blanks, unmatched rows and values."""
    raw = RawTables(spark, data_dir)
    return union_all([P.foreign_key_test(raw[c], c, cc, raw[p], p, pc) for c, cc, p, pc in REFERENCES])


def profile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference with its measured cardinality and match percentage."""
    raw = RawTables(spark, data_dir)
    return union_all([P.relationship(raw[c], c, cc, raw[p], p, pc) for c, cc, p, pc in REFERENCES])


def profile_unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories missing from the category lookup."""
    raw = RawTables(spark, data_dir)
    return P.unmatched_values(raw["products"], "product_category_name", raw["category_names"],
                              "product_category_name", "category_name", "products")


def profile_fk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and seller zip prefixes that have geolocation points."""
    raw = RawTables(spark, data_dir)
    zp = raw["zip_points"]
    return union_all([
        P.coverage(raw["shop_customers"], "shop_customers.customer_zip_code_prefix",
                   "customer_zip_code_prefix", zp, "geolocation_zip_code_prefix"),
        P.coverage(raw["sellers"], "sellers.seller_zip_code_prefix", "seller_zip_code_prefix", zp,
                   "geolocation_zip_code_prefix"),
    ])


def profile_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose dates run in an impossible order, per rule."""
    orders = RawTables(spark, data_dir)["shop_orders"]
    return P.date_sequence(orders, [(label, label, a, b) for label, a, b in DATE_RULES])


def date_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap in hours when approval comes after the carrier handoff, with statuses."""
    orders = RawTables(spark, data_dir)["shop_orders"]
    bad = orders.filter(F.col("order_approved_at") > F.col("order_delivered_carrier_date")) \
        .withColumn("gap", hours_between("order_delivered_carrier_date", "order_approved_at"))
    stats = P.describe(bad, F.col("gap"))
    statuses = P.value_counts_text(bad, "order_status")
    cols = ["count", "mean", "std", "min", "p25", "median", "p75", "max", "statuses"]
    return collapse_rows([stats, statuses], cols).withColumn(
        "statuses", F.coalesce("statuses", F.lit("")))


def list_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered before the carrier picked them up, with the gap in days."""
    orders = RawTables(spark, data_dir)["shop_orders"]
    bad = orders.filter(F.col("order_delivered_carrier_date") > F.col("order_delivered_customer_date"))
    return bad.select(
        "order_id", "order_status", F.col("order_purchase_timestamp").alias("purchase"),
        F.col("order_delivered_carrier_date").alias("carrier"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_estimated_delivery_date").alias("estimated"),
        days_between("order_delivered_customer_date", "order_delivered_carrier_date")
        .alias("days_carrier_after_delivery"))


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """blank, zeros, negatives and extremes of money, count and size columns."""
    raw = RawTables(spark, data_dir)
    return union_all([P.numeric_profile(raw[t], t, cols) for t, cols in NUMERIC_COLUMNS])


def zero_value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types with zero values or zero installments."""
    payments = RawTables(spark, data_dir)["order_payments"]
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("payment_value") == 0).alias("zero_value"),
        F.count_if(F.col("payment_installments") == 0).alias("zero_installments"))


def comissing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose category and descriptive counts are missing together."""
    p = RawTables(spark, data_dir)["products"]
    nul = {c: F.col(c).isNull() for c in p.columns}
    return p.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(nul["product_category_name"]).alias("blank_category"),
        F.count_if(nul["product_photos_qty"]).alias("blank_photos"),
        F.count_if(nul["product_category_name"] & nul["product_photos_qty"]).alias("blank_both"),
        F.count_if(nul["product_weight_g"]).alias("blank_weight"),
        F.count_if(nul["product_weight_g"] & nul["product_length_cm"] & nul["product_height_cm"]
                   & nul["product_width_cm"]).alias("blank_weight_and_dims"))


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatting profile of city and state text columns."""
    raw = RawTables(spark, data_dir)
    return union_all([P.text_profile(raw[t], t, c) for t, c in TEXT_COLUMNS])


def most_frequent_city(raw: RawTables) -> str | None:
    """Simplified form of the most frequent customer_city (ties: smallest raw value)."""
    top = (raw["shop_customers"].filter(F.col("customer_city").isNotNull())
           .groupBy("customer_city").count()
           .orderBy(F.col("count").desc(), F.col("customer_city").asc()).limit(1)
           .select(simplify("customer_city")).first())
    return top[0] if top else None


def city_name_variants(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Raw spellings of one city name per source column, with counts."""
    raw = RawTables(spark, data_dir)
    name = name if name is not None else most_frequent_city(raw)
    if name is None:
        return spark.createDataFrame([], "column_name string, raw_value string, rows bigint")
    return union_all([P.name_variants(raw[t], c, name) for t, c in CITY_COLUMNS])


def odd_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller city values with ASCII digits or the characters / @ \\ ,"""
    sellers = RawTables(spark, data_dir)["sellers"]
    return (sellers.filter(F.col("seller_city").rlike(r"[0-9/@\\,]"))
            .groupBy("seller_city").agg(F.count(F.lit(1)).alias("sellers")))


def contradiction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status contradicts their delivery or handoff date."""
    o = RawTables(spark, data_dir)["shop_orders"]
    status, delivered = F.col("order_status"), F.col("order_delivered_customer_date")
    carrier = F.col("order_delivered_carrier_date")
    return o.agg(
        F.count_if((status == "delivered") & delivered.isNull()).alias("delivered_without_date"),
        F.count_if(delivered.isNotNull() & F.coalesce(status != "delivered", F.lit(True)))
        .alias("dated_not_delivered"),
        F.count_if((status == "delivered") & carrier.isNull()).alias("delivered_without_handoff"),
        F.count_if((status == "canceled") & carrier.isNotNull()).alias("canceled_with_handoff"))


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, latest and null count of every date column."""
    raw = RawTables(spark, data_dir)
    parts = []
    for table in dict.fromkeys(t for t, _ in DATE_COLUMNS):
        cols = [c for t, c in DATE_COLUMNS if t == table]
        one = raw[table].agg(*[e for i, c in enumerate(cols) for e in (
            F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
            F.count_if(F.col(c).isNull()).alias(f"na{i}"))])
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                     F.col(f"na{i}").alias("missing")) for i, c in enumerate(cols)])).alias("r"))
                     .select("r.*"))
    return union_all(parts)


def frequency_of_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have exactly n items, sellers, reviews and payments."""
    raw = RawTables(spark, data_dir)
    lines = raw["order_lines"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"))
    per_measure = [
        lines.select(F.lit("items").alias("measure"), F.col("items").alias("n")),
        lines.select(F.lit("sellers").alias("measure"), F.col("sellers").alias("n")),
        raw["order_reviews"].groupBy("order_id").count()
        .select(F.lit("reviews").alias("measure"), F.col("count").alias("n")),
        raw["order_payments"].groupBy("order_id").count()
        .select(F.lit("payments").alias("measure"), F.col("count").alias("n")),
    ]
    return union_all(per_measure).groupBy("measure", "n").agg(F.count(F.lit(1)).alias("orders"))


def child_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several reviews and how many disagree on the score."""
    reviews = RawTables(spark, data_dir)["order_reviews"]
    # Two-level aggregate: per (order, creation day), then per order. The number
    # of reviews on the latest day tells whether the two latest days tie.
    per_day = reviews.groupBy("order_id", "review_creation_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("review_score").alias("lo"), F.max("review_score").alias("hi"))
    per_order = per_day.groupBy("order_id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.max_by("n", "review_creation_date").alias("on_latest_day"))
    multi = F.col("n") > 1
    return per_order.agg(
        F.count(F.lit(1)).alias("orders_with_reviews"), F.count_if(multi).alias("multi_review_orders"),
        F.count_if(F.col("lo") != F.col("hi")).alias("disagreeing_orders"),
        F.count_if(multi & (F.col("on_latest_day") >= 2)).alias("same_day_ties"))


def busiest_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k days by purchases and by deliveries (a top-k report)."""
    o = RawTables(spark, data_dir)["shop_orders"]
    days = F.explode(F.array(
        F.struct(F.lit("purchase").alias("kind"), F.to_date("order_purchase_timestamp").alias("day")),
        F.struct(F.lit("delivery").alias("kind"), F.to_date("order_delivered_customer_date").alias("day"))))
    per_day = (o.select(days.alias("d")).select("d.*").filter(F.col("day").isNotNull())
               .groupBy("kind", "day").agg(F.count(F.lit(1)).alias("orders")))
    # Ranked within each kind over one row per day (an aggregated frame).
    ranked = per_day.withColumn("rank", F.row_number().over(
        Window.partitionBy("kind").orderBy(F.col("orders").desc(), F.col("day").asc())))
    return ranked.filter(F.col("rank") <= k).select("kind", F.col("rank").cast("int"), "day", "orders")


def slowest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k delivered orders that took longest (a top-k report)."""
    o = RawTables(spark, data_dir)["shop_orders"]
    d = o.filter((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()) \
        .withColumn("days", days_between("order_purchase_timestamp", "order_delivered_customer_date"))
    order = [F.col("days").desc(), F.col("order_id").asc()]
    top = d.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "order_id", F.col("order_purchase_timestamp").alias("purchase"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_estimated_delivery_date").alias("estimated"), "days",
        (F.to_date("order_delivered_customer_date") == F.lit(BULK_DELIVERY_DAY)).alias("delivered_on_bulk_day"))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People versus customer records, and distinct sellers, products and states."""
    raw = RawTables(spark, data_dir)
    persons = raw["shop_customers"].groupBy("customer_unique_id").count().agg(
        F.count_if(F.col("customer_unique_id").isNotNull()).alias("persons"),
        F.count_if(F.col("customer_unique_id").isNotNull() & (F.col("count") > 1)).alias("returning_persons"))
    customers = raw["shop_customers"].agg(
        F.count(F.lit(1)).alias("customer_records"))
    states = raw["shop_customers"].select("customer_state").distinct().agg(
        F.count("customer_state").alias("customer_states"))
    sellers = raw["sellers"].select("seller_id").distinct().agg(F.count("seller_id").alias("sellers"))
    seller_states = raw["sellers"].select("seller_state").distinct().agg(
        F.count("seller_state").alias("seller_states"))
    active = raw["order_lines"].select("seller_id").distinct().agg(F.count("seller_id").alias("active_sellers"))
    products = raw["products"].agg(F.count(F.lit(1)).alias("products"))
    sold = raw["order_lines"].select("product_id").distinct().agg(F.count("product_id").alias("sold_products"))
    cols = ["customer_records", "persons", "returning_persons", "sellers", "active_sellers", "products",
            "sold_products", "customer_states", "seller_states"]
    return collapse_rows([customers, persons, states, sellers, seller_states, active, products, sold], cols)


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of notable extremes across orders, lines, payments and products."""
    raw = RawTables(spark, data_dir)
    o = raw["shop_orders"]
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    orders = o.agg(F.count_if(delivered & (days_between("order_purchase_timestamp",
                                                        "order_delivered_customer_date") > 60))
                   .alias("deliveries_over_60_days"))
    lines = raw["order_lines"].agg(F.count_if(F.col("freight_value") == 0).alias("free_shipping_items"))
    pays = raw["order_payments"].agg(F.count_if(F.col("payment_value") == 0).alias("zero_payments"),
                                     F.count_if(F.col("payment_installments") == 0).alias("zero_installments"))
    prods = raw["products"].agg(F.count_if(F.col("product_weight_g") == 0).alias("zero_weight_products"))
    no_items = o.select("order_id").join(raw["order_lines"].select("order_id"), "order_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orders_without_items"))
    no_pay = o.select("order_id").join(raw["order_payments"].select("order_id"), "order_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orders_without_payment"))
    cols = ["deliveries_over_60_days", "free_shipping_items", "zero_payments", "zero_installments",
            "zero_weight_products", "orders_without_items", "orders_without_payment"]
    return collapse_rows([orders, lines, pays, prods, no_items, no_pay], cols)


# Order durations (label, start column, end column).
DURATIONS = [
    ("approval", "order_purchase_timestamp", "order_approved_at"),
    ("fulfillment", "order_approved_at", "order_delivered_carrier_date"),
    ("transit", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("total", "order_purchase_timestamp", "order_delivered_customer_date"),
    ("promise", "order_purchase_timestamp", "order_estimated_delivery_date"),
]


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, negatives, min, exact median and max of each order duration."""
    o = RawTables(spark, data_dir)["shop_orders"]
    aggs, medians = [], {}
    for i, (_, a, b) in enumerate(DURATIONS):
        v = days_between(a, b)
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(v < 0).alias(f"neg{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
        medians[f"med{i}"] = v
    one = aggregate_with_medians(o, [], aggs, medians)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("duration"), F.col(f"n{i}").alias("rows"),
                 F.col(f"neg{i}").alias("negatives"), F.col(f"lo{i}").alias("min"),
                 F.col(f"med{i}").alias("median"), F.col(f"hi{i}").alias("max"))
        for i, (label, _, _) in enumerate(DURATIONS)])).alias("r")).select("r.*")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status distribution with delivery and handoff dates."""
    o = RawTables(spark, data_dir)["shop_orders"].filter(F.col("order_status").isNotNull())
    out = o.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("with_delivery_date"),
        F.count("order_delivered_carrier_date").alias("with_handoff"))
    # One row per status: the total is a window over a small aggregated frame.
    total = F.sum("orders").over(Window.partitionBy())
    return out.withColumn("pct", F.col("orders").cast("double") * 100.0 / total)


def zip_points_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, points per prefix and points outside the plausible area."""
    zp = RawTables(spark, data_dir)["zip_points"]
    dup = P.duplicate_rows(zp, "zip_points").select("rows", F.col("duplicate_rows").alias("exact_duplicate_rows"))
    per_prefix = zp.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n"))
    top = per_prefix.agg(
        F.count(F.lit(1)).alias("prefixes_all"),
        F.count("geolocation_zip_code_prefix").alias("prefixes"),
        F.max("n").alias("max_points_per_prefix"),
        F.min_by("geolocation_zip_code_prefix",
                 F.struct(-F.col("n"), F.col("geolocation_zip_code_prefix"))).alias("top_prefix"),
        F.max("n").alias("top_prefix_rows")).drop("prefixes_all")
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    box = zp.agg(F.countDistinct("geolocation_state").alias("states"),
                 F.count_if((lat > LAT_MAX) | (lat < LAT_MIN) | (lng > LNG_MAX) | (lng < LNG_MIN))
                 .alias("outside_box"))
    cols = ["rows", "exact_duplicate_rows", "prefixes", "max_points_per_prefix", "top_prefix",
            "top_prefix_rows", "states", "outside_box"]
    return collapse_rows([dup, top, box], cols)


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column dictionary of every raw table (not written)."""
    raw = RawTables(spark, data_dir)
    return P.column_dictionary(raw.as_dict())


def column_descriptions(spark: SparkSession, root: str, added: DataFrame | None = None) -> DataFrame | None:
    """The written column descriptions below `root`, after adding those of columns without one."""
    path, key = f"{root}/column_descriptions", ["table_name", "column_name"]
    kept = read_if_written(spark, path)
    if added is not None:
        new = added.select(*key, "description").dropDuplicates(key)
        (new if kept is None else new.join(kept, key, "left_anti")).write.mode("append").parquet(path)
        kept = spark.read.parquet(path)
    return kept


def profile_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       descriptions: DataFrame | None = None) -> DataFrame:
    """Write the column, table and relationship dictionaries; return the column dictionary.

    Hand-written descriptions (table_name, column_name, description) are kept in a table
    of their own. Later runs join them to the column dictionary. New ones are added; one
    that is there already stays as it is.
    """
    root = (out_dir or table_root(spark)).rstrip("/") + "/profile"
    columns = column_dictionary(spark, data_dir)
    kept = column_descriptions(spark, root, descriptions)
    if kept is not None:
        columns = columns.join(kept, ["table_name", "column_name"], "left")
    done = write_many([("column_dictionary", columns, None, None),
                       ("table_dictionary", table_dictionary(spark, data_dir), None, None),
                       ("relationships", profile_relationships(spark, data_dir), None, None)], root)
    written = done["column_dictionary"][0]
    return written.orderBy("table_name", "position").select(
        "table_name", "column_name", "data_type", "missing", "missing_pct", "distinct", "example")
