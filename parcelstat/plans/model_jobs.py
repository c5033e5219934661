"""Ingest, cleaning and modelling jobs that write tables.

Each job reads the raw sources of a data folder, writes its tables below the
session's table folder (see `parcelstat.session.table_root`), replacing
earlier output, and returns a DataFrame read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators import clean as C
from parcelstat.operators import model as M
from parcelstat.operators.frames import union_all
from parcelstat.operators.profile import column_contents
from parcelstat.session import table_root
from parcelstat.sources import (RAW_KEYS, RAW_SCHEMAS, RAW_TABLES, RawTables, current_version, write_many,
                                write_observed, write_table)


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or table_root(spark)).rstrip("/")


def check_lookup_keys(tables, *names: str) -> None:
    """Stop before anything is written if a table repeats the key that others join it by.

    A repeated key would multiply rows and money without a sign. Null keys join nothing.
    """
    for name in names:
        key = RAW_KEYS[name][0]
        again = tables[name].groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).first()
        if again:
            raise ValueError(f"{name}: {key} {again[0]} is on {again[1]} rows; nothing was written")


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Read each raw source with its declared schema and keep a typed copy.

    The copy is a data folder for all other jobs: `typed_folder` names it. Nothing is dropped or
    fixed. In CSV sources a value that does not convert to its declared type stops the job. All
    tables are replaced at once; if one fails, the earlier copy stays in use.
    """
    root = _root(spark, out_dir) + "/raw"
    raw = RawTables(spark, data_dir, fmt)
    done = write_many([(f"{name}.parquet", raw[name], None, None) for name in RAW_TABLES], root)
    rows = [(name, done[f"{name}.parquet"][1], len(RAW_SCHEMAS[name].fields)) for name in RAW_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def typed_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """The data folder with the typed copy of the sources that was completed last."""
    found = current_version(spark, _root(spark, out_dir) + "/raw")
    if found is None:
        raise FileNotFoundError("the sources have not been loaded yet")
    return found


def load_csv_exports(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV exports of all sources into the typed tables and report what every column holds.

    `export_dir` has a file or a folder of files for each source, such as sellers.csv. If any
    value does not convert, nothing is replaced. Returns one row for each table and column: rows,
    missing, distinct_values and characters (see `column_contents`).
    """
    ingest_raw_tables(spark, export_dir, out_dir, fmt="csv")
    typed = RawTables(spark, typed_folder(spark, out_dir))
    return union_all([column_contents(typed[name], name) for name in RAW_TABLES])


CLEANED = ("order_payments", "products", "category_names")


def cleaned_tables(raw: RawTables) -> dict[str, DataFrame]:
    """The cleaned versions of the sources that have fixes."""
    return {
        "order_payments": C.clean_payments(raw["order_payments"]),
        "products": C.clean_products(raw["products"]),
        "category_names": C.extend_category_lookup(raw["products"], raw["category_names"]),
    }


def clean_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the value fixes, write the cleaned tables and report each fix.

    Row counts are reconciled raw versus clean (the lookup may grow by the
    appended categories); a failed reconcile stops the job.
    """
    root = _root(spark, out_dir) + "/clean"
    raw = RawTables(spark, data_dir)
    cleaned = cleaned_tables(raw)
    report = (C.fix_counts(raw["order_payments"], "order_payments")
              .unionByName(C.fix_counts(raw["products"], "products"))
              .unionByName(C.lookup_fix_counts(raw["products"], raw["category_names"],
                                               cleaned["category_names"])))
    appended = C.missing_categories(raw["products"], raw["category_names"]).count()
    write_many([(name, df, raw[name].count() + (appended if name == "category_names" else 0),
                 f"reconcile {name}") for name, df in cleaned.items()], root)
    return write_table(report, root, "fix_report")


def read_cleaned(spark: SparkSession, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The tables that `clean_raw_tables` has written."""
    folder = current_version(spark, _root(spark, out_dir) + "/clean")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in CLEANED}


def build_fact_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order fact: one row per order.

    Children are summarised per order before the left joins, and lookup keys are checked
    before the earlier table is replaced, so no join changes the number of orders or lines.
    """
    raw = RawTables(spark, data_dir)
    check_lookup_keys(raw, "products", "category_names")
    fact = M.build_fact_orders(raw["shop_orders"], raw["order_lines"], raw["products"],
                               raw["category_names"], raw["order_reviews"])
    written, _ = write_observed(fact, _root(spark, out_dir), "fact_orders",
                                raw["shop_orders"].count(), "fact_orders after joins")
    return written


def build_fact_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the item fact: every line with its seller_late flag."""
    raw = RawTables(spark, data_dir)
    check_lookup_keys(raw, "shop_orders")
    fact = M.build_fact_order_items(raw["order_lines"], raw["shop_orders"])
    written, _ = write_observed(fact, _root(spark, out_dir), "fact_order_items",
                                raw["order_lines"].count(), "fact_order_items after join")
    return written


def build_fact_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review fact with the latest-review flag."""
    raw = RawTables(spark, data_dir)
    written, _ = write_observed(M.build_fact_reviews(raw["order_reviews"]),
                                _root(spark, out_dir), "fact_reviews")
    return written


def build_fact_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the payment fact with the type and installment fixes."""
    raw = RawTables(spark, data_dir)
    written, _ = write_observed(M.build_fact_payments(raw["order_payments"]),
                                _root(spark, out_dir), "fact_payments")
    return written


def build_dim_product(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product dimension."""
    raw = RawTables(spark, data_dir)
    check_lookup_keys(raw, "category_names")
    dim = M.build_dim_product(raw["products"], raw["category_names"])
    written, _ = write_observed(dim, _root(spark, out_dir), "dim_product",
                                raw["products"].count(), "dim_product after lookup join")
    return written


def build_dim_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar dimension."""
    raw = RawTables(spark, data_dir)
    written, _ = write_observed(M.build_dim_date(raw["shop_orders"]), _root(spark, out_dir),
                                "dim_date")
    return written


def model_tables(raw: RawTables | dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight star-schema tables as lazy DataFrames over the raw sources."""
    return {
        "fact_orders": M.build_fact_orders(raw["shop_orders"], raw["order_lines"], raw["products"],
                                           raw["category_names"], raw["order_reviews"]),
        "fact_order_items": M.build_fact_order_items(raw["order_lines"], raw["shop_orders"]),
        "fact_payments": M.build_fact_payments(raw["order_payments"]),
        "fact_reviews": M.build_fact_reviews(raw["order_reviews"]),
        "dim_customer": raw["shop_customers"],
        "dim_seller": raw["sellers"],
        "dim_product": M.build_dim_product(raw["products"], raw["category_names"]),
        "dim_date": M.build_dim_date(raw["shop_orders"]),
    }


# Raw source whose row count each modelled table keeps.
MODEL_SOURCES = {
    "fact_orders": "shop_orders", "fact_order_items": "order_lines",
    "fact_payments": "order_payments", "fact_reviews": "order_reviews",
    "dim_customer": "shop_customers", "dim_seller": "sellers", "dim_product": "products",
}


def write_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cleaned: dict[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], list[tuple[str, int]]]:
    """Write the eight tables and return them (read back) with their row counts.

    Tables in `cleaned` take the place of the raw ones of the same name.
    """
    root = _root(spark, out_dir) + "/star"
    raw = RawTables(spark, data_dir).as_dict() | (cleaned or {})
    check_lookup_keys(raw, "shop_orders", "products", "category_names")
    tables = model_tables(raw)
    done = write_many([(name, df, raw[MODEL_SOURCES[name]] if name in MODEL_SOURCES else None,
                        f"{name} row count") for name, df in tables.items()], root)
    written = {name: done[name][0] for name in tables}
    sizes = [(name, done[name][1]) for name in tables]
    return written, sizes


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw tables, then write all facts and dimensions; one row per table."""
    clean_raw_tables(spark, data_dir, out_dir)
    _, sizes = write_star_schema(spark, data_dir, out_dir, read_cleaned(spark, out_dir))
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


EXTRACT_COLUMNS = [
    "order_id", "customer_state", "order_status", "purchase_date", "is_delivered", "is_late",
    "suspicious_date", "seller_late", "total_delivery_time", "transit_time", "delivery_variance",
    "order_value", "freight_cost", "freight_pct", "review_score", "main_category",
    "order_weight_kg", "purchase_year", "purchase_month",
]


def order_extract(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Narrow analysis extract: order fact fields with customer state and purchase year/month."""
    states = customers.select("customer_id", "customer_state")
    joined = fact_orders.join(states, "customer_id", "left")
    return joined.withColumns({"purchase_year": F.year("purchase_date"),
                               "purchase_month": F.month("purchase_date")}).select(*EXTRACT_COLUMNS)


def clean_order_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the narrow order extract as one table."""
    raw = RawTables(spark, data_dir)
    fact = M.build_fact_orders(raw["shop_orders"], raw["order_lines"], raw["products"],
                               raw["category_names"], raw["order_reviews"])
    check_lookup_keys(raw, "products", "category_names", "shop_customers")
    extract = order_extract(fact, raw["shop_customers"])
    written, _ = write_observed(extract, _root(spark, out_dir), "clean_order_extract",
                                raw["shop_orders"].count(), "order extract row count")
    return written
