"""Declared schemas of the nine raw fulfilment sources and their readers.

Ids, codes, names and zip prefixes are text (leading zeros kept), order, line
and review dates are timestamps without zone, money is decimal(18,2), counts
are bigint and measures double. Nothing is inferred.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()
_D = T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "shop_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "order_lines": _schema(
        ("order_id", _S), ("order_item_id", _L), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _L), ("payment_type", _S),
        ("payment_installments", _L), ("payment_value", _MONEY)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _L),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _L),
        ("product_description_lenght", _L), ("product_photos_qty", _L),
        ("product_weight_g", _D), ("product_length_cm", _D), ("product_height_cm", _D),
        ("product_width_cm", _D)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
    "zip_points": _schema(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S)),
    "category_names": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Declared key of each raw table (zip_points has none).
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "zip_points": (),
    "category_names": ("product_category_name",),
}

# What one row of each raw table stands for.
RAW_GRAIN: dict[str, str] = {
    "shop_orders": "one order",
    "shop_customers": "one customer record per order",
    "order_lines": "one item within an order",
    "order_payments": "one payment of an order",
    "order_reviews": "one review on an order",
    "products": "one product",
    "sellers": "one seller",
    "zip_points": "one geolocation point of a zip prefix",
    "category_names": "one product category with its English name",
}

# Dates in CSV files, with up to six digits for the fraction of a second.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def source_tag(data_dir: str) -> str:
    """Stable short tag of a source folder, for the tables that belong to it."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _money(name: str) -> Column:
    """A money field read as text. The CSV reader itself takes '12,50' for 1250 and rounds '12.505'."""
    text = F.col(name)
    wrong = F.concat(F.lit(f"malformed {name}: "), text)
    return (F.when(text.isNull() | text.rlike(r"^-?[0-9]{1,16}(\.[0-9]{1,2})?$"), text.cast(_MONEY))
            .otherwise(F.raise_error(wrong).cast(_MONEY)).alias(name))


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with its declared schema.

    Parquet sources are read with the schema as given (a type mismatch fails
    the read). CSV sources are a file or a folder of files with a header. Rows end with a line feed; fields may be
    quoted, with quotes doubled and any line break inside. A header with other columns, or a
    value that does not convert to its declared type, stops the job. Empty fields are null;
    text is kept as it is otherwise.
    """
    schema = RAW_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        as_text = T.StructType([T.StructField(f.name, _S) if f.dataType == _MONEY else f for f in schema.fields])
        rows = (spark.read.schema(as_text)
                .option("header", True)
                .option("quote", '"')
                .option("escape", '"')
                .option("multiLine", True)
                .option("lineSep", "\n")
                .option("mode", "FAILFAST")
                .option("enforceSchema", False)
                .option("timestampNTZFormat", TIMESTAMP_FORMAT)
                .csv(path))
        return rows.select(*(_money(f.name) if f.dataType == _MONEY else F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == _S else f.name
                             for f in schema.fields))
    raise ValueError(f"unsupported source format: {fmt}")


class RawTables:
    """Lazy accessor for the raw sources of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    def replaced(self, name: str, table: DataFrame) -> RawTables:
        """The same sources with `table` in place of one of them."""
        other = RawTables(self.spark, self.data_dir, self.fmt)
        other._cache = self._cache | {name: table}
        return other

    def as_dict(self, names=None) -> dict[str, DataFrame]:
        return {name: self[name] for name in (names or RAW_TABLES)}


def source_tables(spark: SparkSession, source: str | RawTables) -> RawTables:
    """The raw sources of a data folder; sources that are open already stay as they are."""
    return source if isinstance(source, RawTables) else RawTables(spark, source)
