"""Value-only cleaning: declared fixes applied in one projection, never dropping rows.

A fix names the table and column, the predicate that shows the problem and
the replacement. The report counts the problem before and after and how many
cleaned rows hold the replacement, all in one aggregate per table.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


UNKNOWN = "unknown"


@dataclass(frozen=True)
class ValueFix:
    fix_id: str
    table: str
    column: str
    problem: Callable[[Column], Column]      # true where the raw value is a problem
    replacement: Callable[[Column], Column]  # value written instead
    holds_replacement: Callable[[Column], Column]  # true where a cleaned row holds it


def _code_fix(fix_id, table, column, bad, new):
    return ValueFix(fix_id, table, column, lambda c: c == F.lit(bad), lambda c: F.lit(new),
                    lambda c: c == F.lit(new))


def _zero_to_null(fix_id, table, column, dtype):
    return ValueFix(fix_id, table, column, lambda c: c == 0, lambda c: F.lit(None).cast(dtype),
                    lambda c: c.isNull())


def _fill_null(fix_id, table, column, label):
    return ValueFix(fix_id, table, column, lambda c: c.isNull(), lambda c: F.lit(label),
                    lambda c: c == F.lit(label))


# The approved value fixes of the raw sources.
VALUE_FIXES = [
    _code_fix("not_defined_payment_type", "order_payments", "payment_type", "not_defined", UNKNOWN),
    _zero_to_null("zero_installments", "order_payments", "payment_installments", "bigint"),
    _fill_null("blank_category", "products", "product_category_name", UNKNOWN),
    _zero_to_null("zero_weight", "products", "product_weight_g", "double"),
]

# Misspelt source column names and their corrected form.
PRODUCT_RENAMES = {"product_name_lenght": "product_name_length",
                   "product_description_lenght": "product_description_length"}


def apply_fixes(df: DataFrame, table: str, fixes=VALUE_FIXES) -> DataFrame:
    """Apply every fix of `table` in one projection; other columns pass unchanged."""
    mine = {f.column: f for f in fixes if f.table == table}
    cols = []
    for name in df.columns:
        fix = mine.get(name)
        c = F.col(name)
        cols.append(F.when(F.coalesce(fix.problem(c), F.lit(False)), fix.replacement(c))
                    .otherwise(c).alias(name) if fix else c)
    return df.select(*cols)


def missing_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct non-null product categories with no exactly equal lookup entry."""
    used = products.select("product_category_name").filter(F.col("product_category_name").isNotNull())
    return used.distinct().join(categories.select("product_category_name"),
                                "product_category_name", "left_anti")


def extend_category_lookup(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Append each missing category once, with itself as its English name."""
    additions = missing_categories(products, categories).withColumn(
        "product_category_name_english", F.col("product_category_name"))
    return categories.unionByName(additions)


def clean_products(products: DataFrame) -> DataFrame:
    return apply_fixes(products, "products").withColumnsRenamed(PRODUCT_RENAMES)


def clean_payments(payments: DataFrame) -> DataFrame:
    return apply_fixes(payments, "order_payments")


def fix_counts(raw: DataFrame, table: str, fixes=VALUE_FIXES) -> DataFrame:
    """One row per fix of `table`: rows_before, rows_after, replaced.

    The cleaned value is a projection of the raw one, so raw and cleaned
    counts come from a single aggregate over the raw table.
    """
    mine = [f for f in fixes if f.table == table]
    aggs = []
    for f in mine:
        c = F.col(f.column)
        fixed = F.when(F.coalesce(f.problem(c), F.lit(False)), f.replacement(c)).otherwise(c)
        aggs += [F.count_if(F.coalesce(f.problem(c), F.lit(False))).alias(f"{f.fix_id}__before"),
                 F.count_if(F.coalesce(f.problem(fixed), F.lit(False))).alias(f"{f.fix_id}__after"),
                 F.count_if(F.coalesce(f.holds_replacement(fixed), F.lit(False)))
                 .alias(f"{f.fix_id}__replaced")]
    one_row = raw.agg(*aggs)
    structs = [F.struct(F.lit(f.fix_id).alias("fix_id"), F.lit(f.table).alias("table_name"),
                        F.lit(f.column).alias("column_name"),
                        F.col(f"{f.fix_id}__before").alias("rows_before"),
                        F.col(f"{f.fix_id}__after").alias("rows_after"),
                        F.col(f"{f.fix_id}__replaced").alias("replaced")) for f in mine]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def lookup_fix_counts(products: DataFrame, categories: DataFrame,
                      cleaned: DataFrame) -> DataFrame:
    """Report row of the category-lookup fix: distinct missing names before and
    after, and the number of appended lookup rows."""
    before = missing_categories(products, categories).agg(F.count(F.lit(1)).alias("n"))
    after = missing_categories(products, cleaned).agg(F.count(F.lit(1)).alias("n"))
    rows_raw = categories.agg(F.count(F.lit(1)).alias("n"))
    rows_clean = cleaned.agg(F.count(F.lit(1)).alias("n"))
    tagged = (before.select(F.lit("rows_before").alias("k"), "n")
              .unionByName(after.select(F.lit("rows_after").alias("k"), "n"))
              .unionByName(rows_raw.select(F.lit("raw").alias("k"), "n"))
              .unionByName(rows_clean.select(F.lit("clean").alias("k"), "n")))
    pivot = tagged.groupBy().pivot("k", ["rows_before", "rows_after", "raw", "clean"]).agg(F.first("n"))
    return pivot.select(
        F.lit("untranslated_category").alias("fix_id"), F.lit("category_names").alias("table_name"),
        F.lit("product_category_name").alias("column_name"), "rows_before", "rows_after",
        (F.col("clean") - F.col("raw")).alias("replaced"))
