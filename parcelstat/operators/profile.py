"""Generic table profiling: keys, duplicates, references, dates, numbers, text.

Every operator takes DataFrames and column names and returns a small
DataFrame. Key and duplicate tests use `groupBy(...).count()`, which combines
map-side, so a key held by a large share of the rows is pre-aggregated on
every executor before the shuffle. Distinct counts of many columns go through
an unpivot and a two-level aggregate instead of many `countDistinct`s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.functions.text import has_extra_spaces, has_unicode_digit, simplify, trimmed_lower
from parcelstat.operators.frames import collapse_rows, union_all
from parcelstat.operators.quantiles import aggregate_with_quantiles



def key_counts(df: DataFrame, key_cols) -> DataFrame:
    """rows, distinct_keys and duplicate_keys of a candidate key (nulls equal)."""
    per_key = df.groupBy(*key_cols).count()
    out = per_key.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_keys"))
    return out.withColumn("duplicate_keys", F.col("rows") - F.col("distinct_keys"))


def primary_key_test(df: DataFrame, table: str, key_cols) -> DataFrame:
    """One row: table_name, key_columns, rows, distinct_keys, duplicate_keys, status."""
    out = key_counts(df, key_cols)
    return out.select(F.lit(table).alias("table_name"), F.lit("+".join(key_cols)).alias("key_columns"),
                      "rows", "distinct_keys", "duplicate_keys",
                      F.when(F.col("duplicate_keys") == 0, F.lit("UNIQUE"))
                      .otherwise(F.lit("NOT UNIQUE")).alias("status"))


def short_form(value: Column) -> Column:
    """The bytes of a text that is compared only: 16 or more become a digest of 16, so that less is shuffled."""
    return F.when(F.octet_length(value) > 15, F.unhex(F.md5(value))).otherwise(value.cast("binary"))


def key_form(df: DataFrame, name: str) -> Column:
    """A column as a key that is compared only."""
    return short_form(F.col(name)) if df.schema[name].dataType == T.StringType() else F.col(name)


def row_digest(df: DataFrame) -> Column:
    """16 bytes that stand for all values of a row. Null differs from every text, and -0.0 equals 0.0."""
    parts = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0).cast(field.dataType)).otherwise(value)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Exact duplicates over all columns (nulls equal to nulls)."""
    groups = df.groupBy(row_digest(df).alias("row")).count()
    out = groups.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"),
                     F.count_if(F.col("count") > 1).alias("duplicated_groups"))
    return out.select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                      "duplicated_groups")


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows sharing a repeated key, number of repeated keys, largest group, smallest such key."""
    rep = df.groupBy(key).count().filter(F.col("count") > 1)
    out = rep.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_with_repeated_key"),
                  F.count(F.lit(1)).alias("repeated_keys"),
                  F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("max_rows_per_key"),
                  F.min(F.col(key).cast("string")).alias("sample_key"))
    return out.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_columns"), "*")


def rows_of_one_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """All rows of the smallest key that occurs more than once (a reproducible spot check).

    The pick is a one-row aggregate over the per-key counts (combined
    map-side), so it is broadcast to the semi join with a proven size of one.
    """
    pick = df.groupBy(key).count().filter(F.col("count") > 1).agg(F.min(key).alias(key))
    return df.join(F.broadcast(pick.filter(F.col(key).isNotNull())), key, "left_semi")


def filter_report(df: DataFrame, keep: Column, label: str) -> DataFrame:
    """Rows before and after a base-set filter and rows it removes (one pass)."""
    return df.agg(F.count(F.lit(1)).alias("rows_before"),
                  F.count_if(F.coalesce(keep, F.lit(False))).alias("rows_after")).select(
        F.lit(label).alias("filter"), "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def same_except_one(df: DataFrame, key: str, except_col: str) -> DataFrame:
    """Among rows whose `key` repeats: rows identical in every column but `except_col`."""
    rep = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    repeated = df.join(rep, key, "left_semi")
    others = [c for c in df.columns if c != except_col]
    groups = repeated.groupBy(*others).count()
    same = groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        F.coalesce(F.sum(F.when(F.col("count") >= 2, F.col("count"))), F.lit(0)).cast("bigint")
        .alias("same_except_order_rows"),
        F.count_if(F.col("count") >= 2).alias("same_except_order_groups"))
    return same.withColumn("differing_key_rows",
                           F.col("repeated_key_rows") - F.col("same_except_order_rows"))


def foreign_key_test(child: DataFrame, child_name: str, child_col: str,
                     parent: DataFrame, parent_name: str, parent_col: str) -> DataFrame:
    """Blank, unmatched rows and unmatched distinct values of one reference."""
    keys = parent.select(F.col(parent_col).alias(child_col), F.lit(True).alias("_hit")).distinct()
    per_value = child.groupBy(child_col).count().join(keys, child_col, "left")
    blank = F.col(child_col).isNull()
    unmatched = ~blank & F.col("_hit").isNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    one = per_value.agg(rows(F.lit(True)).alias("child_rows"), rows(blank).alias("blank_rows"),
                        rows(unmatched).alias("unmatched_rows"), F.count_if(unmatched).alias("unmatched_values"))
    return one.select(F.lit(f"{child_name}.{child_col}").alias("child"),
                      F.lit(f"{parent_name}.{parent_col}").alias("parent"),
                      "child_rows", "blank_rows", "unmatched_rows", "unmatched_values",
                      F.when(F.col("unmatched_rows") == 0, F.lit("OK")).otherwise(F.lit("BROKEN"))
                      .alias("status"))


def relationship(child: DataFrame, child_name: str, child_col: str,
                 parent: DataFrame, parent_name: str, parent_col: str) -> DataFrame:
    """Measured cardinality and match percentage of one reference."""
    child_keys = child.select(key_form(child, child_col).alias("k")).filter(F.col("k").isNotNull()) \
        .groupBy("k").count()
    parent_keys = parent.select(key_form(parent, parent_col).alias("k")).groupBy("k").agg(
        F.count(F.lit(1)).alias("parent_count"))
    child_side = child_keys.join(parent_keys.select("k", F.lit(True).alias("_hit")), "k", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("count"))), F.lit(0)).alias("matched_rows"),
        F.coalesce(F.max("count"), F.lit(0)).alias("child_max"))
    parent_side = parent_keys.agg(F.coalesce(F.max("parent_count"), F.lit(0)).alias("parent_max"))
    one = collapse_rows([child_side, parent_side], ["child_rows", "matched_rows", "child_max",
                                                   "parent_max"])
    cardinality = (F.when(F.col("parent_max") > 1, F.lit("many-to-many"))
                   .when(F.col("child_max") <= 1, F.lit("one-to-one"))
                   .otherwise(F.lit("many-to-one")))
    return one.select(F.lit(f"{child_name}.{child_col}").alias("child"),
                      F.lit(f"{parent_name}.{parent_col}").alias("parent"),
                      cardinality.alias("cardinality"),
                      F.try_divide(F.col("matched_rows").cast("double") * 100.0,
                                   F.col("child_rows").cast("double")).alias("matched_pct"))


def coverage(child: DataFrame, source: str, child_col: str, parent: DataFrame,
             parent_col: str) -> DataFrame:
    """rows, matched_rows, distinct_prefixes, matched_prefixes of one text reference."""
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct() \
        .withColumn("_hit", F.lit(True))
    per_value = child.groupBy(child_col).count().join(keys, child_col, "left")
    out = per_value.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("count"))), F.lit(0)).cast("bigint")
        .alias("matched_rows"),
        F.count_if(F.col(child_col).isNotNull()).alias("distinct_prefixes"),
        F.count_if(F.col("_hit") & F.col(child_col).isNotNull()).alias("matched_prefixes"))
    return out.select(F.lit(source).alias("source"), "*")


def unmatched_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                     value_name: str, count_name: str) -> DataFrame:
    """Distinct non-null child values without a parent, with their row counts."""
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    counts = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.join(keys, child_col, "left_anti").withColumnRenamed(child_col, value_name)


def date_sequence(df: DataFrame, rules: list[tuple[str, str, str, str]]) -> DataFrame:
    """Per rule (label, earlier label, earlier column, later column): rows with both
    dates, violations (earlier strictly after later) and their percentage, one pass."""
    aggs = []
    for i, (_, _, early, late) in enumerate(rules):
        both = F.col(early).isNotNull() & F.col(late).isNotNull()
        aggs += [F.count_if(both).alias(f"b{i}"), F.count_if(both & (F.col(early) > F.col(late))).alias(f"v{i}")]
    one = df.agg(*aggs)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(i + 1).alias("rule_order"),
                 F.col(f"b{i}").alias("both_present"), F.col(f"v{i}").alias("violations"))
        for i, (rule, *_rest) in enumerate(rules)])).alias("r")).select("r.*")
    return rows.withColumn("violation_pct", F.try_divide(F.col("violations").cast("double") * 100.0,
                                                         F.col("both_present").cast("double")))


def describe(df: DataFrame, value: Column) -> DataFrame:
    """One row: count, mean, sample std, min, exact quartiles and max of a numeric expression."""
    v = value.cast("double")
    return aggregate_with_quantiles(
        df, [], [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.min(v).alias("min"), F.max(v).alias("max")],
        {"v": (v, {"p25": 0.25, "median": 0.5, "p75": 0.75})}).select(
        "count", "mean", "std", "min", "p25", "median", "p75", "max")


def value_counts_text(df: DataFrame, col: str) -> DataFrame:
    """'value:count' joined by ',' in descending count, then ascending value (non-null values)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).count()
    entries = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"),
                                                   F.col(col).alias("v"), F.col("count").alias("n"))))
    return counts.agg(F.array_join(F.transform(entries, lambda e: F.concat(
        e["v"].cast("string"), F.lit(":"), e["n"].cast("string"))), ",").alias("statuses"))


def numeric_profile(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """blank, zeros, negatives, min, median, p99, max per numeric column.

    Counts and extremes take one pass; the exact quantiles of all columns
    share one quantile step.
    """
    aggs, measures = [], {}
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"blank{i}"), F.count_if(v == 0).alias(f"zeros{i}"),
                 F.count_if(v < 0).alias(f"neg{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
        measures[f"c{i}"] = (v, {f"med{i}": 0.5, f"p99{i}": 0.99})
    one = aggregate_with_quantiles(df, [], aggs, measures)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"blank{i}").alias("blank"), F.col(f"zeros{i}").alias("zeros"),
                 F.col(f"neg{i}").alias("negatives"), F.col(f"min{i}").alias("min"),
                 F.col(f"med{i}").alias("median"), F.col(f"p99{i}").alias("p99"),
                 F.col(f"max{i}").alias("max"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def column_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): data_type, missing, missing_pct, distinct (exact), example.

    One plain aggregate per table gives rows, non-null counts and the typed
    minimum (the example, rendered as text). Distinct counts come from an
    unpivot into (table, column, value) rows: columns are grouped by data type
    across all tables, so values keep their type (no text casts) and each type
    needs one two-level aggregate, whatever the number of columns.
    """
    stats, by_type = [], {}
    for table, df in tables.items():
        cols = df.columns
        one = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)],
                     *[F.min(F.col(f"`{c}`")).cast("string").alias(f"m{i}") for i, c in enumerate(cols)])
        stats.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(i).alias("position"),
                     F.lit(c).alias("column_name"),
                     F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                     F.col("rows").alias("rows"), F.col(f"n{i}").alias("filled"),
                     F.col(f"m{i}").alias("example"))
            for i, c in enumerate(cols)])).alias("s")).select("s.*"))
        for c in cols:
            by_type.setdefault(type_name(df.schema[c].dataType), {}).setdefault(table, []).append(c)
    distinct_parts = []
    for kind, per_table in by_type.items():
        value = short_form if kind == "string" else lambda c: c
        pairs = []
        for table, cols in per_table.items():
            pairs.append(tables[table].select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         value(F.col(f"`{c}`")).alias("value")) for c in cols])).alias("p"))
                .select("p.*").filter(F.col("value").isNotNull()))
        values = union_all(pairs)
        distinct_parts.append(
            values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct")))
    distinct = union_all(distinct_parts)
    out = union_all(stats).join(
        distinct, ["table_name", "column_name"], "left")
    missing = (F.col("rows") - F.col("filled")).cast("bigint")
    return out.select(
        "table_name", "column_name", "data_type", missing.alias("missing"),
        F.coalesce(F.try_divide(missing.cast("double") * 100.0, F.col("rows").cast("double")),
                   F.lit(0.0)).alias("missing_pct"),
        F.coalesce("distinct", F.lit(0).cast("bigint")).alias("distinct"), "example", "position")


def text_profile(df: DataFrame, table: str, col: str) -> DataFrame:
    """Formatting profile of one text column over its distinct non-null values."""
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct()
    values = values.withColumns({"s": simplify("v"), "tl": trimmed_lower("v")})
    out = values.agg(
        F.count(F.lit(1)).alias("distinct"), F.countDistinct("s").alias("distinct_simplified"),
        F.count_if(F.col("v") != F.lower("v")).alias("has_uppercase"),
        F.count_if(has_extra_spaces(F.col("v"))).alias("extra_spaces"),
        F.count_if(F.col("s") != F.col("tl")).alias("has_accents"),
        F.count_if(has_unicode_digit(F.col("v"))).alias("has_digits"))
    return out.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*")


def name_variants(df: DataFrame, col: str, name: str) -> DataFrame:
    """Raw values whose simplified form contains `name` with no occurrence of it
    followed by a letter or a space, with row counts."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    s = simplify("raw_value")
    followed = r"\Q" + name + r"\E[\p{L} ]"
    matched = counts.withColumn("_s", s).filter(
        F.col("_s").contains(name) & ~F.col("_s").rlike(followed))
    return matched.select(F.lit(col).alias("column_name"), "raw_value", "rows")


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """What each column of a table holds: table_name, column_name, rows, missing (nulls), distinct_values and characters.

    characters is the total length of a text column, and null for other types. Long texts are
    compared by their digest, so one narrow row for each distinct value is shuffled.
    """
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    value = F.col("value")
    cells = df.select(F.explode(F.array(*(
        F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(df.columns)))).alias("cell")).select("cell.*")
    values = cells.groupBy("position", short_form(value).alias("value")).agg(F.count("*").alias("rows"), F.sum(F.length(value)).alias("characters"))
    found = values.groupBy("position").agg(F.sum("rows").alias("rows"), F.sum(F.when(value.isNull(), F.col("rows"))).alias("missing"),
                                           F.count("value").alias("distinct_values"), F.sum("characters").alias("characters"))
    columns = df.sparkSession.createDataFrame([(i, c, c in text) for i, c in enumerate(df.columns)], "position int, column_name string, is_text boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return columns.join(found, "position", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *(count(c).alias(c) for c in ("rows", "missing", "distinct_values")),
        F.when(F.col("is_text"), count("characters")).alias("characters"))
