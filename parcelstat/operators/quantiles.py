"""Exact quantiles that never gather a group into one task.

Rows are first counted per group and value, so a group with most of the rows is spread
over all tasks. These counts are added up per bucket, a narrow range of values. A running
total over a group's buckets finds those that hold a wanted rank, and only the values in
them are ranked one by one. Both steps read the same shuffle of counts.

Quantiles interpolate linearly between the two ranks around p * (n - 1). Nulls and NaN are
no values: they are left out, and a group without values has null quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets for each factor of e in size: a bucket's values differ by less than 0.01%.
BUCKETS_PER_E = 16384
# Above the bucket number of the smallest double, so that numbers of positive values are positive.
BUCKET_OFFSET = 1 << 24


def _bucket(value: Column) -> Column:
    """Number of the bucket that holds a double; never falls as the value rises."""
    size = F.floor(F.least(F.ln(F.abs(value)), F.lit(710.0)) * BUCKETS_PER_E) + BUCKET_OFFSET
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("long")


def _ranks(p: float) -> tuple[Column, Column, Column]:
    """Position of quantile `p` among n values (column _n), and the whole ranks around it."""
    position = F.lit(float(p)) * (F.col("_n") - 1)
    return position, F.floor(position), F.ceil(position)


def _holds(rank: Column) -> Column:
    """Whether the rank (from 0) lies among the `_rows` rows up to `_upto`."""
    return (rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_rows"))


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on `keys`, where null matches null; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on = on & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, on, how).drop(*(f"_r_{k}" for k in keys))


def exact_quantiles(df: DataFrame, keys: list[str],
                    measures: dict[str, tuple[Column | str, dict[str, float]]], rows: str | None = None) -> DataFrame:
    """One row per group (`keys`) that has values, with a column for each wanted quantile.

    `measures` maps a label to (expression, {output column: probability}). Where rows have been
    counted before, the column `rows` says how many each stands for.
    """
    values = df.select(*keys, (F.col(rows) if rows else F.lit(1)).alias("_times"), F.explode(F.array(*(
        F.struct(F.lit(number).alias("_measure"), (F.col(v) if isinstance(v, str) else v).cast("double").alias("_value"))
        for number, (v, _) in enumerate(measures.values())))).alias("_m")).select(*keys, "_times", "_m.*")
    group = [*keys, "_measure"]
    counts = (values.where(F.col("_value").isNotNull() & ~F.isnan("_value"))
              .groupBy(*group, "_value").agg(F.sum("_times").alias("_rows")))

    whole = Window.partitionBy(*group)
    running = lambda *by: Window.partitionBy(*group, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.lit(False)
    for p in sorted({p for _, outputs in measures.values() for p in outputs.values()}):
        _, low, high = _ranks(p)
        wanted = wanted | _holds(low) | _holds(high)
    buckets = (counts.groupBy(*group, _bucket(F.col("_value")).alias("_bucket")).agg(F.sum("_rows").alias("_rows"))
               .withColumns({"_upto": F.sum("_rows").over(running("_bucket")), "_n": F.sum("_rows").over(whole)})
               .where(wanted).select(*group, "_bucket", "_n", (F.col("_upto") - F.col("_rows")).alias("_before")))
    inside = _joined(counts.withColumn("_bucket", _bucket(F.col("_value"))), buckets, [*group, "_bucket"], "inner")
    ranked = inside.withColumn("_upto", F.col("_before") + F.sum("_rows").over(running("_bucket", "_value")))

    found = []
    for number, (_, outputs) in enumerate(measures.values()):
        for name, p in outputs.items():
            position, low, high = _ranks(p)
            at = lambda rank: F.max(F.when((F.col("_measure") == number) & _holds(rank), F.col("_value")))
            place = F.max(F.when(F.col("_measure") == number, position))
            below, above = at(low), at(high)
            found.append(F.when(below == above, below)
                         .otherwise((F.ceil(place) - place) * below + (place - F.floor(place)) * above).alias(name))
    return ranked.groupBy(*keys).agg(*found)


def aggregate_with_quantiles(df: DataFrame, keys: list[str], aggs: list[Column],
                             measures: dict[str, tuple[Column | str, dict[str, float]]]) -> DataFrame:
    """groupBy(keys).agg(aggs) plus the exact quantiles of `measures` (see `exact_quantiles`)."""
    keys = list(keys)
    main = df.groupBy(*keys).agg(*aggs)
    if not measures:
        return main
    if keys:
        return _joined(main, exact_quantiles(df, keys, measures), keys, "left")
    one = lambda row: row.withColumn("_one", F.lit(1))  # both sides are a single row
    return one(main).join(one(exact_quantiles(df, [], measures)), "_one").drop("_one")


def aggregate_with_medians(df: DataFrame, keys: list[str], aggs: list[Column],
                           medians: dict[str, Column | str]) -> DataFrame:
    """groupBy(keys).agg(aggs) plus exact medians of the given expressions."""
    return aggregate_with_quantiles(df, keys, aggs, {name: (v, {name: 0.5}) for name, v in medians.items()})
