"""Exact quantiles against values worked out by hand and Spark's `percentile` (rows made up for the test)."""

import math
import random

from pyspark.sql import functions as F
from parcelstat.operators.quantiles import aggregate_with_medians, aggregate_with_quantiles, exact_quantiles


def _medians(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    found = aggregate_with_medians(df, ["g"], [F.count(F.lit(1)).alias("n")], {"m": "v"})
    return {r["g"]: (r["n"], r["m"]) for r in found.collect()}


def test_hand_worked_medians(spark):
    inf = float("inf")
    rows = [("even", 1.0), ("even", 4.0), ("ties", 7.0), ("ties", 7.0), ("ties", 7.0), ("ties", 9.0),
            ("nan", 1.0), ("nan", 2.0), ("nan", math.nan), ("nulls", None), ("nulls", None),
            ("some null", 3.0), ("some null", None), ("signs", -5.0), ("signs", 0.0), ("signs", -1.0),
            ("ends", -inf), ("ends", 2.0), ("ends", inf), (None, 8.0), (None, 6.0)]
    assert _medians(spark, rows) == {
        "even": (2, 2.5), "ties": (4, 7.0), "nan": (3, 1.5), "nulls": (2, None), "some null": (2, 3.0),
        "signs": (3, -1.0), "ends": (3, 2.0), None: (2, 7.0)}


def test_one_group_with_most_rows_matches_percentile(spark):
    rng = random.Random(7)
    rows = [("hot", rng.random() * 10) for _ in range(3000)] + [("hot", 5.0)] * 200
    rows += [("hot", rng.gauss(0, 1e-6)) for _ in range(500)] + [("hot", 1e300), ("hot", -3.0), ("hot", None)]
    rows += [("near", 1.7e9 + i / 1000) for i in range(999)] + [("one", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    expected = df.groupBy("g").agg(*(F.percentile("v", F.lit(p)).alias(n) for n, p in probs.items()))
    assert sorted(exact_quantiles(df, ["g"], {"v": ("v", probs)}).collect()) == sorted(expected.collect())
    whole = df.agg(*(F.percentile("v", F.lit(p)).alias(n) for n, p in probs.items())).collect()
    assert aggregate_with_quantiles(df, [], [F.count("v").alias("n")], {"v": ("v", probs)}).drop("n").collect() == whole


def test_several_measures_and_no_rows(spark):
    df = spark.createDataFrame([(1.0, 10), (2.0, 20), (None, 40)], "a double, b int")
    measures = {"a": ("a", {"a50": 0.5}), "b": (F.col("b") * 2, {"b0": 0.0, "b50": 0.5})}
    count = [F.count(F.lit(1)).alias("n")]
    assert [tuple(r) for r in aggregate_with_quantiles(df, [], count, measures).collect()] == [(3, 1.5, 20.0, 40.0)]
    empty = df.limit(0)
    assert [tuple(r) for r in aggregate_with_quantiles(empty, [], count, measures).collect()] == [(0, None, None, None)]
    assert aggregate_with_quantiles(empty, ["b"], count, {"a": ("a", {"a50": 0.5})}).collect() == []
