"""Connected components of a link table, in joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored


def _point_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node (with `both_ways`, only larger ones) to the node's smallest neighbour."""
    sides = links.select("a", "b")
    if both_ways:
        sides = sides.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = sides.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) that isn't the smallest of its component.

    Alternates two steps that link nodes to smaller neighbours until every component is a
    star around its smallest node; the number of rounds grows with the logarithm of the
    longest chain. No component is gathered in one place.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, rows = None, links.count()
    while True:
        now = stored(_point_to_smallest(_point_to_smallest(now, True), False), "links", rows)
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, rows = tuple(found), found[0]
