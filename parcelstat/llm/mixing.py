"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a limit. A
document's virtual finish time is the number of words its source has sent by then, divided
by the source's target. Taking documents in the order of finish times until the budget is
spent gives every source its share at every point of the order.

Running totals are made in two steps, within hash ranges and over the ranges' sums, so that
a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored
from parcelstat.llm.text import n_words

RANGES = 4096  # of the shuffled order in a source, and of finish times


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.0, most: int = 3) -> DataFrame:
    """Add number and target to `sizes` (source, source_size): one row per source.

    Sources in code-point order, null last, take the weights in turn. Targets share
    `share` x all sizes by weight; one that would exceed `most` x its source's size stops
    there and the others share the rest by weight. The window runs over the sources alone.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = most * F.col("source_size")
    rows = (sizes.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("number", F.lit(len(weights))) + 1)))
    # Sources stop at their limit in the order of limit / weight. The level is the words per
    # weight of those that don't: the first of them whose limit the shared rest doesn't reach.
    order = Window.orderBy(limit / F.col("weight"), "number")
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    rows = rows.withColumn("level", (share * F.sum("source_size").over(everyone) - full) / rest)
    level = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "number", "level"))).over(everyone)["level"]
    return rows.withColumn("target", F.coalesce(F.least(limit.cast("double"), level * F.col("weight")), limit.cast("double"))).drop("weight", "level")


def _times(finish: Column, cutoff: float, most: int) -> Column:
    """How many of a document's `most` finish times are up to the cutoff."""
    return sum(((finish + F.col("source_size") * k) / F.col("target") <= cutoff).cast("long") for k in range(most))


def _sized(docs: DataFrame, head: Column, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """`head`, source, size in words and place in the shuffled order, for each document."""
    text = F.col(text_col).cast("string")
    return docs.select(head, F.col(source_col).cast("string").alias("source"), n_words(text).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), text).alias("place"))


def _in_ranges(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the sources' targets and add part, the range of the shuffled order."""
    return (sized.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
            .withColumn("part", F.shiftrightunsigned("place", 52).cast("int")))


def _queued(ranged: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add finish: the words that a source has sent when it has sent the document."""
    within = Window.partitionBy("number", "part").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("within", F.sum("size").over(within)).join(earlier, ["number", "part"])
            .withColumn("finish", F.col("earlier") + F.col("within")).drop("part", "earlier", "within", "place", "number"))


def mixed_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, most: int = 3, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", carry: bool = False) -> DataFrame:
    """What the mix takes of every document, counted in words.

    Returns `id_col`, size, source_size, target and taken (a multiple of size, 0 to `most`
    times). With `carry` it has a column `row` with the input's columns instead of `id_col`;
    texts are then read a second time, not stored. A null or blank text has size 0 and is
    never taken. Rows without a source are a source of their own. The shuffled order depends
    on id, text and seed alone; reruns agree.
    """
    columns = id_col, text_col, source_col, seed
    sized = stored(_sized(docs, F.col(id_col), *columns), "sizes")
    plan = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    budget = share * (plan.agg(F.sum("source_size")).first()[0] or 0)

    ranged = _in_ranges(sized, plan)
    sums = ranged.groupBy("number", "part").agg(F.sum("size").alias("own"))
    earlier = stored(sums.withColumn("earlier", F.sum("own").over(Window.partitionBy("number").orderBy("part")) - F.col("own")).drop("own"), "earlier")
    queued = stored(_queued(ranged, earlier), "queue")

    # Finish times up to 1 are what the targets cover; one more round of each source can fill what is left of the budget.
    turns = F.explode(F.sequence(F.lit(0), F.least(F.lit(most - 1), F.floor(F.col("target") / F.col("source_size"))).cast("int")))
    sent = (queued.where("size > 0 and target > 0").select("size", "finish", "source_size", "target", turns.alias("turn"))
            .select("size", ((F.col("finish") + F.col("source_size") * F.col("turn")) / F.col("target")).alias("time"))
            .withColumn("range", F.floor(F.col("time") * RANGES)))
    by_range = sent.groupBy("range").agg(F.sum("size").alias("own")).withColumn("total", F.sum("own").over(Window.orderBy("range")))
    edge = by_range.where(F.col("total") > budget).orderBy("range").select("range", F.col("total") - F.col("own")).first()
    cutoff = float("inf")
    if edge:
        last = sent.where(F.col("range") == edge[0]).withColumn("total", F.sum("size").over(Window.orderBy("time")) + edge[1])
        cutoff = last.agg(F.max(F.when(F.col("total") <= budget, F.col("time")))).first()[0]
        cutoff = edge[0] / RANGES - 1e-12 if cutoff is None else cutoff
    if carry:
        queued = _queued(_in_ranges(_sized(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *columns), plan), earlier)
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.col("size") * _times(F.col("finish"), cutoff, most)).otherwise(F.lit(0))
    return queued.select("row" if carry else id_col, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """`docs` as the mix takes them: some not at all, some several times. Settings as for `mixed_sources`."""
    mix = mixed_sources(docs, carry=True, **settings).where("taken > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.expr("taken div size").cast("int")))).select("row.*")
