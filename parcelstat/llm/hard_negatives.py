"""Hard negatives for contrastive training: wrong answers that score nearly as high as right ones.

Scores are inner products of integer vectors. The rows are dealt into shards, and every anchor is
searched in every shard by the threshold algorithm: a shard keeps its rows sorted along each
dimension, an anchor reads these lists from the end that its own component favours, and each row
that turns up is scored in full. What the last rows read would score together, dimension by
dimension, bounds all unread rows. The search ends once that bound is below what any window
still needs. The best rows of all shards are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored

LEAST_ROWS, MOST_ROWS, SHARDS = 4096, 1 << 19, 64  # of a shard; shards between these sizes
LARGEST = 1 << 22  # scaled components below it have exact scores in up to 512 dimensions
FIRST_STEP = 64  # rows read of each list before the first comparison; doubles each time


class SortedLists:
    """Rows sorted along each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.order = np.argsort(values, axis=0, kind="stable").astype(np.int32)

    def search(self, anchor: np.ndarray, windows: list[tuple[int, int]], k: int, wrong: np.ndarray) -> list[np.ndarray]:
        """For each window (low, high), the first k rows that score within it and aren't `wrong`.

        Higher scores come first, equal ones by smaller id. Returns row numbers and scores.
        """
        n, used = len(self.ids), np.flatnonzero(anchor)
        falling, weights = anchor[used] > 0, anchor.astype(np.float64)
        seen, rows, scores = np.zeros(n, dtype=bool), [], []
        needed, depth, step = min((low for low, _ in windows), default=0), 0, FIRST_STEP
        while True:
            end = min(n, depth + step) if len(used) else n
            fresh = np.zeros(n, dtype=bool)
            if end == n:
                fresh[:] = True
            else:
                fresh[np.where(falling, self.order[n - end:n - depth][::-1, used], self.order[depth:end, used])] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh & ~wrong)
            score = (self.values[new].astype(np.float64) @ weights).astype(np.int64)
            near = score >= needed
            rows.append(new[near])
            scores.append(score[near])
            found, score = np.concatenate(rows), np.concatenate(scores)
            if end < n:
                last = np.where(falling, self.order[n - end, used], self.order[end - 1, used])
                bound = int(self.values[last, used].astype(np.float64) @ weights[used])
            best, done = [], True
            for low, high in windows:
                inside = np.flatnonzero((score >= low) & (score <= high))
                if end < n:
                    least = np.partition(score[inside], len(inside) - k)[-k] if len(inside) >= k else low
                    if bound >= least:
                        done = False
                        break
                best.append(inside[np.lexsort((self.ids[found[inside]], -score[inside]))[:k]])
            if done:
                return [(found[b], score[b]) for b in best]
            depth, step = end, 2 * step


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, vector): the rows that can take part, components as floor(scale * x)."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall("vector", lambda x: F.abs(scale * x) < LARGEST)
    whole = F.transform("vector", lambda x: F.floor(scale * x).cast("int"))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
            .withColumn("vector", F.when(fits, whole).otherwise(F.raise_error(F.lit(f"a scaled component reaches {LARGEST}")))))


def _best_in_shards(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, id, score): the first k rows for each window of an anchor, from every shard.

    `anchors` has id, label, vector, lows and highs. A shard's rows come before the anchors, which
    stream past them.
    """
    n = vectors.count()
    size = min(MOST_ROWS, max(LEAST_ROWS, -(-n // SHARDS)))
    shards = max(1, -(-n // size))
    empty = F.array().cast("array<long>")
    dealt = (vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "id", "label", "vector",
                            empty.alias("lows"), empty.alias("highs"))
             .union(anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.lit(1), "id", "label", "vector", "lows", "highs")))
    out = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def table(batch: pa.RecordBatch, width: int | None = None) -> np.ndarray:
        """Vectors as rows of equal width: short ones are filled up with zeros."""
        column = batch.column("vector")
        sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
        made = np.zeros((len(sizes), max(width or 0, sizes.max(initial=0))), dtype=np.int32)
        made[np.arange(made.shape[1]) < sizes[:, None]] = flat
        return made

    def run(batches):
        shard, held, lists = None, [], {}

        def build():
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            ids, values = rows.column("id").to_numpy(), table(rows)
            labels = np.array(rows.column("label").to_pylist(), dtype=object)
            if not same_label:
                return {None: SortedLists(ids, labels, values)}
            names, of = np.unique(labels.astype(str), return_inverse=True)
            order, ends = np.argsort(of, kind="stable"), np.cumsum(np.bincount(of))
            return {name: SortedLists(ids[own], labels[own], values[own]) for name, own in zip(names, np.split(order, ends[:-1]))}

        for batch in batches:
            shards_here, kinds = batch.column("shard").to_numpy(), batch.column("kind").to_numpy()
            edges = np.flatnonzero((shards_here[1:] != shards_here[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(kinds)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if shards_here[start] != shard:
                    shard, held, lists = shards_here[start], [], {}
                if kinds[start] == 0:
                    held.append(part)
                    continue
                if held:
                    lists, held = build(), []
                found = []
                for anchor, label, vector, lows, highs in zip(part.column("id").to_pylist(), part.column("label").to_pylist(), table(part),
                                                              part.column("lows").to_pylist(), part.column("highs").to_pylist()):
                    own = lists.get(label if same_label else None)
                    if own is None:
                        continue
                    width = own.values.shape[1]
                    vector = np.pad(vector[:width], (0, max(0, width - len(vector))))
                    wrong = own.ids == anchor if same_label else own.labels == label
                    for window, (rows, scores) in enumerate(own.search(vector, list(zip(lows, highs)), k, wrong)):
                        found.append((np.full(len(rows), anchor), np.full(len(rows), window, dtype=np.int32), own.ids[rows], scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=out)

    return (dealt.repartition(shards, "shard").sortWithinPartitions("shard", "kind")
            .mapInArrow(run, "anchor long, window int, id long, score long"))


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The k best of each group with their rank."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    A row's score is its inner product with the anchor, components taken as floor(scale * x);
    higher scores come first, equal ones by smaller id. Positives are an anchor's first
    `positives` other rows with its label. Negatives have another label and score between
    `least_percent` and `most_percent` per cent of the positive's score; the first `negatives`
    are returned, so a positive that scores below zero has none.

    `is_anchor` selects the anchors by the id column. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score. Rows without id, label or vector, or with a
    null or non-finite component, take no part. Short vectors count as filled up with zeros. Of
    rows that share an id one counts: the least by label and vector. Other columns are ignored.
    """
    usable = integer_vectors(rows, id_col, vector_col, label_col, scale)
    vectors = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    anchors = vectors.join(rows.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    everything = anchors.withColumns({"lows": F.array(F.lit(-(1 << 62))), "highs": F.array(F.lit(1 << 62))})
    best = stored(_first(_best_in_shards(vectors, everything, positives, True), positives, "anchor")
                  .select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")), "positives")
    windows = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("own"))
    low = F.transform("own", lambda x: F.ceil(x.positive_score * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long"))
    high = F.transform("own", lambda x: F.floor(x.positive_score * most_percent / F.lit(100).cast("decimal(3,0)")).cast("long"))
    asked = anchors.join(windows.withColumnRenamed("anchor", "id"), "id").withColumns({"lows": low, "highs": high})
    found = _first(_best_in_shards(vectors, asked, negatives, False), negatives, "anchor", "window")
    return (found.join(best, ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
