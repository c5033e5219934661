"""Exact similarity join of texts on their word sequences, by adaptive multi-match prefixes.

1. One pass hashes every text into its set of word sequences and counts them all in a sketch of
   fixed size. Texts with equal sets are one node.
2. All sets are sorted alike, rarest sequences first. Two sets that reach the similarity share at
   least m members within their prefixes, if each prefix is m - 1 longer than the shortest one
   that is safe. Every node chooses its own m: a longer prefix costs more rows, but asks for more
   shared members and so leaves fewer pairs to confirm.
3. Two such sets also meet at their first common member, near the front of both. Each sequence
   pairs the nodes that hold it there with the smallest of them. The pairs whose prefixes share
   enough are confirmed on their full sets; this joins most of a group of near copies.
4. Nodes that meet and are still in different components are paired, counted and confirmed.

No step can lose a link between different components, whatever the sketch says.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.llm import words
from parcelstat.llm.bitmaps import members, membership_bitmap
from parcelstat.llm.components import components
from parcelstat.llm.near_dedup import confirmed_pairs, shingle_sets
from parcelstat.llm.storage import stored, used_once

SLOTS = 1 << 22  # counters of the sketch
CHUNK = 1 << 14  # counters in one row
MET_BITS = 27  # size of the bitmap of repeated sequences: 16 MB
AT_ONCE = 512  # texts hashed at once
MOST_MATCHES = 8
CONFIRMING = 16  # cost of confirming a pair, in prefix rows


def _slots(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - 22)).astype(np.int64)


def packed_counts(counts: np.ndarray) -> bytes:
    """The counters of a chunk (int32), compressed: byte by byte, as nearly all are small."""
    return pa.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked_counts(packed: bytes) -> np.ndarray:
    """The counters that `packed_counts` compressed."""
    raw = pa.decompress(packed, 4 * CHUNK, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _sets(batch: pa.RecordBatch, shingle: int):
    """The shingle sets of a batch, a few texts at a time."""
    for at in range(0, batch.num_rows, AT_ONCE):
        yield from shingle_sets(batch.slice(at, AT_ONCE), shingle)


def _hashed(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, n_shingles, set_key) of every document (id, text), and the rows (chunk, counts) of a task's sketch."""

    def make(batches):
        counts = np.zeros(SLOTS, dtype=np.int32)
        for batch in batches:
            sizes, keys = [], []
            for own in _sets(batch, shingle):
                sizes.append(len(own))
                keys.append(np.array([words.mix(own, 1).sum(), words.mix(own, 2).sum()], dtype=np.uint64).tobytes() if len(own) else None)
                np.add.at(counts, _slots(own), 1)
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())],
                names=["id", "n_shingles", "set_key", "chunk", "counts"])
        used = [(i, packed_counts(part)) for i, part in enumerate(counts.reshape(-1, CHUNK)) if part.any()]
        if used:
            none = pa.nulls(len(used))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), pa.array([i for i, _ in used], pa.int32()), pa.array([c for _, c in used])],
                names=["id", "n_shingles", "set_key", "chunk", "counts"])

    return stored(docs.mapInArrow(make, "id long, n_shingles long, set_key binary, chunk int, counts binary"), "hashed")


def _frequencies(sketch: DataFrame) -> np.ndarray:
    """How often the sequences of each slot occur beyond chance, on a scale of 8 steps for each doubling; 1 byte a slot."""

    def add(batches):
        total = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = unpacked_counts(counts.as_buffer()).astype(np.int64)
                total[chunk] = total[chunk] + own if chunk in total else own
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["chunk", "counts"])

    counts = np.zeros((SLOTS // CHUNK, CHUNK), dtype=np.int64)
    with used_once(sketch.sparkSession):
        for chunk, own in sketch.repartition("chunk").mapInArrow(add, "chunk int, counts binary").collect():
            counts[chunk] = np.frombuffer(own, dtype=np.int64)
    usual = counts.mean()
    return np.rint(8 * np.log2(1 + np.maximum(0, counts.ravel() - usual - 3 * usual**0.5))).clip(0, 255).astype(np.uint8)


def chosen_prefix(shared: np.ndarray, least: int) -> tuple[int, int]:
    """(length, matches) of the cheapest safe prefix of a sorted set.

    `shared` estimates how many other sets hold each member, `least` is the smallest overlap that
    can reach the similarity. At most sum(shared) / m sets can hold m members of the prefix.
    """
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    lengths = len(shared) - least + matches
    met = np.concatenate([[0], np.cumsum(shared)])[lengths]
    best = int(np.argmin(lengths + met + CONFIRMING * met / matches))
    return int(lengths[best]), int(matches[best])


def _prefixes(docs: DataFrame, copies: DataFrame, frequencies: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """(node, size, front, items): the prefix of every node that can be linked at all; its first `front` members may be the first common one."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def make(batches):
        for batch in batches:
            found = []
            for i, own in enumerate(_sets(batch, shingle)):
                size, least = len(own), -(-percent * len(own) // 100)
                if least >= size and 100 * size < percent * (size + 1):
                    continue  # neither a smaller nor a larger set is close enough
                common = shared.value[_slots(own)]
                order = np.argsort(common, kind="stable")  # equal frequencies stay in order of hash
                length, _ = chosen_prefix(np.exp2(common[order] / 8) - 1, least)
                found.append((i, size, size - least + 1, own[order[:length]].view(np.int64)))
            if found:
                at, sizes, fronts, items = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(sizes, pa.int64()), pa.array(fronts, pa.int64()),
                                                  pa.array(items, pa.list_(pa.int64()))], names=["node", "size", "front", "items"])

    made = docs.where("id is not null").select("id", "text").mapInArrow(make, "node long, size long, front long, items array<long>")
    return made.join(copies.select(F.col("a").alias("node")), "node", "left_anti")


def _repeated_members(prefixes: DataFrame) -> DataFrame:
    """(item, own): the members in front of the nodes' prefixes, without most of those that occur once.

    A bitmap of fixed size says which to leave out. It may let others through, never too few.
    """
    slot = F.shiftrightunsigned("item", 64 - MET_BITS)
    slots = prefixes.select(F.explode(F.slice("items", F.lit(1), F.col("front").cast("int"))).alias("item")).select(slot.cast("int").alias("slot"))
    shared = prefixes.sparkSession.sparkContext.broadcast(
        membership_bitmap(slots.groupBy("slot").count().where("count > 1").select("slot"), 1 << MET_BITS))

    def make(batches):
        for batch in batches:
            fronts, items = batch.column("front").to_numpy(), batch.column("items")
            begins = np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())])[:-1]
            at = np.arange(fronts.sum()) - np.repeat(np.cumsum(fronts) - fronts, fronts)
            item = items.flatten().to_numpy()[np.repeat(begins, fronts) + at]
            keep = np.flatnonzero(members(shared.value, (item.view(np.uint64) >> np.uint64(64 - MET_BITS)).astype(np.int64)))
            row = pa.array(np.repeat(np.arange(len(fronts)), fronts)[keep])
            yield pa.RecordBatch.from_arrays([pa.array(item[keep]), batch.column("node").take(row), batch.column("size").take(row), pa.array(at[keep])],
                                             names=["item", "node", "size", "at"])

    return (prefixes.mapInArrow(make, "item long, node long, size long, at long")
            .select("item", F.struct("node", "size", "at").alias("own")))


def _least_overlap(size_a, size_b, percent: int):
    """How many members two sets of these sizes must share to reach the similarity."""
    return F.ceil(percent * (size_a + size_b) / F.lit(100 + percent).cast("decimal(3,0)")).cast("long")


def _meeting(a: str, b: str, percent: int):
    """Whether a member at these places of two sorted sets can be the first of a sufficient overlap."""
    overlap = _least_overlap(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)
    return (F.col(f"{a}.at") + overlap <= F.col(f"{a}.size")) & (F.col(f"{b}.at") + overlap <= F.col(f"{b}.size"))


def _sharing_enough(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose prefixes share enough members.

    Sets are sorted alike, so the part of the overlap that two prefixes don't share lies beyond the
    one that ends first.
    """
    side = lambda name: prefixes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("items").alias(f"items_{name}"))
    beyond = F.greatest(F.col("size_a") - F.size("items_a"), F.col("size_b") - F.size("items_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(F.size(F.array_intersect("items_a", "items_b")) >= _least_overlap(F.col("size_a"), F.col("size_b"), percent) - beyond)
            .select("a", "b"))


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word sequences.

    Two documents are linked if their sets of `shingle`-word sequences share at least `percent`
    per cent of their union. Returns one row per input row: `id_col`, n_shingles and component_id,
    the smallest id reachable over links, its own included.

    A text of fewer words is one sequence; an empty, blank or null text links with nothing. Rows
    that share an id count as one document. A row without an id takes no part and has no
    component. Other columns are ignored; an empty table gives an empty one.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashed = _hashed(docs, shingle)
    made = hashed.where("chunk is null").select("id", "n_shingles", "set_key")
    n_docs = made.count()
    sets = made.where("set_key is not null and id is not null")
    first = stored(sets.groupBy("set_key").agg(F.min("id").alias("node")), "nodes", n_docs)
    copies = stored(sets.join(first, "set_key").where("id != node").select(F.col("id").alias("a"), F.col("node").alias("b")), "copies", n_docs)
    frequencies = _frequencies(hashed.where("chunk is not null").select("chunk", "counts"))

    prefixes = stored(_prefixes(docs, copies, frequencies, shingle, percent), "prefixes")
    repeated = _repeated_members(prefixes)
    met = repeated.groupBy("item").agg(F.min("own").alias("least"), F.max("own.node").alias("last")).where("least.node < last")
    lists = stored(repeated.join(met.select("item", "least"), "item"), "lists", n_docs)
    to_least = lists.where((F.col("own.node") != F.col("least.node")) & _meeting("own", "least", percent))
    tried = stored(_sharing_enough(to_least.select(F.col("own.node").alias("a"), F.col("least.node").alias("b")).distinct(), prefixes, percent), "pairs", n_docs)
    links = confirmed_pairs(tried, docs, shingle, percent)

    grouped = components(links.union(copies)).withColumnRenamed("node", "grouped")
    rooted = lists.join(grouped, F.col("own.node") == F.col("grouped"), "left").select("item", "own", F.coalesce("root", "own.node").alias("root"))
    mixed = rooted.groupBy("item").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("item")
    left = stored(rooted.join(mixed, "item"), "lists", n_docs)
    other = left.select("item", F.col("own").alias("other"), F.col("root").alias("other_root"))
    across = (left.join(other, "item").where((F.col("own.node") > F.col("other.node")) & (F.col("root") != F.col("other_root")) & _meeting("own", "other", percent))
              .select(F.col("own.node").alias("a"), F.col("other.node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"))
    rest = stored(_sharing_enough(across, prefixes, percent), "pairs", n_docs)
    grouped = components(links.union(confirmed_pairs(rest, docs, shingle, percent)).union(copies))
    return (made.join(grouped, made.id == grouped.node, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id")))
