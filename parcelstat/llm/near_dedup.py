"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

1. One pass makes each text's MinHash signature. Texts with equal shingle sets are one node.
2. Bands of the signature put similar nodes into common buckets. Each bucket links its
   members to its smallest one; nearly all copies meet there, with one pair per member.
3. A pair's signatures are compared batch by batch. It is dropped as soon as the posterior
   probability that its similarity reaches the threshold is below the miss probability.
   Survivors are confirmed on their full shingle sets.
4. Members of a bucket that are still in different components are compared with each other,
   in blocks of bounded size, by the same pruning and confirmation. Only links that join two
   components leave a block.

Only the choice of bands and the pruning can miss a link. With the defaults a pair at the
threshold 0.8 shares no bucket with probability 5e-8.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.llm import words
from parcelstat.llm.bitmaps import members, membership_bitmap
from parcelstat.llm.components import components
from parcelstat.llm.storage import stored

BANDS, ROWS = 32, 4
BATCH = 32  # signature values compared at a time
BLOCK = 1024  # bucket members compared in one group
FILTER_BITS = 1 << 23
_FACTORS = np.random.RandomState(7).randint(1, 2**62, BANDS * ROWS, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(n: int, threshold: float, miss: float) -> int:
    """The fewest matches of n signature values that keep a pair.

    With a uniform prior, the posterior probability of similarity >= t after m matches of n
    is P(Binomial(n + 1, t) <= m).
    """
    total = 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if total >= miss:
            return m
    return n


def _signature(own: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(own), 2048):
        np.minimum(least, (own[None, at:at + 2048] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def shingle_sets(batch: pa.RecordBatch, shingle: int):
    """For each text of the batch, its sorted distinct shingle hashes."""
    hashes, _, firsts = words.word_hashes(*words.text_bytes(batch.column(1)))
    found, begins = words.shingles(hashes, firsts, shingle)
    for i in range(batch.num_rows):
        own = np.sort(found[begins[i]:begins[i + 1]])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, n_shingles, set_key, signature) of every document (id, text)."""

    def make(batches):
        for batch in batches:
            sizes, keys, made = [], [], []
            for own in shingle_sets(batch, shingle):
                sizes.append(len(own))
                if not len(own):
                    keys.append(None)
                    made.append(None)
                    continue
                sums = np.array([words.mix(own, 1).sum(), words.mix(own, 2).sum()], dtype=np.uint64)
                keys.append(sums.tobytes())
                made.append(_signature(own).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(made, pa.binary())],
                names=["id", "n_shingles", "set_key", "signature"])

    return docs.mapInArrow(make, "id long, n_shingles long, set_key binary, signature binary")


def _buckets(nodes: DataFrame) -> DataFrame:
    """(node, band, bucket): one row for each band of a node's signature."""

    def make(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, BANDS, ROWS)
            keys = np.zeros(values.shape[:2], dtype=np.uint64)
            for r in range(ROWS):
                keys = words.mix(keys + values[:, :, r].astype(np.uint64), salt=r + 1)
            keys += np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(keys))),
                 pa.array(keys.ravel().view(np.int64))], names=["node", "band", "bucket"])

    return nodes.select("node", "signature").mapInArrow(make, "node long, band int, bucket long")


def _alike(left: np.ndarray, right: np.ndarray, bounds: dict[int, int]) -> np.ndarray:
    """Which rows of two equally long signature tables survive the sequential comparison."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int32)
    for end, least in bounds.items():
        matches = matches + (left[alive, end - BATCH:end] == right[alive, end - BATCH:end]).sum(axis=1)
        stay = matches >= least
        alive, matches = alive[stay], matches[stay]
    return alive


def _table(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, BANDS * ROWS)


def _pruned_pairs(pairs: DataFrame, nodes: DataFrame, bounds: dict[int, int]) -> DataFrame:
    """The pairs (a, b) whose signatures survive the sequential comparison."""

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).take(pa.array(_alike(_table(batch.column(2)), _table(batch.column(3)), bounds)))

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "signature_a", "signature_b")
            .mapInArrow(keep, "a long, b long"))


def _full_sets(ids: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """(id, items): the sorted shingle sets of the documents in `ids`, as a stored table.

    A bitmap of fixed size says which texts to skip. It may let others through, never too few.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("slot")
    shared = docs.sparkSession.sparkContext.broadcast(membership_bitmap(ids.select(slot), FILTER_BITS))

    def make(batches):
        for batch in batches:
            batch = batch.filter(pa.array(members(shared.value, batch.column(2).to_numpy())))
            if batch.num_rows:
                sets = [own.view(np.int64) for own in shingle_sets(batch, shingle)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "items"])

    return stored(docs.where("id is not null").select("id", "text", slot)
                  .mapInArrow(make, "id long, items array<long>"), "sets")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs of the stored table `pairs` (a, b) whose full shingle sets reach the similarity, as a stored table."""
    sets = _full_sets(pairs.select("a").union(pairs.select("b")).toDF("id"), docs, shingle)
    side = lambda name: sets.select(F.col("id").alias(name), F.col("items").alias(f"items_{name}"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return stored(pairs.join(side("b"), "b").join(side("a"), "a")
                  .withColumn("common", common)
                  .where(100 * F.col("common") >= percent * (F.size("items_a") + F.size("items_b") - F.col("common")))
                  .select("a", "b"), "links", pairs.count())


def _by_group(rows: DataFrame, compare, schema: str) -> DataFrame:
    """Apply `compare` to the rows of each (bucket, i, j), streamed from sorted partitions."""

    def run(batches):
        held, key = [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)]):
                if end > start:
                    if key is not None and tuple(keys[start]) != key:
                        yield from compare(pa.Table.from_batches(held).combine_chunks())
                        held = []
                    key = tuple(keys[start])
                    held.append(batch.slice(start, end - start))
        if held:
            yield from compare(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(run, schema)


def _candidates(group: pa.Table, roots: np.ndarray, bounds: dict[int, int]):
    """For each member of a group, the later ones that may be linked to it and aren't yet.

    `roots` may change between two steps. A pair that meets in several buckets belongs to its
    first common band.
    """
    table = _table(group.column("signature").chunk(0))
    side, band = group.column("own").to_numpy(), group.column("band")[0].as_py()
    within = group.column("i")[0] == group.column("j")[0]
    for at in range(len(roots)):
        others = np.arange(at + 1, len(roots))
        others = others[(roots[others] != roots[at]) & (within | (side[others] != side[at]))]
        others = others[_alike(np.broadcast_to(table[at], (len(others), table.shape[1])), table[others], bounds)]
        if len(others):
            same = (table[others] == table[at]).reshape(-1, BANDS, ROWS).all(axis=2)
            others = others[same.argmax(axis=1) == band]
        if len(others):
            yield at, others


def _across_components(crowded: DataFrame, nodes: DataFrame, docs: DataFrame, shingle: int, percent: int,
                       bounds: dict[int, int]) -> DataFrame:
    """Links between different components within the buckets of `crowded` (bucket, band, n, node, root).

    A bucket of n members is cut into blocks, and each pair of blocks is a group of its own, so
    that no task holds a bucket. A first pass finds the members with a possible link. A second
    one has their full sets and returns only links that join two components: fewer than members.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    spread = (crowded.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "band", "node", "root"))

    def find(group: pa.Table):
        hit = np.zeros(group.num_rows, dtype=bool)
        for at, others in _candidates(group, group.column("root").to_numpy(), bounds):
            hit[at] = True
            hit[others] = True
        if hit.any():
            yield from group.drop_columns("signature").filter(pa.array(hit)).to_batches()

    def link(group: pa.Table):
        roots, node = group.column("root").to_numpy().copy(), group.column("node").to_numpy()
        items = group.column("items").chunk(0)
        values, begins = items.flatten().to_numpy(), np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())])
        sizes, found = np.diff(begins), []
        for at, others in _candidates(group, roots, bounds):
            own = values[begins[at]:begins[at + 1]]
            for other in others:
                if roots[other] != roots[at]:
                    common = len(np.intersect1d(own, values[begins[other]:begins[other + 1]], assume_unique=True))
                    if 100 * common >= percent * (sizes[at] + sizes[other] - common):
                        found.append((max(node[at], node[other]), min(node[at], node[other])))
                        roots[roots == roots[other]] = roots[at]
        if found:
            yield pa.RecordBatch.from_pylist([{"a": int(a), "b": int(b)} for a, b in found])

    possible = stored(_by_group(spread.join(nodes, "node").select("bucket", "i", "j", "own", "band", "node", "root", "signature"), find,
                                "bucket long, i int, j int, own int, band int, node long, root long"), "members")
    sets = _full_sets(possible.select(F.col("node").alias("id")), docs, shingle)
    full = possible.join(nodes, "node").join(sets.withColumnRenamed("id", "node"), "node")
    return stored(_by_group(full.select("bucket", "i", "j", "own", "band", "node", "root", "signature", "items"), link, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Groups of near-duplicate documents.

    Documents are linked if their sets of `shingle`-word sequences share at least `percent`
    per cent of their union. Returns one row per input row: `id_col`, n_shingles,
    component_id (the smallest id reachable over links) and kept (id = component_id).

    A text of fewer words is one sequence; an empty, blank or null text links with nothing.
    Rows that share an id count as one document. A row without an id takes no part: its
    component_id is null and it is kept. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bounds = {n: least_matches(n, percent / 100, miss) for n in range(BATCH, BANDS * ROWS + 1, BATCH)}
    made = stored(signatures(docs, shingle), "signatures")
    sets = made.where("set_key is not null and id is not null")
    first = stored(sets.groupBy("set_key").agg(F.min("id").alias("node")), "nodes")
    nodes = stored(sets.join(first, "set_key").where("id = node").select("node", "signature").dropDuplicates(["node"]), "nodes")

    buckets = _buckets(nodes)
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    crowded = stored(buckets.join(shared, "bucket"), "buckets")
    near = stored(_pruned_pairs(crowded.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(),
                                nodes, bounds), "pairs")
    links = confirmed_pairs(near, docs, shingle, percent)
    grouped = components(links)

    rooted = crowded.join(grouped, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    more = _across_components(rooted.join(mixed.select("bucket"), "bucket"), nodes, docs, shingle, percent, bounds)
    same_id = sets.join(first, "set_key").where("id != node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    grouped = components(links.union(more).union(same_id))
    return (made.join(grouped, made.id == grouped.node, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest id.

    Settings as for `near_duplicates`. Of rows that share an id one stays, whichever comes
    first; rows without an id all stay.
    """
    groups = stored(near_duplicates(docs, id_col=id_col, **settings).select(id_col, "kept"), "groups")
    left = docs.join(groups.where("not kept").select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
    if groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty():
        return left
    return left.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(left.where(F.col(id_col).isNull()))
