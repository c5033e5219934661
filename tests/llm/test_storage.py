"""Intermediate tables: few files, small batches, and no shuffle files left. All rows are made up for the tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from parcelstat.llm import jaccard_join, storage


def test_small_tables_take_few_files(spark):
    table = storage.stored(spark.range(1000).repartition(50, "id"), "numbers", rows=1000)
    assert len(table.inputFiles()) == 1
    assert table.agg(F.count("*"), F.sum("id")).first() == (1000, 499500)


def test_python_gets_small_batches_only_while_storing(spark):
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["size"]) for b in batches)
    before = {name: spark.conf.get(name) for name in storage.ONE_USE}
    found = storage.stored(spark.range(0, 9000, 1, 1).mapInArrow(sizes, "size long"), "sizes")
    assert found.agg(F.sum("size"), F.max("size")).first() == (9000, 2000)
    assert {name: spark.conf.get(name) for name in storage.ONE_USE} == before


def test_packed_counts_keep_every_counter():
    counts = np.random.RandomState(3).poisson(0.4, jaccard_join.CHUNK).astype(np.int32)
    counts[[0, 77, -1]] = 300, 70_000, 2**31 - 1
    packed = jaccard_join.packed_counts(counts)
    assert len(packed) < counts.nbytes / 8
    assert (jaccard_join.unpacked_counts(packed) == counts).all()
