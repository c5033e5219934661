"""Membership bitmaps of fixed size: which rows a scan may skip.

A bitmap never skips a wanted row. The fuller it is, the more others it lets through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.llm.storage import used_once


def membership_bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """`bits` / 8 bytes with a bit set for each value of the column slot (0 to `bits` - 1).

    The bits are gathered on the executors; the result's size doesn't depend on the rows.
    """
    numbered = slots.select((F.col("slot") + 1).alias("slot"))  # Spark numbers a bitmap's values from 1
    with used_once(slots.sparkSession):
        parts = (numbered.groupBy(F.expr("bitmap_bucket_number(slot)").alias("part"))
                 .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
    found = np.zeros((bits >> 15, 1 << 12), dtype=np.uint8)
    for part, values in parts:
        found[part - 1] = np.frombuffer(bytes(values), np.uint8)
    return found.ravel()


def members(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set."""
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
