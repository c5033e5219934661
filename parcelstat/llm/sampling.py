"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_held_out_quarter(id_column: Column) -> Column:
    """A fixed quarter of all ids that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string")), F.lit(4)) == 2, F.lit(False))


def sampled_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most `most` rows of a narrow table: those with the lowest hash of `key`. Ties fall by all columns."""
    return rows.orderBy(F.xxhash64(F.lit(17), key), *rows.columns).limit(most)
