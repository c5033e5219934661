"""Small helpers for combining aggregate frames without cross joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _balanced(frames: list[DataFrame], combine) -> DataFrame:
    """Combine frames pairwise in a balanced tree, so each union analyses a
    small subtree instead of the whole growing chain."""
    level = list(frames)
    while len(level) > 1:
        level = [combine(level[i], level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames by column name."""
    return _balanced(frames, lambda a, b: a.unionByName(b))


def collapse_rows(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    Each part is widened with nulls for the other columns, the parts are
    unioned, and `max` (which skips nulls) folds them into one row. The
    widening and folding are written as SQL expression strings so a wide
    suite is planned with one call per part rather than one per column.
    """
    widened = []
    for part in parts:
        have = set(part.columns)
        widened.append(part.selectExpr(*[f"`{c}`" if c in have else f"NULL AS `{c}`"
                                         for c in columns]))
    return _balanced(widened, lambda a, b: a.union(b)).selectExpr(
        *[f"max(`{c}`) AS `{c}`" for c in columns])
