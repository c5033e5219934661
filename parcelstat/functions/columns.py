"""Column factories shared by every job, so each measure is defined once.

All of them are built-in Spark expressions and stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Exact microseconds from `start` to `end` (works on timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(start, end) -> Column:
    """Fractional days from `start` to `end`; null when either end is null."""
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def hours_between(start, end) -> Column:
    """Fractional hours from `start` to `end`."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def calendar_days(start, end) -> Column:
    """Signed whole calendar days between the days of two timestamps."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("bigint")


def flag(expr: Column) -> Column:
    """A boolean that is never null: a comparison with a missing value is false."""
    return F.coalesce(expr, F.lit(False))


def count_true(c) -> Column:
    """Number of rows where the boolean is true."""
    return F.count_if(col(c))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def quantile(c, q: float) -> Column:
    """Exact quantile with linear interpolation."""
    return F.percentile(col(c).cast("double"), F.lit(q))


def approx_quantile(c, q: float, accuracy: int = 10_000) -> Column:
    """Quantile estimate from a bounded sketch (rank error about 1/accuracy)."""
    return F.percentile_approx(col(c).cast("double"), F.lit(q), F.lit(accuracy))


def month_label(c) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")


def short_id(c, n: int = 8) -> Column:
    """First n characters of an id followed by '...'."""
    return F.concat(F.substring(col(c), 1, n), F.lit("..."))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
