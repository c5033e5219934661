"""Text expressions for comparing spellings of names.

Spark has no compatibility decomposition (NFKD), so that one step runs as an Arrow-batched
pandas UDF. Callers apply it to distinct values, so its cost grows with the vocabulary.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelstat.functions.columns import col

# Digits outside the decimal digits: superscripts, subscripts and enclosed or Ethiopic digits.
OTHER_DIGITS = (r"\x{B2}\x{B3}\x{B9}\x{1369}-\x{1371}\x{19DA}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
                r"\x{2460}-\x{2468}\x{2474}-\x{247C}\x{2488}-\x{2490}\x{24EA}\x{24F5}-\x{24FD}\x{24FF}"
                r"\x{2776}-\x{277E}\x{2780}-\x{2788}\x{278A}-\x{2792}")


@F.pandas_udf(StringType())
def _decomposed(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFKD")


def trimmed_lower(c) -> Column:
    """Lower case without white space at the ends."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def simplify(c) -> Column:
    """Trimmed lower case in compatibility decomposition, without combining marks."""
    return F.regexp_replace(_decomposed(trimmed_lower(c)), r"\p{M}+", "")


def has_unicode_digit(c: Column) -> Column:
    """True when the text contains a digit of any script or form, such as a superscript."""
    return c.rlike(rf"[\p{{Nd}}{OTHER_DIGITS}]")


def has_extra_spaces(c: Column) -> Column:
    """Edge white space or two adjacent spaces."""
    return c.rlike(r"(?U)^\s|\s$|  ")
