"""Build raw-table DataFrames from a few hand-written rows (missing columns are null)."""

import datetime as dt
from decimal import Decimal

from parcelstat.sources.raw import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def table(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
