"""Small hand-built tables with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from millwright.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A DataFrame of ``name``'s schema; rows are dicts, missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(x) -> Decimal:
    return Decimal(str(x))
