"""Shared fixtures: one local Spark session, the test-table folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import pytest

TABLES = [
    "people",
    "cost_centers",
    "accounts",
    "currency_rates",
    "attendance_records",
    "work_records",
    "activities",
    "ledger_moves",
    "stock_moves",
    "batches",
    "supply_demand_matches",
    "process_executions",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from millwright.session import checkpoint_root, local_session

    session = local_session(cores="*", shuffle_partitions=8, app="millwright-tests")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_views(sf001)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        import pandas as pd

        if v is pd.NaT or v is pd.NA:
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime().replace(tzinfo=None)
            return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    except ImportError:
        pass
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)) and getattr(v, "shape", None) == ():
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in row)


def rows_of(pdf, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for _, r in pdf.iterrows()), key=lambda r: repr(_sort_key(r)))


def _same(a, b, rel=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, str) and isinstance(b, str) and len(a) != len(b):
        return a + "T00:00:00" == b or b + "T00:00:00" == a
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_pdf, columns=None):
    """Compare a Spark result with an expected pandas frame, ignoring row order."""
    got_pdf = spark_df.toPandas()
    columns = columns or list(got_pdf.columns)
    assert list(got_pdf.columns) == list(duck_pdf.columns), (list(got_pdf.columns), list(duck_pdf.columns))
    got = rows_of(got_pdf, columns)
    want = rows_of(duck_pdf, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
