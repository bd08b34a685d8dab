"""Join helpers for reports: size-checked broadcasts and all pairs of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is one cheap job over a side that is expected to be a
    dimension; beyond the bound the DataFrame is returned unchanged and
    the planner falls back to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def pairs_of_dimensions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows of two dimension tables.

    Only for reports whose result is defined over all pairs (a matrix of
    cost centres by accounts); Spark chooses how to join them.
    """
    return left.crossJoin(right)
