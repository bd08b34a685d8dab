"""Row filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def live(df: DataFrame, flag: str = "deleted") -> DataFrame:
    """Rows whose soft-delete flag is false; a NULL flag does not pass."""
    return df.filter(F.col(flag) == F.lit(False))


def live_or_unknown(df: DataFrame, flag: str = "deleted") -> DataFrame:
    """Rows whose soft-delete flag is false or NULL."""
    return df.filter(~F.coalesce(F.col(flag), F.lit(False)))
