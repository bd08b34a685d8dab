"""Reading the text tables and telling how much text they hold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def parts_for(docs: DataFrame, text: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the texts of ``docs`` fill, at least one."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / part_bytes))


def texts_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``id`` (long) and ``text`` of ``docs``; rows without an id cannot be answered and are left out."""
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter(
        F.col("id").isNotNull()
    )
