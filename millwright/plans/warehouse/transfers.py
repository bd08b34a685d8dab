"""Balanced stock transfers between warehouse positions.

A transfer item is the set of moves of one stock document that share stock,
goods, batch and reserving batch.  It counts as a real position-to-position
transfer when it has an outgoing and an incoming leg, touches two or more
positions and nets to zero.  Moves that were reversed, are reversals
themselves or were partly cancelled do not count.

Plan shape: one scan of ``stock_moves`` feeds both the filtered moves and the
set of reversed ids (read over the whole table, never date-pruned, because a
reversal made after the period still cancels its move).  The anti join and
the group-by shuffle on their keys; both aggregate map-side first, so a hot
goods item does not pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions import first_of_month, ntz
from millwright.sources import read_table

TRANSFER_TYPE = "TRANSFER"
DEFAULT_START = dt.datetime(2025, 1, 1)
DEFAULT_END = dt.datetime(2027, 1, 1)
DEFAULT_TOLERANCE = "0.000001"
YEAR_TOTAL_LABEL = labels.YEAR_TOTAL

ITEM_KEYS = ["stock_document_id", "stock_id", "goods_id", "batch_id", "reserving_batch_id"]

_MOVE_COLUMNS = [
    "id",
    "stock_document_id",
    "stock_id",
    "goods_id",
    "batch_id",
    "reserving_batch_id",
    "position",
    "quantity",
    "moved_at",
]


def effective_moves(moves: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Transfer moves in ``[start, end)`` that really happened.

    Non-zero, with a non-blank position (returned trimmed), not a reversal, not
    partly cancelled, and not reversed by any move of the whole table.
    """
    position = F.trim("position")
    candidates = moves.filter(
        (F.col("document_type") == TRANSFER_TYPE)
        & (F.col("quantity") != 0)
        & (position != "")
        & F.col("cancelled_stock_move_id").isNull()
        & (F.coalesce(F.col("cancelled_quantity"), F.lit(0)) == 0)
        & (F.col("moved_at") >= ntz(start))
        & (F.col("moved_at") < ntz(end))
    ).withColumn("position", position)
    reversed_ids = moves.filter(F.col("cancelled_stock_move_id").isNotNull()).select(
        F.col("cancelled_stock_move_id").alias("id")
    )
    return candidates.join(reversed_ids, "id", "left_anti").select(*_MOVE_COLUMNS)


def transfer_items(effective: DataFrame) -> DataFrame:
    """Aggregate effective moves to one row per transfer item, before any balance test."""
    q = F.col("quantity")
    return effective.groupBy(*ITEM_KEYS).agg(
        F.min("moved_at").alias("transferred_at"),
        F.count_if(q < 0).alias("outgoing_moves"),
        F.count_if(q > 0).alias("incoming_moves"),
        F.count_distinct("position").alias("positions"),
        F.sum(q).alias("net_quantity"),
        (-F.sum(F.when(q < 0, q))).alias("moved_quantity"),
    )


def _balanced(items: DataFrame, tolerance: str) -> DataFrame:
    return items.filter(
        (F.col("outgoing_moves") > 0)
        & (F.col("incoming_moves") > 0)
        & (F.col("positions") >= 2)
        & (F.abs("net_quantity") < F.lit(tolerance).cast("decimal(18,8)"))
    )


def balanced_items(
    moves: DataFrame,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    tolerance: str = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Transfer items that move stock between positions and net to zero."""
    return _balanced(transfer_items(effective_moves(moves, start, end)), tolerance)


def transfer_totals(items: DataFrame) -> DataFrame:
    """Per month and per year of balanced items: outgoing moves, distinct documents, items.

    One ``GROUPING SETS`` aggregation; distinct documents of a year are counted
    over the year, not summed over months.  There is no grand total.
    """
    dated = items.select(
        F.year("transferred_at").alias("year"),
        first_of_month("transferred_at").alias("month_start"),
        "outgoing_moves",
        "stock_document_id",
    )
    totals = dated.groupingSets([["year", "month_start"], ["year"]], "year", "month_start").agg(
        F.grouping("month_start").alias("is_year_total"),
        F.sum("outgoing_moves").alias("outgoing_moves"),
        F.count_distinct("stock_document_id").alias("documents"),
        F.count(F.lit(1)).alias("items"),
    )
    return totals.select(
        F.col("year").cast("int").alias("year"),
        F.when(F.col("is_year_total") == 1, F.lit(YEAR_TOTAL_LABEL))
        .otherwise(F.date_format("month_start", "yyyy-MM"))
        .alias("month"),
        F.col("outgoing_moves").cast("bigint").alias("outgoing_moves"),
        F.col("documents").cast("bigint").alias("documents"),
        F.col("items").cast("bigint").alias("items"),
        "is_year_total",
    ).orderBy("year", "is_year_total", "month").drop("is_year_total")


def failing_items(items: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    """Transfer items that fail the balance test, with the first reason that applies."""
    reason = (
        F.when((F.col("outgoing_moves") == 0) | (F.col("incoming_moves") == 0), F.lit("one sign only"))
        .when(F.col("positions") < 2, F.lit("single position"))
        .when(F.abs("net_quantity") >= F.lit(tolerance).cast("decimal(18,8)"), F.lit("not zero"))
    )
    return items.select(*ITEM_KEYS, "net_quantity", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---- reports over a table folder -------------------------------------------------------------


def effective_transfer_moves(
    spark: SparkSession, base: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END
) -> DataFrame:
    """Stock transfer moves of a period that really happened."""
    return effective_moves(read_table(spark, base, "stock_moves"), start, end)


def known_moves(
    spark: SparkSession, base: str, start: dt.datetime, end: dt.datetime, effective: DataFrame | None
) -> DataFrame:
    """``effective`` where it is given, else the result of :func:`effective_transfer_moves`."""
    return effective_transfer_moves(spark, base, start, end) if effective is None else effective


def balanced_transfers(
    spark: SparkSession,
    base: str,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    tolerance: str = DEFAULT_TOLERANCE,
    effective: DataFrame | None = None,
) -> DataFrame:
    """Balanced position-to-position transfer items, dated by their first move."""
    items = _balanced(transfer_items(known_moves(spark, base, start, end, effective)), tolerance)
    return items.select(
        *ITEM_KEYS, "transferred_at", "outgoing_moves", "incoming_moves", "positions", "net_quantity"
    )


def warehouse_transfers(
    spark: SparkSession,
    base: str,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    tolerance: str = DEFAULT_TOLERANCE,
    balanced: DataFrame | None = None,
) -> DataFrame:
    """Balanced transfers per month, with a total row per year.

    ``balanced`` takes the result of :func:`balanced_transfers` where it is already known.
    """
    if balanced is None:
        balanced = balanced_items(read_table(spark, base, "stock_moves"), start, end, tolerance)
    return transfer_totals(balanced)


def unbalanced_transfer_groups(
    spark: SparkSession,
    base: str,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    tolerance: str = DEFAULT_TOLERANCE,
    effective: DataFrame | None = None,
) -> DataFrame:
    """Transfer items that fail the balance test, for stock clerks to correct."""
    return failing_items(transfer_items(known_moves(spark, base, start, end, effective)), tolerance)


def goods_monthly_transfers(
    spark: SparkSession,
    base: str,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    tolerance: str = DEFAULT_TOLERANCE,
    effective: DataFrame | None = None,
) -> DataFrame:
    """Per goods item and month: balanced items, quantity moved and documents."""
    items = _balanced(transfer_items(known_moves(spark, base, start, end, effective)), tolerance)
    return items.groupBy("goods_id", first_of_month("transferred_at").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("moved_quantity").cast("decimal(28,8)").alias("moved_quantity"),
        F.count_distinct("stock_document_id").alias("documents"),
    )
