"""Exchange rates as disjoint segments, the as-of rate of each ledger move, and strict conversion.

A rate row covers ``[valid_from, valid_to)`` (open when ``valid_to`` is
NULL); rows overlap, leave gaps and may be empty.  At any instant the rate
in force is the covering row with the latest ``valid_from``; its value is
the imported rate if non-zero, else the fixed rate if non-zero, else none,
with no fallback to an older row.  Cutting the history at every boundary
gives disjoint segments with one rate each, so a move finds its rate with
an equi join on the calendar month plus a range check, never a nested loop
over all rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import ntz
from millwright.operators.joins import broadcast_if_small
from millwright.functions.rows import live
from millwright.sources import read_table

DEFAULT_CURRENCY = "EUR"
DEFAULT_YEAR = 2026


def rate_value(imported: str = "imported_rate", fixed: str = "fixed_rate") -> F.Column:
    """Imported rate if non-zero, else fixed rate if non-zero, else NULL."""
    return F.coalesce(F.nullif(F.col(imported), F.lit(0)), F.nullif(F.col(fixed), F.lit(0)))


def segments(rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Disjoint ``[seg_from, seg_to)`` pieces of one currency's history with the rate in force.

    Pieces not covered by any row are left out.  The rate table is a small
    dimension (one row per currency and period), so the window over its
    boundaries and the range join to its rows stay tiny.
    """
    r = rates.filter(F.col("currency_id") == currency).select(
        "valid_from", "valid_to", rate_value().alias("rate")
    )
    bounds = (
        r.select(F.col("valid_from").alias("b"))
        .unionByName(r.select(F.col("valid_to").alias("b")))
        .filter(F.col("b").isNotNull())
        .distinct()
        .withColumn("currency_id", F.lit(currency))
    )
    pieces = bounds.withColumn("b_next", F.lead("b").over(Window.partitionBy("currency_id").orderBy("b")))
    covering = pieces.join(
        broadcast_if_small(r),
        (F.col("valid_from") <= F.col("b")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("b"))),
        "inner",
    )
    best = Window.partitionBy("b").orderBy(F.col("valid_from").desc(), F.col("rate").desc_nulls_last())
    return (
        covering.withColumn("rn", F.row_number().over(best))
        .filter(F.col("rn") == 1)
        .select(F.col("b").alias("seg_from"), F.col("b_next").alias("seg_to"), "rate")
    )


def monthly_segments(seg: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Segments clipped to ``[start, end)`` and repeated once per calendar month they touch."""
    first = F.trunc(F.to_date(F.greatest(F.col("seg_from"), ntz(start))), "month")
    last_instant = F.least(F.coalesce(F.col("seg_to"), ntz(end)), ntz(end)) - F.expr("INTERVAL 1 MICROSECOND")
    last = F.trunc(F.to_date(last_instant), "month")
    return (
        seg.filter((F.col("seg_from") < ntz(end)) & (F.col("seg_to").isNull() | (F.col("seg_to") > ntz(start))))
        .withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
        .select("month", "seg_from", "seg_to", "rate")
    )


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def moves_with_rate(
    ledger: DataFrame, rates: DataFrame, year: int = DEFAULT_YEAR, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Live ledger moves of ``year`` (copies kept) with net amount and the rate at their time."""
    start, end = year_bounds(year)
    moves = live(ledger).filter((F.col("time") >= ntz(start)) & (F.col("time") < ntz(end)))
    zero = F.lit(0).cast("decimal(18,4)")
    moves = moves.select(
        "id",
        "cost_center_id",
        "account_id",
        "time",
        (F.coalesce("debit_amount", zero) - F.coalesce("credit_amount", zero)).alias("amount"),
        F.trunc(F.to_date("time"), "month").alias("month"),
    )
    seg = broadcast_if_small(monthly_segments(segments(rates, currency), start, end))
    cond = (
        (moves["month"] == seg["month"])
        & (seg["seg_from"] <= moves["time"])
        & (seg["seg_to"].isNull() | (moves["time"] < seg["seg_to"]))
    )
    return moves.join(seg, cond, "left").select(
        moves["id"], "cost_center_id", "account_id", "time", "amount", seg["rate"]
    )


def converted_spend(with_rate: DataFrame) -> DataFrame:
    """Per (cost_center_id, account_id): moves, net spend, and spend converted at the move's rate.

    The converted total is withheld (NULL) when any non-zero move lacks a
    rate; those moves are counted.
    """
    nonzero = F.col("amount") != 0
    missing = nonzero & F.col("rate").isNull()
    agg = with_rate.groupBy("cost_center_id", "account_id").agg(
        F.count(F.lit(1)).alias("move_count"),
        F.sum("amount").cast("decimal(28,4)").alias("spent"),
        F.count_if(missing).alias("moves_without_rate"),
        F.sum(F.when(nonzero, F.col("amount") / F.col("rate"))).alias("converted"),
    )
    return agg.select(
        "cost_center_id",
        "account_id",
        "move_count",
        "spent",
        F.when(F.col("moves_without_rate") == 0, F.coalesce("converted", F.lit(0)))
        .cast("decimal(38,6)")
        .alias("spent_converted"),
        "moves_without_rate",
    )


# ---- reports over a table folder -------------------------------------------------------------


def rate_segments(spark: SparkSession, base: str, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """A currency's rate history cut into disjoint segments with the rate in force."""
    return segments(read_table(spark, base, "currency_rates"), currency)


def rate_as_of(spark: SparkSession, base: str, year: int = DEFAULT_YEAR, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Every live ledger move of a year with the exchange rate valid at its posting time."""
    df = moves_with_rate(read_table(spark, base, "ledger_moves"), read_table(spark, base, "currency_rates"), year, currency)
    return df.select(F.col("id").alias("move_id"), "time", "amount", "rate")


def strict_converted_spend(
    spark: SparkSession, base: str, year: int = DEFAULT_YEAR, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Net spend per cost centre and account, converted only when every move has a rate."""
    return converted_spend(
        moves_with_rate(read_table(spark, base, "ledger_moves"), read_table(spark, base, "currency_rates"), year, currency)
    )
