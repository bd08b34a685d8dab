"""Reports over attendance punches (ARRIVE / LEAVE, some of them tracked breaks)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions import elapsed_micros, first_of_month, localized, round_hours, strip_number_prefix
from millwright.sources import read_table

ARRIVE = "ARRIVE"
LEAVE = "LEAVE"


def first_and_last(punches: DataFrame) -> DataFrame:
    """Per (person_id, day): earliest ARRIVE and latest LEAVE (breaks count), and punch count."""
    return punches.groupBy("person_id", F.to_date("time").alias("day")).agg(
        F.min(F.when(F.col("type") == ARRIVE, F.col("time"))).alias("first_arrival"),
        F.max(F.when(F.col("type") == LEAVE, F.col("time"))).alias("last_leave"),
        F.count(F.lit(1)).alias("punch_count"),
    )


def person_labels(people: DataFrame, centers: DataFrame) -> DataFrame:
    """Per person: ``employee`` (last name, space, first name) and ``workplace``.

    The workplace is the cost centre's localised name (keys 2, 1, cs, else the
    raw JSON) without a leading number and white space.
    """
    names = centers.select(
        F.col("id").alias("cost_center_id"),
        strip_number_prefix(localized("name", ["2", "1", "cs"], raw_fallback=True)).alias("workplace"),
    )
    return people.select(
        F.col("id").alias("person_id"),
        F.concat(F.col("lastname"), F.lit(" "), F.col("firstname")).alias("employee"),
        "cost_center_id",
    ).join(names, "cost_center_id", "left").select("person_id", "employee", "workplace")


def attendance_days(punches: DataFrame, people: DataFrame, centers: DataFrame) -> DataFrame:
    """First arrival and last leave per known person and day, with name and workplace.

    Punches are aggregated before the join, so only one row per person and
    day meets the (small) people dimension.
    """
    days = first_and_last(punches.filter(F.col("person_id").isNotNull()))
    return days.join(person_labels(people, centers), "person_id", "inner").select(
        "person_id", "day", "employee", "workplace", "first_arrival", "last_leave"
    )


def repeated_punches(punches: DataFrame) -> DataFrame:
    """Punches stored more than once under different ids (same person, time, type and break flag)."""
    keys = ["person_id", "time", "type", "is_break"]
    groups = punches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("kept_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        *keys, "copies", "kept_id", F.slice("ids", 2, F.size("ids") - 1).alias("dropped_ids")
    )


def late_corrections(punches: DataFrame, lag: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per person and month: punches entered later than ``lag`` after their time, or edited."""
    lag_us = int(lag.total_seconds() * 1_000_000)
    delay = elapsed_micros("time", "created_at")
    flagged = (
        punches.select(
            "person_id",
            first_of_month("time").alias("month"),
            (delay > lag_us).alias("late"),
            (F.col("updated_at") > F.col("created_at")).alias("edited"),
            delay.alias("delay_us"),
        )
        .filter(F.col("late") | F.col("edited"))
    )
    return flagged.groupBy("person_id", "month").agg(
        F.count_if("late").alias("late_punches"),
        F.count_if("edited").alias("edited_punches"),
        round_hours(F.max(F.when(F.col("late"), F.col("delay_us")))).alias("max_delay_hours"),
    )


def daily_workers_estimate(punches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day, an estimate of the distinct people punching.

    An HLL sketch per day (lgConfigK 14: about 0.8 % standard error) is a
    fixed-size, mergeable state, so the cost does not grow with the number of
    punches per day and daily sketches could be rolled up further.  Small
    counts are held exactly by the sketch's coupon list.
    """
    return (
        punches.filter(F.col("time").isNotNull())
        .groupBy(F.to_date("time").alias("day"))
        .agg(F.hll_sketch_agg("person_id", lg_k).alias("sketch"))
        .select("day", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("workers"))
    )


# ---- reports over a table folder -------------------------------------------------------------


def daily_attendance(spark: SparkSession, base: str) -> DataFrame:
    """Per known person and day, earliest arrival and latest leave with name and workplace."""
    return attendance_days(
        read_table(spark, base, "attendance_records"),
        read_table(spark, base, "people"),
        read_table(spark, base, "cost_centers"),
    )


def duplicate_punches(spark: SparkSession, base: str) -> DataFrame:
    """Punches stored more than once under different ids, as double taps on a terminal."""
    return repeated_punches(read_table(spark, base, "attendance_records"))


def late_punch_corrections(spark: SparkSession, base: str, lag: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Punches entered or edited long after the moment they record, per person and month."""
    return late_corrections(read_table(spark, base, "attendance_records"), lag)


def approx_daily_workers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct people punching per day."""
    return daily_workers_estimate(read_table(spark, base, "attendance_records"))
