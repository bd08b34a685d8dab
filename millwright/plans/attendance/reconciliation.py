"""Reconcile clocked attendance with booked work, and score unusual punch days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions import day_at, elapsed_micros
from millwright.functions.time import MICROS_PER_HOUR, hours_to_micros, round_hours
from millwright.plans.attendance.punches import LEAVE, first_and_last, person_labels
from millwright.plans.attendance.work import DAY_START_HOUR, activity_hours, net_hours_column, work_day_measures
from millwright.sources import read_table

DEFAULT_SHIFT_HOURS = 8
BREAK_HOURS = "0.5"


def reconcile(
    punches: DataFrame,
    work: DataFrame,
    activities: DataFrame,
    people: DataFrame,
    centers: DataFrame,
    day_start_hour: int = DAY_START_HOUR,
    break_hours: str = BREAK_HOURS,
    default_shift_hours: int = DEFAULT_SHIFT_HOURS,
    status_labels: Mapping[str, str] = labels.ATTENDANCE_STATUS,
) -> DataFrame:
    """One row per known person and day with punches or live work.

    Attendance days (earliest ARRIVE, latest LEAVE) are fully joined with
    work days.  A missing leave after an arrival becomes the last work-record
    creation time, else arrival plus the default shift.  Attendance hours run
    from the later of arrival and 06:00 to the leave, less the break, never
    negative; 0 when unknown.  Non-production hours equal to the net work
    hours are taken as the same time booked twice and zeroed.  The status
    flags days with hours but no arrival.  People without a first or last
    name are left out.  Every input is aggregated to (person_id, day) before
    the joins, which then all run on that key.
    """
    known = people.select(F.col("id").alias("person_id"))
    att = first_and_last(punches.filter(F.col("person_id").isNotNull())).join(known, "person_id", "left_semi")
    wrk = work_day_measures(work, day_start_hour).join(known, "person_id", "left_semi")
    wrk = wrk.select(
        "person_id", "day", "first_work_at", "last_created_at", "work_record_count", net_hours_column().alias("net")
    )
    act = activity_hours(activities, day_start_hour).withColumnRenamed("hours", "activity")
    days = (
        att.join(wrk, ["person_id", "day"], "full")
        .join(act, ["person_id", "day"], "left")
        .join(person_labels(people, centers), "person_id", "left")
    )

    arrived = F.col("first_arrival")
    left = (
        F.when(F.col("last_leave").isNotNull(), F.col("last_leave"))
        .when(arrived.isNotNull() & F.col("last_created_at").isNotNull(), F.col("last_created_at"))
        .otherwise(arrived + F.make_dt_interval(F.lit(0), F.lit(default_shift_hours)))
    )
    counted_from = F.greatest(arrived, day_at("day", day_start_hour))
    zero2 = F.lit(0).cast("decimal(18,2)")
    net = F.coalesce(F.col("net"), zero2)
    activity_raw = F.coalesce(F.col("activity"), zero2)
    nonprod = F.when(net == activity_raw, zero2).otherwise(activity_raw)
    break_us = int(float(break_hours) * MICROS_PER_HOUR)
    gross_us = elapsed_micros(counted_from, F.col("left_at"))
    attended_us = F.coalesce(F.greatest(gross_us - F.lit(break_us), F.lit(0)), F.lit(0))
    status = (
        F.when(arrived.isNotNull() & F.col("left_at").isNull(), F.lit(status_labels["missing_leave"]))
        .when(arrived.isNull() & ((F.col("net_hours") > 0) | (F.col("nonprod") > 0)),
              F.lit(status_labels["missing_attendance"]))
        .otherwise(F.lit(status_labels["ok"]))
    )
    return (
        days.filter(F.col("employee").isNotNull())
        .withColumn("left_at", left)
        .withColumn("net_hours", net)
        .withColumn("nonprod", nonprod)
        .select(
            "person_id",
            "day",
            "employee",
            "workplace",
            status.alias("attendance_status"),
            arrived.alias("arrived_at"),
            "left_at",
            "first_work_at",
            F.col("last_created_at").alias("last_work_at"),
            F.coalesce("work_record_count", F.lit(0)).cast("bigint").alias("work_record_count"),
            round_hours(attended_us).alias("attendance_hours"),
            F.col("net_hours").alias("net_work_hours"),
            F.col("nonprod").alias("non_production_hours"),
            round_hours(hours_to_micros(F.col("net_hours") + F.col("nonprod")) - attended_us).alias("difference_hours"),
        )
        .orderBy(F.col("day").desc(), F.col("employee").asc_nulls_last(), "person_id")
    )


def punch_day_scores(punches: DataFrame, people: DataFrame, min_days: int = 5) -> DataFrame:
    """Score each person-day of punches against that person's own habits.

    Features per day: punches, tracked breaks, first and last punch hour,
    punches entered a day or more late or edited.  Each feature becomes a
    z-score against the person's mean and standard deviation over all their
    days (the deviation floored so steady habits do not blow up the score);
    the day's score is the sum of the absolute z-scores.  People with fewer
    than ``min_days`` days are scored against everybody's figures instead.
    Per-person statistics are one aggregate row per person, joined back on
    person_id.
    """
    hour = F.hour("time") + F.minute("time") / 60.0
    late = (elapsed_micros("time", "created_at") > 86_400_000_000) | (F.col("updated_at") > F.col("created_at"))
    daily = (
        punches.filter(F.col("person_id").isNotNull() & F.col("time").isNotNull())
        .join(people.select(F.col("id").alias("person_id")), "person_id", "left_semi")
        .groupBy("person_id", F.to_date("time").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("punches"),
            F.count_if(F.col("is_break") == F.lit(True)).cast("double").alias("breaks"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            F.count_if(F.coalesce(late, F.lit(False))).cast("double").alias("late_corrections"),
            F.count_if((F.col("type") == LEAVE) & (F.col("is_break") == F.lit(True))).cast("double").alias("break_leaves"),
        )
    )
    features = ["punches", "breaks", "first_hour", "last_hour", "late_corrections"]
    floors = {"punches": 1.0, "breaks": 1.0, "first_hour": 0.5, "last_hour": 0.5, "late_corrections": 0.5}
    per_person = daily.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(f).alias(f"{f}_mean") for f in features],
        *[F.stddev_pop(f).alias(f"{f}_sd") for f in features],
    )
    overall = daily.agg(
        *[F.avg(f).alias(f"{f}_all_mean") for f in features],
        *[F.stddev_pop(f).alias(f"{f}_all_sd") for f in features],
    ).withColumn("one", F.lit(1))
    # ``overall`` is a single row: broadcasting it costs one row per task.
    scored = (
        daily.join(per_person, "person_id", "left")
        .withColumn("one", F.lit(1))
        .join(F.broadcast(overall), "one")
    )
    own = F.col("days") >= min_days
    zs = []
    for f in features:
        mean = F.when(own, F.col(f"{f}_mean")).otherwise(F.col(f"{f}_all_mean"))
        sd = F.greatest(F.when(own, F.col(f"{f}_sd")).otherwise(F.col(f"{f}_all_sd")), F.lit(floors[f]))
        zs.append(F.abs((F.col(f) - mean) / sd).alias(f"z_{f}"))
    scored = scored.select("person_id", "day", *features, *zs)
    total = sum((F.coalesce(F.col(f"z_{f}"), F.lit(0.0)) for f in features), F.lit(0.0))
    reasons = F.array_compact(
        F.array(*[F.when(F.col(f"z_{f}") >= 3, F.lit(f)) for f in features])
    )
    return scored.select(
        "person_id",
        "day",
        F.col("punches").cast("bigint").alias("punches"),
        F.col("breaks").cast("bigint").alias("breaks"),
        F.round("first_hour", 2).alias("first_hour"),
        F.round("last_hour", 2).alias("last_hour"),
        F.col("late_corrections").cast("bigint").alias("late_corrections"),
        F.round(total, 3).alias("score"),
        F.array_join(reasons, ", ").alias("unusual"),
    )


# ---- reports over a table folder -------------------------------------------------------------


def attendance_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per person and day, clocked attendance hours against booked work and activity hours."""
    return reconcile(
        read_table(spark, base, "attendance_records"),
        read_table(spark, base, "work_records"),
        read_table(spark, base, "activities"),
        read_table(spark, base, "people"),
        read_table(spark, base, "cost_centers"),
    )


def punch_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each person-day of punches scored for unusual hours, breaks and late corrections."""
    return punch_day_scores(read_table(spark, base, "attendance_records"), read_table(spark, base, "people"))


__all__ = ["reconcile", "punch_day_scores", "attendance_reconciliation", "punch_anomaly_scores"]
