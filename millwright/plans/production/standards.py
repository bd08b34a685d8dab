"""Booked work against standard minutes.

``work_records`` carries, per booking, the worker minutes and the standard
(norm) minutes of the operation; the reports compare them per record, per
stage and month, and per sales order.  ``production_evidence`` carries the
entries of the shop floor, compared with the norm of their batch and stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions import elapsed_micros, first_of_month, ntz
from millwright.functions.time import minutes_to_micros, round_minutes
from millwright.functions.rows import live
from millwright.functions.text import localized
from millwright.plans.orders.attribution import attributed, machines
from millwright.sources import read_table

DEFAULT_AS_OF = dt.datetime(2027, 1, 1)
COMPANY_URL = "https://company.com"
STD = "effectiveness_standard_time_minutes"


def _round1(c: F.Column) -> F.Column:
    return F.round(c, 1).cast("decimal(18,1)")


def countable_records(work: DataFrame) -> DataFrame:
    """Live records with a person and batch, outside delivery bills."""
    return live(work).filter(
        F.col("person_id").isNotNull()
        & F.col("batch_id").isNotNull()
        & F.col("delivery_bill_id").isNull()
        & F.col("delivery_bill_package_id").isNull()
    )


def recent_records(work: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 100) -> DataFrame:
    """Countable records started in (as_of - days, as_of]."""
    since = as_of - dt.timedelta(days=days)
    return countable_records(work).filter((F.col("started_at") > ntz(since)) & (F.col("started_at") <= ntz(as_of)))


def variance(work: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 100) -> DataFrame:
    """Booked minutes against the record's standard minutes, 1 dp (difference taken before rounding)."""
    return recent_records(work, as_of, days).select(
        "id",
        "person_id",
        "batch_id",
        "started_at",
        "finished_at",
        _round1(F.col("worker_minutes")).alias("duration"),
        _round1(F.col(STD)).alias("norm"),
        _round1(F.col("worker_minutes") - F.col(STD)).alias("diff"),
    )


def stage_months(work: DataFrame) -> DataFrame:
    """Per stage and month: records, worker and standard minutes, and standard / worker as efficiency."""
    rows = live(work).filter(F.col("worker_minutes").isNotNull() & F.col(STD).isNotNull())
    agg = rows.groupBy("stage_id", first_of_month("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("worker_minutes").cast("decimal(28,4)").alias("worker_minutes"),
        F.sum(STD).cast("decimal(28,4)").alias("standard_minutes"),
    )
    return agg.withColumn(
        "efficiency",
        F.when(F.col("worker_minutes") != 0, F.col("standard_minutes").cast("double") / F.col("worker_minutes").cast("double")),
    )


def stage_quantiles(work: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of booked minutes per stage from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per stage and task
    (rank error about 1/accuracy), so a stage holding most records costs no
    more memory than a small one.
    """
    rows = live(work).filter(F.col("worker_minutes").isNotNull())
    agg = rows.groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("worker_minutes", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "stage_id",
        "records",
        F.col("q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("q")[1].cast("decimal(18,4)").alias("p90"),
    )


def minutes_model(
    work: DataFrame, split: dt.datetime = dt.datetime(2026, 9, 1), accuracy: int = 10_000, least_history: int = 30
) -> DataFrame:
    """Predict booked minutes of records from ``split`` on, learnt from the records before it.

    Booked minutes are about the standard minutes times a typical overrun, else the
    quantity times the minutes a piece takes.  Both are medians (sketches, robust to dirty
    bookings) taken per stage and operation, then per stage, then over all records, and
    the most specific one that is known is used; the last resort is the median of booked
    minutes.  Predictions are never below zero.  Scored records' minutes are not used.
    """
    minutes, std = F.col("worker_minutes").cast("double"), F.col(STD).cast("double")
    quantity = F.col("quantity").cast("double")
    history = live(work).filter(F.col("worker_minutes").isNotNull() & (F.col("started_at") < ntz(split))).select(
        "stage_id",
        "workflow_operation_id",
        minutes.alias("minutes"),
        F.when(std > 0, minutes / std).alias("overrun"),
        F.when(quantity > 0, minutes / quantity).alias("piece"),
    )

    def medians(level: str) -> list[F.Column]:
        return [F.percentile_approx(c, 0.5, accuracy).alias(f"{level}_{c}") for c in ("overrun", "piece", "minutes")]

    operation = history.filter(F.col("workflow_operation_id").isNotNull()).groupBy("stage_id", "workflow_operation_id").agg(
        *medians("operation"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") >= least_history)
    stage = history.groupBy("stage_id").agg(*medians("stage"))
    scored = live(work).filter(F.col("started_at") >= ntz(split)).select(
        "id", "stage_id", "workflow_operation_id", "quantity", STD
    )
    # The overall medians are one row; broadcasting it is one row per task.
    joined = (
        scored.join(operation, ["stage_id", "workflow_operation_id"], "left")
        .join(stage, "stage_id", "left")
        .crossJoin(F.broadcast(history.agg(*medians("all"))))
    )

    def known(name: str) -> F.Column:
        return F.coalesce(*[F.col(f"{level}_{name}") for level in ("operation", "stage", "all")])

    predicted = F.coalesce(
        F.when(std > 0, std * known("overrun")), F.when(quantity > 0, quantity * known("piece")), known("minutes")
    )
    return joined.select("id", F.greatest(predicted, F.lit(0.0)).alias("predicted_minutes"))


def workplaces(enum_values: DataFrame) -> DataFrame:
    """``stage_id, place``: the name of each production stage's group, else its shortcut."""
    return enum_values.filter(F.col("enum_id") == "stage").select(
        F.col("id").alias("stage_id"), F.coalesce(localized("label", ["2", "cz"]), F.col("code")).alias("place")
    )


def evidence_variance(
    people: DataFrame,
    evidence: DataFrame,
    batches: DataFrame,
    goods: DataFrame,
    enum_values: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    base_url: str = COMPANY_URL,
    other_label: str = labels.OTHER_WORKPLACE,
) -> DataFrame:
    """Per work entry of the last ``days``: elapsed minutes against the batch-stage norm.

    The norm is the sum of standard minutes of the whole (batch, stage) history, given to
    every entry with a positive count (0 otherwise); entries without a batch or stage form
    pairs of their own.  Only the history of pairs with recent entries is summed.  Elapsed
    time runs to the end, or to ``as_of`` while unfinished.
    """
    entries = live(evidence).filter(F.col("type") == "WORK")
    since = as_of - dt.timedelta(days=days)
    recent = entries.filter((F.col("started_at") > ntz(since)) & (F.col("started_at") <= ntz(as_of)))
    zero = F.lit(0).cast("decimal(28,4)")
    pairs = recent.select(F.col("batch_id").alias("norm_batch"), F.col("stage_id").alias("norm_stage")).distinct()
    same_pair = F.col("batch_id").eqNullSafe(F.col("norm_batch")) & F.col("stage_id").eqNullSafe(F.col("norm_stage"))
    norms = (
        entries.select("batch_id", "stage_id", "standard_time_minutes")
        .join(pairs, same_pair, "left_semi")
        .groupBy(F.col("batch_id").alias("norm_batch"), F.col("stage_id").alias("norm_stage"))
        .agg(F.coalesce(F.sum("standard_time_minutes").cast("decimal(28,4)"), zero).alias("stage_norm"))
    )
    elapsed = elapsed_micros("started_at", F.coalesce(F.col("finished_at"), ntz(as_of)))
    norm = F.when(F.col("count") > 0, F.col("stage_norm")).otherwise(zero)
    names = people.select(
        F.col("id").alias("person_id"), F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name")
    )
    made = batches.select(F.col("id").alias("batch_id"), "number", "goods_id", F.col("finished_at").alias("batch_end_time"))
    items = goods.select(
        F.col("id").alias("goods_id"), "code", localized("name", ["2", "cz", "1"], raw_fallback=True).alias("goods_name")
    )
    text = [F.coalesce(c, F.lit("")) for c in ("number", "code", "goods_name")]
    return (
        recent.join(norms, same_pair, "left")
        .join(names, "person_id", "left")
        .join(made, "batch_id", "left")
        .join(items, "goods_id", "left")
        .join(workplaces(enum_values), "stage_id", "left")
        .select(
            F.col("id").alias("evidence_id"),
            "first_name",
            "last_name",
            F.col("started_at").alias("start_time"),
            F.col("finished_at").alias("end_time"),
            "batch_end_time",
            round_minutes(elapsed).alias("duration"),
            _round1(norm).alias("norm_time"),
            F.coalesce("place", F.lit(other_label)).alias("workplace"),
            F.col("count").alias("quantity"),
            F.concat_ws(" ", *text).alias("batch_label"),
            F.concat(F.lit(f"{base_url}/ui/batch/"), text[0]).alias("batch_url"),
            round_minutes(elapsed - minutes_to_micros(norm)).alias("diff_time"),
        )
        .orderBy(F.col("start_time").desc())
    )


def record_attribution(
    records: DataFrame,
    links: DataFrame,
    orders: DataFrame,
    batches: DataFrame,
    people: DataFrame,
    enum_values: DataFrame,
    base_url: str = COMPANY_URL,
) -> DataFrame:
    """Per work record: booked against standard minutes, with its batch's sales order and machine.

    ``links`` names one order a batch, as :func:`millwright.plans.orders.attribution.attribute_batches` returns.
    """
    names = people.select(
        F.col("id").alias("person_id"), F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name")
    )
    info = batches.select(F.col("id").alias("batch_id"), "number", F.col("finished_at").alias("batch_end_time"))
    return (
        records.join(names, "person_id", "left")
        .join(info, "batch_id", "left")
        .join(links, "batch_id", "left")
        .join(machines(orders), "sales_order_id", "left")
        .join(workplaces(enum_values), "stage_id", "left")
        .select(
            "id",
            "last_name",
            "first_name",
            F.coalesce("place", F.lit(labels.OTHER_WORKPLACE)).alias("workplace"),
            "sales_order_id",
            "machine_type",
            "serial_number",
            "assignment_type",
            "assignment_depth",
            "assignment_days_difference",
            "linked_batch_id",
            F.col("started_at").alias("start_time"),
            F.col("finished_at").alias("end_time"),
            "batch_end_time",
            _round1(F.col("worker_minutes")).alias("duration"),
            _round1(F.col(STD)).alias("norm_time"),
            _round1(F.col("worker_minutes") - F.col(STD)).alias("diff_time"),
            "quantity",
            F.concat(F.lit(f"{base_url}/ui/batch/"), F.coalesce("number", F.lit(""))).alias("batch_url"),
            F.col("number").alias("batch_label"),
        )
        .orderBy(F.col("start_time").desc())
    )


def order_labour(work: DataFrame, links: DataFrame, orders: DataFrame) -> DataFrame:
    """Booked and standard minutes of each sales order over all its batches; unattributed records form one row."""
    zero = F.lit(0).cast("decimal(28,4)")
    return (
        countable_records(work)
        .join(links.select("batch_id", "sales_order_id"), "batch_id", "left")
        .groupBy("sales_order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("person_id").alias("people"),
            F.coalesce(F.sum("worker_minutes").cast("decimal(28,4)"), zero).alias("worker_minutes"),
            F.coalesce(F.sum(STD).cast("decimal(28,4)"), zero).alias("standard_minutes"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .join(machines(orders), "sales_order_id", "left")
        .select(
            "sales_order_id", "machine_type", "serial_number", "records", "batches", "people",
            "worker_minutes", "standard_minutes", "first_started_at", "last_started_at",
        )
    )


# ---- reports over a table folder -------------------------------------------------------------


def record_variance(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 100) -> DataFrame:
    """Recent live work records: booked worker minutes against standard minutes."""
    return variance(read_table(spark, base, "work_records"), as_of, days)


def stage_month_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per stage and month, booked against standard minutes as an efficiency ratio."""
    return stage_months(read_table(spark, base, "work_records"))


def approx_stage_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 90th percentile of booked minutes per stage."""
    return stage_quantiles(read_table(spark, base, "work_records"))


def work_minutes_model(spark: SparkSession, base: str) -> DataFrame:
    """Booked worker minutes predicted for recent records from earlier ones."""
    return minutes_model(read_table(spark, base, "work_records"))


def time_vs_standard(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per production entry of the last 30 days, elapsed minutes against its batch-stage norm."""
    tables = ("people", "production_evidence", "batches", "goods", "enum_values")
    return evidence_variance(*[read_table(spark, base, t) for t in tables], as_of=as_of)


def time_vs_standard_by_order(
    spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, links: DataFrame | None = None
) -> DataFrame:
    """Per work record of the last 100 days, booked against standard minutes, tied to a sales order."""
    records = recent_records(read_table(spark, base, "work_records"), as_of)
    links = attributed(spark, base, records.select(F.col("batch_id").alias("seed_id")), links)
    tables = ("sales_orders", "batches", "people", "enum_values")
    return record_attribution(records, links, *[read_table(spark, base, t) for t in tables])


def sales_order_labour(spark: SparkSession, base: str, links: DataFrame | None = None) -> DataFrame:
    """Booked and standard labour minutes of every sales order over its whole history, with the machine built."""
    work = read_table(spark, base, "work_records")
    seeds = countable_records(work).select(F.col("batch_id").alias("seed_id"))
    # Only ids of known batches are attributed: a record may name a missing one.
    known = read_table(spark, base, "batches").select(F.col("id").alias("seed_id"))
    links = attributed(spark, base, known.join(seeds, "seed_id", "left_semi"), links)
    return order_labour(work, links, read_table(spark, base, "sales_orders"))
