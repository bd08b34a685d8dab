"""Overtime requests joined with their batch's supply closure, orders, serials and attendance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions import blank_to_null, elapsed_micros, ntz
from millwright.functions.text import json_text
from millwright.plans.overtime.requests import (
    DEFAULT_AS_OF,
    actual_times,
    break_days,
    overtime_requests_of,
    resolve_batches,
)
from millwright.plans.supply.graphs import closure
from millwright.session import cut_lineage
from millwright.sources import read_table

DEFAULT_BASE_URL = "https://erp.example.com"
DISPLAY_TIME = "dd.MM.yyyy HH:mm"


def request_closure(requests: DataFrame, batches: DataFrame, matches: DataFrame) -> DataFrame:
    """Supply closure of every batch resolved from an overtime request (``seed_id, supply_id``)."""
    seeds = resolve_batches(requests, batches).select(F.col("batch_id").alias("seed_id")).filter(
        F.col("seed_id").isNotNull()
    ).distinct()
    return closure(seeds, matches)


def demand_links(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Sales-order demands the closure's supplies end in, per seed (distinct)."""
    ends = matches.filter(
        (F.col("is_batch") == F.lit(True)) & F.col("using_supply_id").isNull() & F.col("demand_id").isNotNull()
    ).select(F.col("used_supply_id").alias("supply_id"), "demand_id")
    return pairs.join(ends, "supply_id").select("seed_id", "demand_id").distinct()


def closure_serials(pairs: DataFrame, batches: DataFrame) -> DataFrame:
    """Sorted distinct machine serials of every batch in each seed's closure."""
    serials = batches.select(F.col("id").alias("supply_id"), F.explode("serial_numbers").alias("serial")).select(
        "supply_id", blank_to_null("serial").alias("serial")
    ).filter(F.col("serial").isNotNull())
    per_seed = pairs.join(serials, "supply_id").groupBy("seed_id").agg(F.array_sort(F.collect_set("serial")).alias("s"))
    return per_seed.select(
        "seed_id", F.array_join("s", ", ").alias("serials"), F.size("s").cast("int").alias("serial_count")
    )


def order_items(orders: DataFrame) -> DataFrame:
    """``item_id, sales_order_id, deleted`` of every item of every order."""
    return (
        orders.select(F.col("id").alias("sales_order_id"), F.explode("items").alias("item"))
        .select(F.col("item.id").alias("item_id"), "sales_order_id", F.col("item.deleted").alias("deleted"))
        .filter(F.col("item_id").isNotNull())
    )


def closure_orders(pairs: DataFrame, batches: DataFrame, matches: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders behind each seed's supply closure (``seed_id, supply_id``): planned ones, else direct ones."""
    items = order_items(orders).select("item_id", "sales_order_id").distinct()
    planned = (
        demand_links(pairs, matches)
        .join(items.withColumnRenamed("item_id", "demand_id"), "demand_id")
        .select("seed_id", "sales_order_id")
        .distinct()
    )
    b = batches.select(F.col("id").alias("supply_id"), "sales_order_item_id", "consuming_sales_order_ids")
    named = b.join(items.withColumnRenamed("item_id", "sales_order_item_id"), "sales_order_item_id").select(
        "supply_id", "sales_order_id"
    ).unionByName(b.select("supply_id", F.explode("consuming_sales_order_ids").alias("sales_order_id")))
    direct = (
        pairs.join(named.distinct(), "supply_id")
        .join(orders.select(F.col("id").alias("sales_order_id")), "sales_order_id", "left_semi")
        .select("seed_id", "sales_order_id")
        .distinct()
        .join(planned.select("seed_id").distinct(), "seed_id", "left_anti")
    )
    return planned.withColumn("source", F.lit("planned")).unionByName(direct.withColumn("source", F.lit("direct")))


def order_summary(links: DataFrame) -> DataFrame:
    """Per seed, its sales orders as text in numeric order, and the order if there is just one."""
    lists = links.groupBy("seed_id").agg(F.array_sort(F.collect_set("sales_order_id")).alias("orders"))
    return lists.select(
        "seed_id",
        F.array_join(F.transform("orders", lambda x: x.cast("string")), ", ").alias("sales_orders"),
        F.when(F.size("orders") == 1, F.element_at("orders", 1)).alias("single_order"),
    )


def linked_serials(pairs: DataFrame, links: DataFrame, batches: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seed, serials of its closure's batches and machine numbers of its sales orders, as sorted text."""
    numbers = orders.select(F.col("id").alias("sales_order_id"), json_text("free_attributes", "MACHINE_NO").alias("serial"))
    of_batches = batches.select(F.col("id").alias("supply_id"), F.explode("serial_numbers").alias("serial"))
    both = links.join(numbers, "sales_order_id").select("seed_id", "serial").unionByName(
        pairs.join(of_batches, "supply_id").select("seed_id", "serial")
    )
    return (
        both.select("seed_id", blank_to_null("serial").alias("serial"))
        .groupBy("seed_id")
        .agg(F.array_join(F.array_sort(F.collect_set("serial")), ", ").alias("serials"))
        .filter(F.col("serials") != "")
    )


def reason_labels(enum_values: DataFrame) -> DataFrame:
    """``reason_code, reason_label`` of the overtime reasons that have a label."""
    label = F.coalesce(*[F.nullif(json_text("label", language), F.lit("")) for language in ("2", "cs")])
    return (
        enum_values.filter((F.col("enum_id") == "overtime_reason") & label.isNotNull())
        .groupBy(F.col("code").alias("reason_code"))
        .agg(F.min_by(label, "id").alias("reason_label"))
    )


def request_details(
    requests: DataFrame,
    punches: DataFrame,
    batches: DataFrame,
    matches: DataFrame,
    people: DataFrame,
    sales_orders: DataFrame,
    enum_values: DataFrame,
    as_of: dt.datetime,
    base_url: str,
    closure: DataFrame | None = None,
    actual: DataFrame | None = None,
) -> DataFrame:
    """Everything both overtime reports show, one row per request.

    ``closure`` and ``actual`` take what :func:`request_closure` and :func:`actual_times`
    return, where that is already known.
    """
    resolved = resolve_batches(requests, batches)
    pairs = request_closure(requests, batches, matches) if closure is None else closure
    links = cut_lineage(closure_orders(pairs, batches, matches, sales_orders), as_table=True)
    orders = order_summary(links).withColumnRenamed("seed_id", "batch_id")
    serials = linked_serials(pairs, links, batches, sales_orders).withColumnRenamed("seed_id", "batch_id")
    actual = actual_times(requests, punches, as_of) if actual is None else actual
    names = people.select(F.col("id").alias("person_id"), F.col("firstname").alias("first_name"),
                          F.col("lastname").alias("last_name"))
    return (
        resolved.join(actual.select("request_id", "actual_from", "actual_to"), "request_id", "left")
        .join(names, "person_id", "left")
        .join(orders, "batch_id", "left")
        .join(serials, "batch_id", "left")
        .join(reason_labels(enum_values), F.col("reason") == F.col("reason_code"), "left")
        .withColumn("reason", F.coalesce("reason_label", "reason"))
        .select(
            "*",
            F.when(F.col("batch_id").isNotNull(), F.concat(F.lit(f"{base_url}/ui/batch/"), F.col("batch_id").cast("string")))
            .alias("batch_url"),
            F.coalesce("serials", blank_to_null("machine_serial_number")).alias("machine_serials"),
            F.when(
                F.col("single_order").isNotNull(),
                F.concat(F.lit(f"{base_url}/ui/sales-order/"), F.col("single_order").cast("string")),
            ).alias("sales_order_url"),
        )
    )


def display_requests(details: DataFrame) -> DataFrame:
    """Overtime requests as display text (times as dd.MM.yyyy HH:mm), undated ones first, then the newest."""
    def fmt(c: str) -> F.Column:
        return F.date_format(c, DISPLAY_TIME)

    return details.orderBy(F.col("created_at").desc_nulls_first(), F.col("request_id").desc()).select(
        F.col("request_id").cast("string").alias("process_id"),
        "ordered_by",
        "first_name",
        "last_name",
        fmt("planned_from").alias("planned_from"),
        fmt("planned_to").alias("planned_to"),
        fmt("actual_from").alias("actual_from"),
        fmt("actual_to").alias("actual_to"),
        "batch_number",
        "batch_id",
        "batch_url",
        "machine_serials",
        "sales_orders",
        "sales_order_url",
        "reason",
    )


def _hours(minutes: F.Column) -> F.Column:
    """Whole minutes as hours, rounded half away from zero to 2 decimals."""
    return F.round(minutes.cast("decimal(20,0)") / F.lit(60), 2).cast("decimal(18,2)")


def net_hours(
    details: DataFrame, breaks: DataFrame, status_labels: Mapping[str, str] = labels.OVERTIME_STATUS
) -> DataFrame:
    """Overtime requests with typed times, the day's tracked break hours, net hours and a check status.

    Overtime minutes are whole minutes from actual start to actual end; the
    whole day's break minutes (of the planned start's day) are deducted.
    Both hour figures are withheld when a break lacks its return.
    """
    b = breaks.select("person_id", F.col("day").alias("start_day"), "break_minutes", "missing_return")
    d = details.withColumn("start_day", F.to_date("planned_from")).join(b, ["person_id", "start_day"], "left")
    overtime_us = F.when(F.col("actual_to") >= F.col("actual_from"), elapsed_micros("actual_from", "actual_to"))
    total_min = ((overtime_us - F.pmod(overtime_us, F.lit(60_000_000))) / F.lit(60_000_000)).cast("bigint")
    brk = F.coalesce("break_minutes", F.lit(0))
    missing = F.coalesce("missing_return", F.lit(False))
    d = d.withColumn("total_min", total_min).withColumn("brk", brk).withColumn("missing", missing)
    status = (
        F.when(F.col("missing"), F.lit(status_labels["missing_return"]))
        .when(F.col("total_min").isNull(), F.lit(status_labels["missing_leave"]))
        .when(F.col("brk") > F.col("total_min"), F.lit(status_labels["breaks_exceed"]))
        .otherwise(F.lit(status_labels["ok"]))
    )
    return d.orderBy(F.col("created_at").desc_nulls_first(), F.col("request_id").desc()).select(
        F.col("request_id").cast("string").alias("process_id"),
        "ordered_by",
        "first_name",
        "last_name",
        "planned_from",
        "planned_to",
        "actual_from",
        "actual_to",
        F.when(F.col("planned_from").isNotNull() & ~F.col("missing"), _hours(F.col("brk"))).alias("break_hours"),
        F.when(F.col("total_min").isNotNull() & ~F.col("missing"),
               _hours(F.greatest(F.col("total_min") - F.col("brk"), F.lit(0)))).alias("net_overtime_hours"),
        status.alias("attendance_check"),
        "batch_number",
        "batch_id",
        "batch_url",
        "machine_serials",
        "sales_orders",
        "sales_order_url",
        "reason",
    )


def leave_risk(
    requests: DataFrame,
    punches: DataFrame,
    new_from: dt.datetime = dt.datetime(2026, 10, 1),
    as_of: dt.datetime = DEFAULT_AS_OF,
    prior_weight: float = 5.0,
) -> DataFrame:
    """Chance that no real leave gets recorded for each new overtime request.

    Requests planned before ``new_from`` are history: each either found a
    real leave or not (see :func:`actual_times`); requests without an end, or with none
    after their start, say nothing about it and are left out.  A person's risk is their
    share of requests without a leave, shrunk towards everybody's share with
    the weight of ``prior_weight`` requests (a beta prior), so people with
    little history get the common rate.  Requests planned from ``new_from``
    on are scored.  Everything is aggregated per person and joined back.
    """
    outcome = actual_times(requests, punches, as_of)
    past = outcome.filter(F.col("planned_from") < ntz(new_from)).join(
        requests.filter(F.col("planned_to") > F.col("planned_from")).select("request_id", "person_id"), "request_id"
    )
    missed = F.col("actual_to").isNull()
    per_person = past.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("history_requests"), F.count_if(missed).alias("history_missing")
    )
    overall = past.agg((F.count_if(missed) / F.count(F.lit(1))).alias("base_rate")).withColumn("one", F.lit(1))
    new = requests.filter(F.col("planned_from") >= ntz(new_from)).select(
        "request_id", "person_id", "planned_from", "planned_to"
    )
    scored = (
        new.join(per_person, "person_id", "left")
        .withColumn("one", F.lit(1))
        .join(F.broadcast(overall), "one")
    )
    n = F.coalesce("history_requests", F.lit(0))
    k = F.coalesce("history_missing", F.lit(0))
    base = F.coalesce("base_rate", F.lit(0.5))
    risk = (k + F.lit(prior_weight) * base) / (n + F.lit(prior_weight))
    return scored.select(
        "request_id",
        "person_id",
        "planned_from",
        "planned_to",
        n.alias("history_requests"),
        k.alias("history_missing"),
        F.round(risk.cast("double"), 4).alias("risk"),
    )


# ---- reports over a table folder -------------------------------------------------------------


def known_closure(spark: SparkSession, base: str, closure: DataFrame | None) -> DataFrame:
    """``closure`` where it is given, else the result of :func:`supply_closure`."""
    return supply_closure(spark, base) if closure is None else closure


def _details(
    spark: SparkSession, base: str, as_of: dt.datetime, base_url: str, closure: DataFrame | None, actual: DataFrame | None
) -> DataFrame:
    return request_details(
        overtime_requests_of(read_table(spark, base, "process_executions")),
        read_table(spark, base, "attendance_records"),
        read_table(spark, base, "batches"),
        read_table(spark, base, "supply_demand_matches"),
        read_table(spark, base, "people"),
        read_table(spark, base, "sales_orders"),
        read_table(spark, base, "enum_values"),
        as_of,
        base_url,
        closure,
        actual,
    )


def overtime_requests(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    base_url: str = DEFAULT_BASE_URL,
    closure: DataFrame | None = None,
    actual: DataFrame | None = None,
) -> DataFrame:
    """One display row per overtime request: times, batch, linked orders, serials and reason."""
    return display_requests(_details(spark, base, as_of, base_url, closure, actual))


def overtime_net_hours(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    base_url: str = DEFAULT_BASE_URL,
    closure: DataFrame | None = None,
    actual: DataFrame | None = None,
    breaks: DataFrame | None = None,
) -> DataFrame:
    """Overtime requests with typed times, break hours, net overtime hours and a check status."""
    if breaks is None:
        breaks = break_days(read_table(spark, base, "attendance_records"), as_of)
    return net_hours(_details(spark, base, as_of, base_url, closure, actual), breaks)


def supply_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every supply downstream of each batch named by an overtime request."""
    return request_closure(
        overtime_requests_of(read_table(spark, base, "process_executions")),
        read_table(spark, base, "batches"),
        read_table(spark, base, "supply_demand_matches"),
    )


def planned_demand_links(spark: SparkSession, base: str, closure: DataFrame | None = None) -> DataFrame:
    """Sales-order demands each overtime batch's downstream supplies end in."""
    return demand_links(known_closure(spark, base, closure), read_table(spark, base, "supply_demand_matches"))


def reached_machine_serials(spark: SparkSession, base: str, closure: DataFrame | None = None) -> DataFrame:
    """Sorted distinct machine serials of the batches downstream of each overtime batch."""
    return closure_serials(known_closure(spark, base, closure), read_table(spark, base, "batches"))


def overtime_leave_risk(spark: SparkSession, base: str) -> DataFrame:
    """For each new overtime request, the chance that no real leave will be recorded."""
    return leave_risk(
        overtime_requests_of(read_table(spark, base, "process_executions")), read_table(spark, base, "attendance_records")
    )
