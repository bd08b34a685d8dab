"""Which sales order a production batch serves.

A batch can point at a sales order in six ways, tried in this order: its own order
item; an item of a batch it went into, repaired or descends from; a consuming order of
one of those; a demand the planner's supply matches end in; the plan number of a product
its goods are built into; and, failing all, the order of the batch nearest in routing
and creation time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions.rows import live
from millwright.functions.text import json_text
from millwright.functions.time import epoch_micros, round_units
from millwright.operators.graph import nearest, reach, reach_of_all
from millwright.plans.overtime.reports import closure_orders, known_closure, order_items
from millwright.plans.supply.graphs import nearest_demand
from millwright.session import cut_lineage
from millwright.sources import read_table

MICROS_PER_DAY = 86_400_000_000


def live_order_items(orders: DataFrame) -> DataFrame:
    """``item_id, sales_order_id`` of the items that are not deleted (an unknown flag does not pass)."""
    return live(order_items(orders)).select("item_id", "sales_order_id").distinct()


def machines(orders: DataFrame) -> DataFrame:
    """Machine type and serial number of each order; absent, null and empty texts pass on to the next choice."""

    def first_text(*choices: F.Column) -> F.Column:
        return F.coalesce(*[F.nullif(c, F.lit("")) for c in choices])

    attributes = "free_attributes"
    return orders.select(
        F.col("id").alias("sales_order_id"),
        first_text(json_text(attributes, "MACHINE_TYPE_TEXT"), json_text(attributes, "JIRA_MACHINE_TYPE")).alias(
            "machine_type"
        ),
        first_text(F.col("serial_number"), json_text(attributes, "MACHINE_NO")).alias("serial_number"),
    )


def lineage_edges(batches: DataFrame, evidence: DataFrame) -> DataFrame:
    """From each batch to those it was used in or repaired, and to its repairing and root batch."""
    moved = evidence.filter(
        ((F.col("type") == "USE") & (F.col("deleted") == F.lit(False))) | (F.col("type") == "REPAIR")
    ).select(F.col("batch_id").alias("src"), F.col("target_batch_id").alias("dst"))
    own = batches.select(F.col("id").alias("src"), F.explode(F.array("repairing_batch_id", "root_batch_id")).alias("dst"))
    return moved.unionByName(own)


def lineage_orders(
    seeds: DataFrame, batches: DataFrame, evidence: DataFrame, orders: DataFrame, max_depth: int = 20
) -> DataFrame:
    """Orders named by each seed batch (``seed_id``) or by a batch up to ``max_depth`` steps along its lineage.

    Priority 1 is the seed's own order item, 2 an item of a related batch, 3 a consuming
    order of either.  A consuming order is listed even when the order itself is missing.
    """
    walked = reach_of_all(seeds, lineage_edges(batches, evidence), max_depth).select(
        "seed_id", F.col("node").alias("linked_batch_id"), F.col("depth").cast("int").alias("depth")
    )
    references = named_orders(batches, orders)
    return walked.join(references, "linked_batch_id").select(
        "seed_id", "linked_batch_id", "sales_order_id", _lineage_priority().alias("priority"), "depth"
    )


def _lineage_priority() -> F.Column:
    return F.when(F.col("consuming"), 3).when(F.col("depth") == 0, 1).otherwise(2)


def named_orders(batches: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that each batch (``linked_batch_id``) names by its item or as ``consuming`` ones."""
    named = batches.select(F.col("id").alias("linked_batch_id"), "sales_order_item_id", "consuming_sales_order_ids")
    items = (
        named.join(live_order_items(orders).withColumnRenamed("item_id", "sales_order_item_id"), "sales_order_item_id")
        .select("linked_batch_id", "sales_order_id", F.lit(False).alias("consuming"))
    )
    consuming = named.select(
        "linked_batch_id", F.explode("consuming_sales_order_ids").alias("sales_order_id"), F.lit(True).alias("consuming")
    ).filter(F.col("sales_order_id").isNotNull())
    return items.unionByName(consuming).distinct()


def nearest_lineage_order(
    seeds: DataFrame, batches: DataFrame, evidence: DataFrame, orders: DataFrame, known: DataFrame, max_depth: int = 20
) -> DataFrame:
    """The candidates of :func:`lineage_orders` among ``known`` orders that can be a seed's best, at most two each.

    These are the nearest order by item and the nearest consuming one; of equally near
    ones the largest order counts, then the smallest batch that names it.
    """
    sources = (
        named_orders(batches, orders)
        .join(known, "sales_order_id", "left_semi")
        .select(
            F.col("consuming").alias("kind"),
            F.col("linked_batch_id").alias("node"),
            F.struct((-F.col("sales_order_id")).alias("minus_order"), "linked_batch_id").alias("value"),
        )
    )
    near = nearest(sources, lineage_edges(batches, evidence), max_depth).withColumnsRenamed(
        {"node": "seed_id", "kind": "consuming"}
    )
    return near.join(seeds, "seed_id", "left_semi").select(
        "seed_id",
        "value.linked_batch_id",
        (-F.col("value.minus_order")).alias("sales_order_id"),
        _lineage_priority().alias("priority"),
        "depth",
    )


def plan_numbers(orders: DataFrame) -> DataFrame:
    """The plan number (``plan``) of each order that has one."""
    numbers = orders.select(F.col("id").alias("sales_order_id"), json_text("free_attributes", "PLAN_NO").alias("plan"))
    return numbers.filter(F.col("plan").isNotNull())


def reached_plans(seeds: DataFrame, goods: DataFrame, max_depth: int = 20) -> DataFrame:
    """Plan numbers of the products that each seed item (``goods_id``) is built into, with the fewest steps.

    Plan numbers of goods are the text elements of a JSON list; numbers in the list and
    a value that is no list match nothing.
    """
    built_into = (
        goods.select(F.col("id").alias("src"), F.explode("used_in").alias("use"))
        .filter(~F.coalesce(F.col("use.ignored"), F.lit(False)))
        .select("src", F.col("use.goods_id").alias("dst"))
    )
    plan_list = F.try_variant_get(F.try_parse_json("free_attributes"), "$.PLAN", "array<variant>")
    plans = (
        goods.select(F.col("id").alias("node"), F.explode(plan_list).alias("plan"))
        .filter(F.schema_of_variant("plan") == "STRING")
        .select("node", F.try_variant_get("plan", "$", "string").alias("plan"))
    )
    starts = seeds.filter(F.col("goods_id").isNotNull()).select(
        F.col("goods_id").alias("seed_id"), F.col("goods_id").alias("node")
    )
    return (
        reach(starts, built_into, max_depth)
        .join(plans, "node")
        .groupBy(F.col("seed_id").alias("goods_id"), "plan")
        .agg(F.min("depth").cast("int").alias("depth"))
    )


def plan_orders(seeds: DataFrame, goods: DataFrame, orders: DataFrame, max_depth: int = 20) -> DataFrame:
    """Orders whose plan number belongs to a product that each seed item (``goods_id``) is built into."""
    return (
        reached_plans(seeds, goods, max_depth)
        .join(plan_numbers(orders).distinct(), "plan")
        .groupBy("goods_id", "sales_order_id")
        .agg(F.min("depth").alias("depth"))
    )


def nearest_plan_orders(batches: DataFrame, goods: DataFrame, orders: DataFrame, max_depth: int = 20) -> DataFrame:
    """The candidates of :func:`plan_orders` that can be a batch's best, at most three for each of its nearest plans.

    ``batches`` has ``batch_id, goods_id, created_at``.  Of the orders at the smallest depth
    those created last before and first after the batch count, and the largest one whose
    distance in time (``gap``) is unknown and taken as none.  They are found in the order of
    time, so that the batches of a plan are not paired with all its orders.
    """
    dated = (
        plan_numbers(orders)
        .distinct()
        .join(orders.select(F.col("id").alias("sales_order_id"), epoch_micros("created_at").alias("at")), "sales_order_id")
        .groupBy("plan", "at")
        .agg(F.min(-F.col("sales_order_id")).alias("minus_order"))
    )
    largest = dated.groupBy("plan").agg(
        F.min("minus_order").alias("any"), F.min(F.when(F.col("at").isNull(), F.col("minus_order"))).alias("undated")
    )
    places = cut_lineage(reached_plans(batches, goods, max_depth).join(largest, "plan"), as_table=True)
    places = places.join(places.groupBy("goods_id").agg(F.min("depth").alias("depth")), ["goods_id", "depth"])
    wanted = batches.select("batch_id", "goods_id", epoch_micros("created_at").alias("at")).join(places, "goods_id")
    no_gap = F.when(F.col("at").isNull(), F.col("any")).otherwise(F.col("undated"))
    rows = wanted.select("plan", "at", "batch_id", "depth", no_gap.alias("no_gap")).unionByName(
        dated.filter(F.col("at").isNotNull()).select("plan", "at", F.struct("at", "minus_order").alias("found")),
        allowMissingColumns=True,
    )
    found = F.explode(F.array("before", "after", F.struct("at", F.col("no_gap").alias("minus_order"))))
    gap = F.coalesce(F.abs(F.col("found.at") - F.col("at")), F.lit(0).cast("bigint"))
    return (
        with_neighbours(rows, "plan")
        .filter(F.col("batch_id").isNotNull())
        .select("batch_id", "depth", "at", found.alias("found"))
        .filter(F.col("found.minus_order").isNotNull() & (F.col("at").isNotNull() | F.col("found.at").isNull()))
        .select("batch_id", (-F.col("found.minus_order")).alias("sales_order_id"), "depth", gap.alias("gap"))
    )


def with_neighbours(rows: DataFrame, *place: str) -> DataFrame:
    """``rows`` with the last ``found`` up to each row's time ``at`` and the first from then on (``before``, ``after``)."""
    window = Window.partitionBy(*place)
    until = window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("before", F.last("found", ignorenulls=True).over(until)).withColumn(
        "after", F.last("found", ignorenulls=True).over(since)
    )


def routing_orders(
    seeds: DataFrame, batches: DataFrame, goods: DataFrame, orders: DataFrame, max_depth: int = 20, days: int = 180
) -> DataFrame:
    """The order of the batch nearest to each seed batch (``seed_id``) in routing, then in creation time.

    Goods lead to the goods made by the workflows whose operations use them.  The walk
    runs over workflows, so that goods sharing one are not paired with each other.  The
    nearest batch in time comes from sorted windows: candidates are copied to the
    neighbouring spans of ``days`` days, which cuts a busy workflow into spans and still
    shows each seed every candidate within reach.
    """
    span = days * MICROS_PER_DAY
    dated = batches.filter(F.col("goods_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("batch_id"), "goods_id", "sales_order_item_id", epoch_micros("created_at").alias("at")
    )
    uses = (
        goods.select("id", "workflow_id", F.explode("used_by_operations").alias("use"))
        .filter(~F.coalesce(F.col("use.deleted"), F.lit(False)) & F.col("use.workflow_id").isNotNull())
        .select("id", "workflow_id", F.col("use.workflow_id").alias("next"))
    )
    wanted = dated.join(seeds.select(F.col("seed_id").alias("batch_id")).distinct(), "batch_id", "left_semi")
    starts = uses.join(wanted.select(F.col("goods_id").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("seed_id"), F.col("next").alias("node")
    )
    flows = uses.select(F.col("workflow_id").alias("src"), F.col("next").alias("dst"))
    walked = reach(starts, flows, max_depth, start_depth=1) if max_depth > 0 else starts.limit(0).withColumn("depth", F.lit(1))
    own_goods = F.struct(F.lit("goods").alias("kind"), F.col("goods_id").alias("id"))
    own_flow = F.struct(F.lit("workflow").alias("kind"), F.col("workflow_id").alias("id"))

    ordered = dated.join(live_order_items(orders).withColumnRenamed("item_id", "sales_order_item_id"), "sales_order_item_id")
    made_by = ordered.join(
        goods.filter(F.col("workflow_id").isNotNull()).select(F.col("id").alias("goods_id"), "workflow_id").distinct(),
        "goods_id",
    )
    # The largest order, then the smallest batch, stands for all candidates of one place and time.
    rank = F.min(F.struct((-F.col("sales_order_id")).alias("minus_order"), F.col("batch_id").alias("linked")))
    candidates = (
        ordered.select(own_goods.alias("place"), "at", "sales_order_id", "batch_id")
        .unionByName(made_by.select(own_flow.alias("place"), "at", "sales_order_id", "batch_id"))
        .groupBy("place", "at")
        .agg(rank.alias("found"))
        .withColumn("found", F.struct("at", "found.minus_order", "found.linked"))
    )
    seen_from = wanted.select("batch_id", "at", own_goods.alias("place"), F.lit(0).alias("depth")).unionByName(
        wanted.join(walked.select(F.col("seed_id").alias("goods_id"), F.col("node").alias("workflow_id"), "depth"), "goods_id")
        .select("batch_id", "at", own_flow.alias("place"), "depth")
    )
    slot = F.floor(F.col("at") / F.lit(span))
    rows = seen_from.withColumn("slot", slot).unionByName(
        candidates.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1))), allowMissingColumns=True
    )
    near = (
        with_neighbours(rows, "place", "slot")
        .filter(F.col("batch_id").isNotNull())
        .select("batch_id", "depth", "at", F.explode(F.array("before", "after")).alias("found"))
        .withColumn("gap", F.abs(F.col("found.at") - F.col("at")))
        .filter(F.col("gap") <= F.lit(span))
    )
    best = near.groupBy("batch_id").agg(
        F.min(F.struct("depth", "gap", F.col("found.minus_order").alias("minus_order"), F.col("found.linked").alias("linked")))
        .alias("best")
    )
    return best.select(
        F.col("batch_id").alias("seed_id"),
        (-F.col("best.minus_order")).alias("sales_order_id"),
        F.col("best.linked").alias("linked_batch_id"),
        F.col("best.depth").cast("int").alias("depth"),
        round_units("best.gap", MICROS_PER_DAY, 1).alias("days_difference"),
    )


def _best(candidates: DataFrame) -> DataFrame:
    """One candidate a batch: lowest priority, depth and time gap, then largest order, then smallest linked batch."""
    key = F.struct(
        "priority",
        "depth",
        "gap",
        (-F.col("sales_order_id")).alias("minus_order"),
        F.col("linked_batch_id").isNull().alias("unlinked"),
        "linked_batch_id",
        "days_difference",
    )
    return candidates.groupBy("batch_id").agg(F.min(key).alias("best"))


def attribute_batches(
    seeds: DataFrame,
    batches: DataFrame,
    evidence: DataFrame,
    orders: DataFrame,
    matches: DataFrame,
    goods: DataFrame,
    assignment_labels: Mapping[int, str] = labels.ASSIGNMENT_TYPE,
) -> DataFrame:
    """The one order each seed batch (``seed_id``) most likely serves, with the kind of link and its depth.

    The costly estimates over bills of materials and routing run only for batches that
    lineage and planning leave without an order; a lower priority could not win there.
    """
    known = orders.select(F.col("id").alias("sales_order_id")).distinct()
    none, zero = F.lit(None), F.lit(0).cast("bigint")
    plain = {"gap": zero, "days_difference": none.cast("decimal(18,1)")}
    seeds = seeds.select("seed_id").distinct()
    by_lineage = nearest_lineage_order(seeds, batches, evidence, orders, known)
    demands = live_order_items(orders).groupBy(F.col("item_id").alias("demand_id")).agg(
        F.min(-F.col("sales_order_id")).alias("rank")
    )
    by_plan = nearest_demand(seeds, matches, demands).select(
        "seed_id", "linked_batch_id", (-F.col("rank")).alias("sales_order_id"), F.lit(4).alias("priority"), "depth"
    )
    linked = by_lineage.unionByName(by_plan).withColumnRenamed("seed_id", "batch_id").withColumns(plain)
    linked = cut_lineage(_best(linked), as_table=True)

    ids = seeds.withColumnRenamed("seed_id", "batch_id")
    info = batches.select(F.col("id").alias("batch_id"), "goods_id", "created_at").distinct()
    open_batches = info.join(ids, "batch_id", "left_semi").join(linked, "batch_id", "left_anti")
    by_materials = nearest_plan_orders(open_batches, goods, orders).withColumns(
        {"days_difference": plain["days_difference"], "priority": F.lit(5), "linked_batch_id": none.cast("bigint")}
    )
    built = cut_lineage(_best(by_materials), as_table=True)
    rest = open_batches.join(built, "batch_id", "left_anti").select(F.col("batch_id").alias("seed_id"))
    by_routing = routing_orders(rest, batches, goods, orders).withColumnRenamed("seed_id", "batch_id")
    estimated = _best(by_routing.withColumns({"gap": zero, "priority": F.lit(6)}))

    label = F.create_map(*[x for k, v in sorted(assignment_labels.items()) for x in (F.lit(k), F.lit(v))])
    return linked.unionByName(built).unionByName(estimated).select(
        "batch_id",
        (-F.col("best.minus_order")).alias("sales_order_id"),
        F.element_at(label, F.col("best.priority")).alias("assignment_type"),
        F.col("best.depth").cast("int").alias("assignment_depth"),
        F.col("best.linked_batch_id").alias("linked_batch_id"),
        F.col("best.days_difference").alias("assignment_days_difference"),
    )


# ---- reports over a table folder -------------------------------------------------------------


def order_machines(spark: SparkSession, base: str) -> DataFrame:
    """Machine type and serial number of every sales order."""
    return machines(read_table(spark, base, "sales_orders"))


def batch_lineage_orders(spark: SparkSession, base: str, max_depth: int = 20) -> DataFrame:
    """Sales orders named by each batch or by batches it went into, repaired or descends from."""
    batches = read_table(spark, base, "batches")
    return lineage_orders(
        batches.select(F.col("id").alias("seed_id")),
        batches,
        read_table(spark, base, "production_evidence"),
        read_table(spark, base, "sales_orders"),
        max_depth,
    )


def goods_plan_orders(spark: SparkSession, base: str, max_depth: int = 20) -> DataFrame:
    """Sales orders whose plan number belongs to a product that a produced item is built into."""
    return plan_orders(
        read_table(spark, base, "batches").select("goods_id").distinct(),
        read_table(spark, base, "goods"),
        read_table(spark, base, "sales_orders"),
        max_depth,
    )


def routing_time_orders(spark: SparkSession, base: str, max_depth: int = 20, days: int = 180) -> DataFrame:
    """Each batch's sales order, estimated from the batch nearest in routing and creation time."""
    batches = read_table(spark, base, "batches")
    return routing_orders(
        batches.select(F.col("id").alias("seed_id")),
        batches,
        read_table(spark, base, "goods"),
        read_table(spark, base, "sales_orders"),
        max_depth,
        days,
    )


def attributed(spark: SparkSession, base: str, seeds: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """:func:`attribute_batches` over the tables of ``base``; ``links`` is its result for all batches, where known."""
    if links is not None:
        return links
    tables = ("batches", "production_evidence", "sales_orders", "supply_demand_matches", "goods")
    return attribute_batches(seeds, *[read_table(spark, base, t) for t in tables])


def batch_sales_order(spark: SparkSession, base: str) -> DataFrame:
    """The one sales order every batch most likely serves, with the kind of link and its depth."""
    return attributed(spark, base, read_table(spark, base, "batches").select(F.col("id").alias("seed_id")))


def overtime_order_links(spark: SparkSession, base: str, closure: DataFrame | None = None) -> DataFrame:
    """The sales orders each overtime batch works for: planned ones, or direct ones where none is planned."""
    batches, matches = read_table(spark, base, "batches"), read_table(spark, base, "supply_demand_matches")
    return closure_orders(known_closure(spark, base, closure), batches, matches, read_table(spark, base, "sales_orders"))
