"""Walks over the planner's supply matches and over batch root and repair links.

A supply match row says that supply ``used_supply_id`` feeds
``using_supply_id`` (positive ids are batches, negative ones planned
supplies); a row without a using supply ends at a sales-order demand
(``demand_id``, a sales-order item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.graph import (
    connected_components,
    nearest,
    pair_distances,
    reach,
    reach_of_all,
    shortest_cycles,
    shortest_paths,
)
from millwright.session import cut_lineage
from millwright.sources import read_table


def batch_supply_edges(matches: DataFrame) -> DataFrame:
    """Edges ``used -> using`` of rows marked as batch supply (``is_batch`` true) with a using supply."""
    return matches.filter((F.col("is_batch") == F.lit(True)) & F.col("using_supply_id").isNotNull()).select(
        F.col("used_supply_id").alias("src"), F.col("using_supply_id").alias("dst")
    )


def all_supply_edges(matches: DataFrame) -> DataFrame:
    """Edges ``used -> using`` of every row with a using supply, whatever ``is_batch``."""
    return matches.filter(F.col("using_supply_id").isNotNull()).select(
        F.col("used_supply_id").alias("src"), F.col("using_supply_id").alias("dst")
    )


def closure(seeds: DataFrame, matches: DataFrame) -> DataFrame:
    """Every supply reachable from each seed over batch supply edges, the seed included; no depth limit.

    ``seeds`` has column ``seed_id``.  Returns ``seed_id, supply_id``.
    """
    starts = seeds.filter(F.col("seed_id").isNotNull()).select("seed_id", F.col("seed_id").alias("node")).distinct()
    walked = reach(starts, batch_supply_edges(matches), max_depth=None)
    return walked.select("seed_id", F.col("node").alias("supply_id"))


def bounded_supply_reach(batches: DataFrame, matches: DataFrame, max_depth: int = 20) -> DataFrame:
    """Supplies each batch feeds within ``max_depth`` batch supply hops, with the fewest hops.

    Every batch is a seed, so the walk is done for all nodes at once by
    path doubling and the pairs starting at a batch are kept.
    """
    seeds = batches.select(F.col("id").alias("src")).distinct()
    pairs = pair_distances(batch_supply_edges(matches), max_depth).join(seeds, "src", "left_semi")
    return pairs.select(F.col("src").alias("seed_id"), F.col("dst").alias("supply_id"), F.col("depth").cast("int"))


def demand_reach(batches: DataFrame, matches: DataFrame, max_depth: int = 30) -> DataFrame:
    """From each batch, follow supply matches until rows carrying a demand, up to ``max_depth`` levels.

    Level 0 is the batch's own ``is_batch`` rows; deeper levels take every
    row of the reached supply, and a walk never returns to a supply it has
    passed.  Rows with a demand end a walk and are the candidates:
    ``seed_id, demand_id, linked_batch_id`` (the candidate's supply when it
    is a batch) with the smallest depth.

    Distances between supplies come from path doubling over the rows
    without a demand (about log2 of the depth in rounds).  A shortest path
    never repeats a supply, so this is exact except for a seed reachable
    again from its own first steps; those few seeds are walked breadth-first
    with the seed blocked.
    """
    m = matches.select("used_supply_id", "using_supply_id", "is_batch", "demand_id")
    seeds = batches.select(F.col("id").alias("seed_id")).distinct()
    first = seeds.join(m.filter(F.col("is_batch") == F.lit(True)), seeds["seed_id"] == m["used_supply_id"])
    passing = F.col("demand_id").isNull() & F.col("using_supply_id").isNotNull()
    starts = cut_lineage(
        first.filter(passing & (F.col("using_supply_id") != F.col("seed_id")))
        .select("seed_id", F.col("using_supply_id").alias("node"))
        .distinct()
    )
    edges = m.filter(passing).select(F.col("used_supply_id").alias("src"), F.col("using_supply_id").alias("dst"))
    dist = pair_distances(edges, max_depth - 1)
    back = dist.select(F.col("src").alias("node"), F.col("dst").alias("seed_id"))
    returns = starts.join(back, ["node", "seed_id"], "left_semi")
    looping = returns.select("seed_id").distinct()
    plain = starts.join(looping, "seed_id", "left_anti")
    terminal = m.filter(F.col("demand_id").isNotNull())
    # Of the supplies on the way only those with a demand are looked for.
    ends = terminal.select(F.col("used_supply_id").alias("dst")).distinct()
    hops = dist.join(ends, "dst", "left_semi").select(
        F.col("src").alias("node"), F.col("dst").alias("reached"), F.col("depth").alias("hops")
    )
    onward = plain.join(hops, "node").select("seed_id", F.col("reached").alias("node"), (F.col("hops") + 1).alias("depth"))
    walked = plain.withColumn("depth", F.lit(1)).unionByName(onward)
    loop_starts = starts.join(looping, "seed_id", "left_semi")
    seed_nodes = looping.select("seed_id", F.col("seed_id").alias("node"))
    walked_loops = reach(
        loop_starts, edges, max_depth=max_depth, start_depth=1, visited=seed_nodes.unionByName(loop_starts)
    )
    deeper = (
        walked.unionByName(walked_loops.select("seed_id", "node", "depth"))
        .groupBy("seed_id", "node")
        .agg(F.min("depth").alias("depth"))
    )
    reached = deeper.join(terminal, deeper["node"] == terminal["used_supply_id"]).select(
        "seed_id", "demand_id", "used_supply_id", "depth"
    )
    at_seed = first.filter(F.col("demand_id").isNotNull()).select(
        "seed_id", "demand_id", "used_supply_id", F.lit(0).alias("depth")
    )
    candidates = reached.unionByName(at_seed).withColumn(
        "linked_batch_id", F.when(F.col("used_supply_id") > 0, F.col("used_supply_id"))
    )
    return candidates.groupBy("seed_id", "demand_id", "linked_batch_id").agg(F.min("depth").cast("int").alias("depth"))


def _passing(matches: DataFrame) -> DataFrame:
    """Rows that lead on to another supply: those without a demand."""
    return matches.filter(F.col("demand_id").isNull() & F.col("using_supply_id").isNotNull())


def _first_steps(seeds: DataFrame, matches: DataFrame) -> DataFrame:
    """Supplies that each seed batch (``seed_id``) feeds directly, by its batch rows."""
    own = _passing(matches).filter((F.col("is_batch") == F.lit(True)) & (F.col("using_supply_id") != F.col("used_supply_id")))
    return seeds.join(own.withColumnRenamed("used_supply_id", "seed_id"), "seed_id").select(
        "seed_id", F.col("using_supply_id").alias("node")
    )


def nearest_demand(seeds: DataFrame, matches: DataFrame, demands: DataFrame, max_depth: int = 30) -> DataFrame:
    """For each seed batch (``seed_id``), the nearest demand of ``demands`` that :func:`demand_reach` finds.

    ``demands`` has ``demand_id, rank``; of equally near ones the smallest rank counts, then
    the smallest linked batch.  Returns ``seed_id, depth, rank, linked_batch_id``.

    Distances are found from the demands backwards, one row a supply.  These do not know
    which rows a seed may begin with.  Where a seed is two steps nearer to a demand by its
    other rows, the path found could lead back through the seed; seeds that do come back
    to themselves that soon are walked forwards, with the seed blocked.
    """
    supply = F.col("used_supply_id")
    linked = F.when(supply > 0, supply)
    ends = matches.join(demands, "demand_id").select(
        supply.alias("node"), "is_batch", F.struct("rank", linked.isNull().alias("unlinked"), linked.alias("linked")).alias("value")
    )
    passing = _passing(matches).select(supply.alias("src"), F.col("using_supply_id").alias("dst"))
    near = nearest(ends.select(F.lit("demand").alias("kind"), "node", "value"), passing, max_depth)
    seeds = seeds.select("seed_id").distinct()
    found = F.struct("depth", "value").alias("found")
    at_seed = (
        ends.filter(F.col("is_batch") == F.lit(True))
        .withColumnRenamed("node", "seed_id")
        .join(seeds, "seed_id", "left_semi")
        .select("seed_id", F.struct(F.lit(0).alias("depth"), "value").alias("found"))
    )
    first = _first_steps(seeds, matches)
    onward = first.join(near.filter(F.col("depth") < max_depth), "node").select(
        "seed_id", F.struct((F.col("depth") + 1).alias("depth"), "value").alias("found")
    )
    best = cut_lineage(at_seed.unionByName(onward).groupBy("seed_id").agg(F.min("found").alias("found")), as_table=True)

    detour = F.col("found.depth") - F.col("any_depth")
    unsure = cut_lineage(
        best.join(near.select(F.col("node").alias("seed_id"), F.col("depth").alias("any_depth")), "seed_id")
        .filter(detour >= 2)
        .select("seed_id", detour.alias("detour")),
        as_table=True,
    )
    longest = unsure.agg(F.max("detour")).first()[0]
    if longest:
        starts = first.join(unsure.select("seed_id"), "seed_id", "left_semi")
        back = reach(starts, passing, longest, start_depth=1).filter(F.col("node") == F.col("seed_id")).select("seed_id")
        looping = cut_lineage(back, as_table=True)
        if not looping.isEmpty():
            starts = starts.join(looping, "seed_id", "left_semi").distinct()
            blocked = starts.unionByName(looping.select("seed_id", F.col("seed_id").alias("node")))
            walked = reach(starts, passing, max_depth, start_depth=1, visited=blocked)
            again = walked.join(ends, "node").groupBy("seed_id").agg(F.min(found).alias("found"))
            best = best.join(looping, "seed_id", "left_anti").unionByName(again)
    return best.select("seed_id", "found.depth", "found.value.rank", F.col("found.value.linked").alias("linked_batch_id"))


def demand_paths(batches: DataFrame, matches: DataFrame, max_depth: int = 30) -> DataFrame:
    """One shortest supply path from each batch to every demand that :func:`demand_reach` finds."""
    seeds = batches.select(F.col("id").alias("seed_id")).distinct()
    starts = _first_steps(seeds, matches).select("seed_id", F.array("seed_id", "node").alias("path"))
    passing = _passing(matches).select(F.col("used_supply_id").alias("src"), F.col("using_supply_id").alias("dst"))
    ends = matches.filter(F.col("demand_id").isNotNull()).select(F.col("used_supply_id").alias("node"), "demand_id", "is_batch")
    at_seed = ends.filter(F.col("is_batch") == F.lit(True)).withColumnRenamed("node", "seed_id").join(seeds, "seed_id", "left_semi")
    reached = shortest_paths(starts, passing, max_depth).join(ends, "node").select("seed_id", "demand_id", "path")
    return (
        at_seed.select("seed_id", "demand_id", F.array("seed_id").alias("path"))
        .unionByName(reached)
        .groupBy("seed_id", "demand_id")
        .agg(F.min(F.struct((F.size("path") - 1).alias("depth"), "path")).alias("best"))
        .select("seed_id", "demand_id", "best.depth", "best.path")
    )


def genealogy_edges(batches: DataFrame) -> DataFrame:
    """Edges from each batch to its root batch and to the batch repairing it."""
    b = batches.select("id", "root_batch_id", "repairing_batch_id")
    to_root = b.select(F.col("id").alias("src"), F.col("root_batch_id").alias("dst"))
    to_repair = b.select(F.col("id").alias("src"), F.col("repairing_batch_id").alias("dst"))
    return to_root.unionByName(to_repair).filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))


def genealogy_reach(batches: DataFrame, max_depth: int = 20) -> DataFrame:
    """Batches related to each batch through root and repair links, with the fewest steps (0 for itself)."""
    walked = reach_of_all(batches.select(F.col("id").alias("seed_id")), genealogy_edges(batches), max_depth)
    return walked.select("seed_id", F.col("node").alias("batch_id"), F.col("depth").cast("int"))


def order_links(batches: DataFrame) -> DataFrame:
    """One row per batch and consuming sales order, with how often the order is listed."""
    return (
        batches.select(F.col("id").alias("batch_id"), F.explode("consuming_sales_order_ids").alias("sales_order_id"))
        .filter(F.col("sales_order_id").isNotNull())
        .groupBy("batch_id", "sales_order_id")
        .agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
    )


def supply_nodes(matches: DataFrame) -> DataFrame:
    return (
        matches.select(F.col("used_supply_id").alias("node"))
        .unionByName(matches.select(F.col("using_supply_id").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )


def components(matches: DataFrame) -> DataFrame:
    """Connected groups of supplies (links in either direction), named by their smallest id."""
    comp = connected_components(all_supply_edges(matches), supply_nodes(matches))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("supply_id"), F.col("component").alias("component_id"), "component_size"
    )


# ---- reports over a table folder -------------------------------------------------------------


def supply_bounded_reach(spark: SparkSession, base: str, max_depth: int = 20) -> DataFrame:
    """Supplies every batch feeds within twenty batch supply hops, with the fewest hops."""
    return bounded_supply_reach(
        read_table(spark, base, "batches"), read_table(spark, base, "supply_demand_matches"), max_depth
    )


def planning_reach(spark: SparkSession, base: str, max_depth: int = 30) -> DataFrame:
    """The sales-order demands each batch serves according to the planner, with depth."""
    return demand_reach(read_table(spark, base, "batches"), read_table(spark, base, "supply_demand_matches"), max_depth)


def supply_paths(spark: SparkSession, base: str, max_depth: int = 30) -> DataFrame:
    """For every batch and each demand it serves, one shortest supply path."""
    return demand_paths(read_table(spark, base, "batches"), read_table(spark, base, "supply_demand_matches"), max_depth)


def batch_genealogy_reach(spark: SparkSession, base: str, max_depth: int = 20) -> DataFrame:
    """Related batches through root and repair links within twenty steps."""
    return genealogy_reach(read_table(spark, base, "batches"), max_depth)


def consuming_order_links(spark: SparkSession, base: str) -> DataFrame:
    """Each batch's consuming sales orders, one row per batch and order."""
    return order_links(read_table(spark, base, "batches"))


def supply_graph_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Supplies lying on a cycle of supply matches, with the shortest cycle length."""
    cycles = shortest_cycles(all_supply_edges(read_table(spark, base, "supply_demand_matches")))
    return cycles.select(F.col("node").alias("supply_id"), "cycle_length")


def supply_components(spark: SparkSession, base: str) -> DataFrame:
    """Independent groups of linked supplies, for spreading planning work."""
    return components(read_table(spark, base, "supply_demand_matches"))
