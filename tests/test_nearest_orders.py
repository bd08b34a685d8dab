"""Nearest demands, orders and supply paths against walks that follow one path after the other."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from millwright.operators.graph import nearest
from millwright.plans.orders.attribution import lineage_orders, nearest_lineage_order, nearest_plan_orders, plan_orders
from millwright.plans.supply.graphs import demand_paths, demand_reach, nearest_demand
from tests.builders import table


def test_nearest_source_by_kind(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 2), (5, 4), (5, 3), (6, 6), (7, None)], "src long, dst long")
    sources = spark.createDataFrame([("a", 3, 30), ("a", 4, 20), ("a", 4, 25), ("b", 4, 1), ("a", None, 1)], "kind string, node long, value int")
    rows = {(r.kind, r.node): (r.depth, r.value) for r in nearest(sources, edges, 10).collect()}
    # From 5, nodes 3 and 4 are equally near; 1 comes to 4 by way of 2 and 3.
    kind_a = {3: (0, 30), 4: (0, 20), 2: (1, 30), 5: (1, 20), 1: (2, 30)}
    kind_b = {4: (0, 1), 3: (1, 1), 5: (1, 1), 2: (2, 1), 1: (3, 1)}
    assert rows == {("a", n): v for n, v in kind_a.items()} | {("b", n): v for n, v in kind_b.items()}
    assert nearest(sources, edges, 2).filter("node = 1").count() == 1


def test_nearest_source_at_the_end_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    sources = spark.createDataFrame([("a", 40, 7)], "kind string, node long, value int")
    assert {r.node: r.depth for r in nearest(sources, edges, 33).collect()} == {40 - d: d for d in range(34)}


def tangled_matches(seed):
    """Matches with cycles, repeats, missing flags and planned supplies, made up for the test."""
    draw = random.Random(seed)
    supplies = [*range(1, 13), *range(-4, 0)]
    rows = []
    for _ in range(34):
        ends = draw.random() < 0.25
        rows.append(
            {
                "used_supply_id": draw.choice(supplies),
                "using_supply_id": None if ends else draw.choice(supplies),
                "demand_id": draw.choice([101, 102, 103]) if ends else None,
                "is_batch": draw.choice([True, True, False, None]),
            }
        )
    return rows


def simple_walks(rows, batch):
    """Every walk from a batch to a demand that passes no supply twice."""

    def walk(path):
        for r in rows:
            if r["used_supply_id"] != path[-1] or (len(path) == 1 and r["is_batch"] is not True):
                continue
            if r["demand_id"] is not None:
                yield r["demand_id"], path
            elif r["using_supply_id"] is not None and r["using_supply_id"] not in path:
                yield from walk([*path, r["using_supply_id"]])

    return list(walk([batch]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_demands_and_paths_equal_plain_walks(spark, seed):
    rows = tangled_matches(seed)
    batches = table(spark, "batches", [{"id": i} for i in range(1, 14)])
    matches = table(spark, "supply_demand_matches", rows)
    ranks = {101: 5, 102: 3}
    demands = spark.createDataFrame(list(ranks.items()), "demand_id long, rank long")
    near = nearest_demand(batches.select(F.col("id").alias("seed_id")), matches, demands)
    found = {r.seed_id: (r.depth, r.rank, r.linked_batch_id) for r in near.collect()}
    paths = {(r.seed_id, r.demand_id): r for r in demand_paths(batches, matches).collect()}
    expected, shortest = {}, {}
    for batch in range(1, 14):
        walks = simple_walks(rows, batch)
        ends = [(len(p) - 1, ranks[d], p[-1] < 0, p[-1]) for d, p in walks if d in ranks]
        if ends:
            depth, rank, planned, last = min(ends)
            expected[batch] = depth, rank, None if planned else last
        for demand, path in walks:
            shortest.setdefault((batch, demand), []).append(path)
    assert found == expected
    assert paths.keys() == shortest.keys()
    for key, r in paths.items():
        assert r.path in shortest[key] and r.depth == len(r.path) - 1 == min(map(len, shortest[key])) - 1


def test_paths_follow_matches_edge_by_edge(spark, sf0001):
    batches, matches = [spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("batches", "supply_demand_matches")]
    rows = matches.collect()
    onward = {(r.used_supply_id, r.using_supply_id) for r in rows if r.demand_id is None}
    onward_own = {(r.used_supply_id, r.using_supply_id) for r in rows if r.demand_id is None and r.is_batch}
    ends = {(r.used_supply_id, r.demand_id) for r in rows}
    ends_own = {(r.used_supply_id, r.demand_id) for r in rows if r.is_batch}
    paths = demand_paths(batches, matches).collect()
    for r in paths:
        steps = list(zip(r.path, r.path[1:]))
        assert r.path[0] == r.seed_id and len(set(r.path)) == len(r.path) == r.depth + 1
        assert all(s in onward for s in steps) and (r.path[-1], r.demand_id) in ends
        assert (steps[0] in onward_own) if steps else ((r.seed_id, r.demand_id) in ends_own)
    reached = demand_reach(batches, matches).groupBy("seed_id", "demand_id").agg(F.min("depth").alias("depth")).collect()
    assert sorted((r.seed_id, r.demand_id, r.depth) for r in paths) == sorted(map(tuple, reached))


def test_nearest_order_of_a_lineage_is_the_best_of_all(spark, odd):
    batches, evidence, orders = [spark.read.parquet(f"{odd}/{t}.parquet") for t in ("batches", "production_evidence", "sales_orders")]
    seeds = batches.select(F.col("id").alias("seed_id")).filter("seed_id is not null").distinct()
    known = orders.select(F.col("id").alias("sales_order_id")).distinct()

    def best(candidates):
        order = F.struct("priority", "depth", (-F.col("sales_order_id")).alias("minus"), "linked_batch_id")
        return {r[0]: tuple(r[1]) for r in candidates.groupBy("seed_id").agg(F.min(order)).collect()}

    every = lineage_orders(seeds, batches, evidence, orders).join(known, "sales_order_id", "left_semi")
    assert best(nearest_lineage_order(seeds, batches, evidence, orders, known)) == best(every)


def test_nearest_order_of_a_plan_in_time(spark):
    """Equal to pairing every batch with every order, without as many candidates; all rows are made up."""
    draw = random.Random(5)

    def day():
        return None if draw.random() < 0.1 else dt.datetime(2026, 1, 1) + dt.timedelta(days=draw.randrange(60))

    plans = {1: [], 2: ["P1"], 3: ["P2", "P1"], 4: ["P3"], 5: []}
    uses = {1: [2, 3], 2: [3], 4: [3], 5: []}
    goods = table(
        spark,
        "goods",
        [
            {"id": g, "free_attributes": json.dumps({"PLAN": p}), "used_in": [(u, None) for u in uses.get(g, [])]}
            for g, p in plans.items()
        ],
    )
    # The only undated orders are those of P2.
    numbers = [draw.choice(["P1", "P2", "P3", "P9", None]) for _ in range(60)]
    orders = table(
        spark,
        "sales_orders",
        [
            {"id": i, "created_at": day() if p == "P2" else day() or dt.datetime(2026, 2, 1), "free_attributes": json.dumps({"PLAN_NO": p})}
            for i, p in enumerate(numbers)
        ],
    )
    batches = spark.createDataFrame(
        [(i, draw.choice([1, 2, 3, 4, 5, None]), day()) for i in range(80)], "batch_id long, goods_id long, created_at timestamp_ntz"
    )
    gap = F.coalesce(F.abs(F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("ordered_at"))), F.lit(0))
    dated = orders.select(F.col("id").alias("sales_order_id"), F.col("created_at").alias("ordered_at"))
    every = batches.join(plan_orders(batches, goods, orders), "goods_id").join(dated, "sales_order_id").withColumn("gap", gap)
    near = nearest_plan_orders(batches, goods, orders)

    def best(candidates):
        rank = F.min(F.struct("depth", "gap", -F.col("sales_order_id")))
        return {r[0]: tuple(r[1]) for r in candidates.groupBy("batch_id").agg(rank).collect()}

    assert len(best(near)) > 40 and best(near) == best(every)
    assert near.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 6 < every.groupBy("batch_id").count().agg(F.max("count")).first()[0]
