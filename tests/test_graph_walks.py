"""Graph walks against a brute-force breadth-first search in plain Python."""

from __future__ import annotations

import random
from collections import deque

from millwright.operators import graph
from millwright.operators.graph import connected_components, pair_distances, reach, reach_beyond_seed, reach_of_all, shortest_cycles
from millwright.plans.supply.graphs import genealogy_reach
from tests.builders import table


def brute_depths(edges, seed, max_depth, include_seed):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = {seed: 0} if include_seed else {}
    frontier, depth, seen = {seed}, 0, {seed}
    while frontier and (max_depth is None or depth < max_depth):
        depth += 1
        nxt = {b for a in frontier for b in adj.get(a, ())}
        for n in nxt:
            if include_seed and n in seen:
                continue
            if not include_seed and n in out:
                continue
            out[n] = depth
        frontier = {n for n in nxt if n not in seen}
        seen |= nxt
    return out


def random_graph(rnd, nodes=12, edges=20):
    return sorted({(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(edges)})


def edge_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_bounded_reach_matches_brute_force(spark):
    rnd = random.Random(7)
    for _ in range(3):
        edges = random_graph(rnd)
        seeds = spark.createDataFrame([(s,) for s in range(12)], "seed_id long")
        got = {(r["seed_id"], r["node"]): r["depth"] for r in reach_beyond_seed(seeds, edge_df(spark, edges), 3).collect()}
        want = {(s, n): d for s in range(12) for n, d in brute_depths(edges, s, 3, include_seed=False).items()}
        assert got == want


def test_unbounded_closure_matches_brute_force(spark):
    rnd = random.Random(11)
    edges = random_graph(rnd, nodes=15, edges=25)
    starts = spark.createDataFrame([(s, s) for s in range(15)], "seed_id long, node long")
    got = {(r["seed_id"], r["node"]): r["depth"] for r in reach(starts, edge_df(spark, edges)).collect()}
    want = {(s, n): d for s in range(15) for n, d in brute_depths(edges, s, None, include_seed=True).items()}
    assert got == want


def test_shortest_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (6, 5), (2, 1), (7, 8)]
    got = {r["node"]: r["cycle_length"] for r in shortest_cycles(edge_df(spark, edges)).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 1, 5: 2, 6: 2}


def test_components_on_a_long_chain_and_a_cycle(spark):
    chain = [(i, i + 1) for i in range(40)]
    edges = chain + [(100, 101), (101, 102), (102, 100), (-5, 100)]
    got = {r["node"]: r["component"] for r in connected_components(edge_df(spark, edges)).collect()}
    assert all(got[i] == 0 for i in range(41))
    assert {got[n] for n in (100, 101, 102, -5)} == {-5}
    components = {}
    for a, b in edges:
        components.setdefault(a, {a}).add(b)
    assert set(got) == {n for e in edges for n in e}


def test_path_doubling_matches_brute_force(spark):
    rnd = random.Random(23)
    for max_depth in (3, 5):
        edges = random_graph(rnd, nodes=14, edges=24)
        got = {(r["src"], r["dst"]): r["depth"] for r in pair_distances(edge_df(spark, edges), max_depth).collect()}
        nodes = {n for e in edges for n in e}
        want = {(s, n): d for s in nodes for n, d in brute_depths(edges, s, max_depth, include_seed=False).items()}
        assert got == want


def test_components_leave_settled_nodes_out_of_later_rounds(spark, monkeypatch):
    written, cut = [], graph.cut_lineage

    def counted(df, as_table=False):
        out = cut(df, as_table)
        written.append(out.count())
        return out

    monkeypatch.setattr(graph, "cut_lineage", counted)
    chain = spark.range(1, 2000).selectExpr("id AS src", "id - 1 AS dst")
    got = connected_components(chain)
    assert got.count() == 2000 and got.filter("component <> 0").isEmpty()
    # The links, twice as they halve a round, the nodes of the first round and the answer; all else is shorter.
    assert len([n for n in written if n >= 2000]) <= 4


def test_reach_of_all_matches_brute_force(spark):
    rnd = random.Random(5)
    edges = random_graph(rnd, nodes=14, edges=22)
    seeds = spark.createDataFrame([(s,) for s in range(10)], "seed_id long")
    got = {(r["seed_id"], r["node"]): r["depth"] for r in reach_of_all(seeds, edge_df(spark, edges), 5).collect()}
    assert got == {(s, n): d for s in range(10) for n, d in brute_depths(edges, s, 5, include_seed=True).items()}


def test_lineage_of_all_batches_takes_few_rounds(spark, monkeypatch):
    rounds, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df, as_table=False: rounds.append(1) or cut(df, as_table))
    batches = table(spark, "batches", [{"id": i, "root_batch_id": i - 1} for i in range(1, 30)])
    assert genealogy_reach(batches).filter("seed_id = 29").count() == 21
    assert len(rounds) <= 6
