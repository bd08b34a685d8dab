"""Sales orders of batches: each link against a plain walk over the same tables, and worked cases."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from millwright.plans import orders, production
from millwright.plans.orders.attribution import attribute_batches, machines, plan_orders
from millwright.plans.production.standards import evidence_variance
from millwright.sources import read_table
from tests.builders import dec, table, ts


def walk(start, steps, limit=20):
    """Fewest steps from ``start`` to every node within ``limit``."""
    depth, level = {start: 0}, [start]
    for d in range(1, limit + 1):
        level = [n for n in {n for m in level for n in steps.get(m, ())} if n not in depth]
        depth.update(dict.fromkeys(level, d))
    return depth


def live_items(base_orders):
    found = defaultdict(set)
    for o in base_orders:
        for item in o["items"] or []:
            if item["deleted"] is False:
                found[item["id"]].add(o["id"])
    return found


def test_lineage_orders_equal_a_plain_walk(spark, odd):
    batches = read_table(spark, odd, "batches").collect()
    items = live_items(read_table(spark, odd, "sales_orders").collect())
    steps, by_id = defaultdict(set), {b["id"]: b for b in batches}
    for e in read_table(spark, odd, "production_evidence").collect():
        if e["target_batch_id"] and ((e["type"] == "USE" and e["deleted"] is False) or e["type"] == "REPAIR"):
            steps[e["batch_id"]].add(e["target_batch_id"])
    for b in batches:
        steps[b["id"]] |= {n for n in (b["repairing_batch_id"], b["root_batch_id"]) if n is not None}
    want = set()
    for seed in by_id:
        for node, depth in walk(seed, steps).items():
            b = by_id.get(node)
            if b:
                want |= {(seed, node, o, 2 if depth else 1, depth) for o in items.get(b["sales_order_item_id"], ())}
                want |= {(seed, node, o, 3, depth) for o in b["consuming_sales_order_ids"] or [] if o is not None}
    got = [tuple(r) for r in orders.batch_lineage_orders(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_routing_orders_equal_a_search_of_all_batches(spark, sf001):
    batches = read_table(spark, sf001, "batches").collect()
    goods = read_table(spark, sf001, "goods").collect()
    items = live_items(read_table(spark, sf001, "sales_orders").collect())
    made = defaultdict(set)
    for g in goods:
        made[g["workflow_id"]].add(g["id"])
    steps = {
        g["id"]: {n for u in g["used_by_operations"] or [] if u["deleted"] is not True and u["workflow_id"] is not None
                  for n in made.get(u["workflow_id"], ())}
        for g in goods
    }
    want = {}
    for s in batches:
        if s["goods_id"] is None or s["created_at"] is None:
            continue
        depths, found = walk(s["goods_id"], steps), []
        for c in batches:
            if c["goods_id"] in depths and c["created_at"] is not None:
                gap = abs(c["created_at"] - s["created_at"])
                if gap.total_seconds() <= 180 * 86400:
                    found += [(depths[c["goods_id"]], gap, -o, c["id"]) for o in items.get(c["sales_order_item_id"], ())]
        if found:
            depth, gap, order, linked = min(found)
            days = (Decimal(gap.days) + Decimal(gap.seconds * 10**6 + gap.microseconds) / 86_400_000_000).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            want[s["id"]] = (-order, linked, depth, days)
    got = {r[0]: tuple(r)[1:] for r in orders.routing_time_orders(spark, sf001).collect()}
    assert got == want and any(v[2] > 0 for v in want.values())


def test_plan_numbers_match_only_as_text_in_a_list(spark):
    goods = table(spark, "goods", [
        {"id": 1, "used_in": [(2, None), (3, True)]},
        {"id": 2, "free_attributes": json.dumps({"PLAN": ["P-1", 7]})},
        {"id": 3, "free_attributes": json.dumps({"PLAN": ["P-2"]})},
        {"id": 4, "free_attributes": json.dumps({"PLAN": "P-1"})},
    ])
    sold = table(spark, "sales_orders", [
        {"id": 10, "free_attributes": '{"PLAN_NO": "P-1"}'},
        {"id": 11, "free_attributes": '{"PLAN_NO": "7"}'},
        {"id": 12, "free_attributes": '{"PLAN_NO": "P-2"}'},
    ])
    seeds = spark.createDataFrame([(1,), (4,), (None,)], "goods_id long")
    assert [tuple(r) for r in plan_orders(seeds, goods, sold).collect()] == [(1, 10, 1)]


def test_larger_order_wins_at_equal_depth_and_estimates_fill_in(spark):
    batches = table(spark, "batches", [
        {"id": 1, "root_batch_id": 2, "repairing_batch_id": 3},
        {"id": 2, "sales_order_item_id": 21},
        {"id": 3, "sales_order_item_id": 31},
        {"id": 4, "goods_id": 7, "created_at": ts("2026-01-01")},
        {"id": 5, "goods_id": 8, "created_at": ts("2026-01-03"), "sales_order_item_id": 21},
        {"id": 6, "goods_id": 8, "created_at": ts("2026-01-01")},
        {"id": 9},
    ])
    sold = table(spark, "sales_orders", [
        {"id": 100, "items": [(21, False)]},
        {"id": 200, "items": [(31, False)], "free_attributes": '{"PLAN_NO": "P"}'},
    ])
    goods = table(spark, "goods", [{"id": 7, "free_attributes": '{"PLAN": ["P"]}'}, {"id": 8}])
    empty = table(spark, "supply_demand_matches", [])
    seeds = batches.selectExpr("id AS seed_id")
    got = attribute_batches(seeds, batches, table(spark, "production_evidence", []), sold, empty, goods)
    rows = {r["batch_id"]: (r["sales_order_id"], r["assignment_depth"], r["linked_batch_id"], r["assignment_days_difference"])
            for r in got.collect()}
    assert rows == {
        1: (200, 1, 3, None), 2: (100, 0, 2, None), 3: (200, 0, 3, None), 4: (200, 0, None, None),
        5: (100, 0, 5, None), 6: (100, 0, 5, dec("2.0")),
    }


def test_machine_texts_pass_over_empty_ones(spark):
    sold = table(spark, "sales_orders", [
        {"id": 1, "serial_number": "", "free_attributes": '{"MACHINE_TYPE_TEXT": "", "JIRA_MACHINE_TYPE": " ", "MACHINE_NO": "M1"}'},
        {"id": 2, "serial_number": "S2", "free_attributes": '{"MACHINE_TYPE_TEXT": null, "MACHINE_NO": "M2"}'},
        {"id": 3},
    ])
    assert sorted(map(tuple, machines(sold).collect())) == [(1, " ", "M1"), (2, None, "S2"), (3, None, None)]


def test_entries_share_the_norm_of_batch_and_stage(spark):
    work = {"type": "WORK", "deleted": False, "count": dec(1), "stage_id": 5}
    evidence = table(spark, "production_evidence", [
        work | {"id": 1, "batch_id": 9, "started_at": ts("2026-12-31 23:00"), "standard_time_minutes": dec(10)},
        work | {"id": 2, "batch_id": 9, "started_at": ts("2025-01-01"), "standard_time_minutes": dec("20.05")},
        work | {"id": 3, "started_at": ts("2026-12-30"), "finished_at": ts("2026-12-30 00:30"), "standard_time_minutes": dec(4)},
        work | {"id": 4, "batch_id": 9, "started_at": ts("2026-12-30"), "finished_at": ts("2026-12-30 01:00"), "count": dec(0)},
        work | {"id": 5, "batch_id": 9, "started_at": ts("2026-12-30"), "deleted": None, "standard_time_minutes": dec(99)},
    ])
    got = evidence_variance(
        table(spark, "people", []),
        evidence,
        table(spark, "batches", [{"id": 9, "number": "B9", "goods_id": 3, "finished_at": ts("2026-12-31")}]),
        table(spark, "goods", [{"id": 3, "code": "G", "name": '{"2": null, "cz": "Hřídel"}'}]),
        table(spark, "enum_values", [{"id": 5, "enum_id": "stage", "code": "S5", "label": '{"1": "Lathe"}'}]),
    )
    rows = {r["evidence_id"]: (r["duration"], r["norm_time"], r["diff_time"], r["batch_label"], r["workplace"]) for r in got.collect()}
    assert rows == {
        1: (dec("60.0"), dec("30.1"), dec("30.0"), "B9 G Hřídel", "S5"),
        3: (dec("30.0"), dec("4.0"), dec("26.0"), "  ", "S5"),
        4: (dec("60.0"), dec("0.0"), dec("60.0"), "B9 G Hřídel", "S5"),
    }


def test_every_countable_record_is_in_one_order(spark, odd):
    rows = production.sales_order_labour(spark, odd).collect()
    countable = production.standards.countable_records(read_table(spark, odd, "work_records"))
    assert sum(r["records"] for r in rows) == countable.count()
    assert len({r["sales_order_id"] for r in rows}) == len(rows)
