"""Approximate and learnt queries against exact counts and held-out rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millwright.plans.attendance.punches import daily_workers_estimate
from millwright.plans.finance.ledger import audit_sample
from millwright.plans.production.standards import minutes_model, stage_quantiles
from millwright.sources import read_table


def test_daily_workers_within_tolerance(spark, sf001):
    punches = read_table(spark, sf001, "attendance_records")
    exact = {
        r["day"]: r["n"]
        for r in punches.filter(F.col("time").isNotNull())
        .groupBy(F.to_date("time").alias("day"))
        .agg(F.count_distinct("person_id").alias("n"))
        .collect()
    }
    est = {r["day"]: r["workers"] for r in daily_workers_estimate(punches).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 20:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_stage_quantiles_rank_within_one_percent(spark, sf001):
    work = read_table(spark, sf001, "work_records")
    got = {r["stage_id"]: r for r in stage_quantiles(work).collect()}
    rows = work.filter((F.col("deleted") == F.lit(False)) & F.col("worker_minutes").isNotNull()).select(
        "stage_id", "worker_minutes").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["stage_id"], []).append(r["worker_minutes"])
    for stage, values in groups.items():
        values.sort()
        n = len(values)
        assert got[stage]["records"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got[stage][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_minutes_model_beats_stage_median(spark, sf001):
    work = read_table(spark, sf001, "work_records")
    split = dt.datetime(2026, 9, 1)
    pred = {r["id"]: r["predicted_minutes"] for r in minutes_model(work, split).collect()}
    live = work.filter(F.col("deleted") == F.lit(False))
    train = live.filter(F.col("worker_minutes").isNotNull() & (F.col("started_at") < F.lit("2026-09-01 00:00:00").cast("timestamp_ntz")))
    medians = {r["stage_id"]: r["m"] for r in train.groupBy("stage_id").agg(F.median(F.col("worker_minutes").cast("double")).alias("m")).collect()}
    overall = train.agg(F.median(F.col("worker_minutes").cast("double"))).first()[0]
    held = live.filter(F.col("started_at") >= F.lit("2026-09-01 00:00:00").cast("timestamp_ntz")).collect()
    assert set(pred) == {r["id"] for r in held}
    assert all(p >= 0 for p in pred.values())
    known = [r for r in held if r["worker_minutes"] is not None]
    mae = sum(abs(float(r["worker_minutes"]) - pred[r["id"]]) for r in known) / len(known)
    base = sum(abs(float(r["worker_minutes"]) - medians.get(r["stage_id"], overall)) for r in known) / len(known)
    assert mae <= 0.95 * base


def test_audit_sample_is_uniform_sized_and_reproducible(spark, sf001):
    ledger = read_table(spark, sf001, "ledger_moves")
    a = audit_sample(ledger, size=5, seed=1)
    b = audit_sample(ledger, size=5, seed=1)
    c = audit_sample(ledger, size=5, seed=2)
    ids_a = sorted(r["id"] for r in a.collect())
    assert ids_a == sorted(r["id"] for r in b.collect())
    assert ids_a != sorted(r["id"] for r in c.collect())
    cand = (
        ledger.filter((F.col("deleted") == F.lit(False)) & (F.col("debit_amount") > 0))
        .select("id", "cost_center_id").distinct()
        .groupBy("cost_center_id").count().collect()
    )
    per = {r["cost_center_id"]: r["count"] for r in a.groupBy("cost_center_id").count().collect()}
    assert per == {r["cost_center_id"]: min(5, r["count"]) for r in cand}
    assert len(ids_a) == len(set(ids_a))
