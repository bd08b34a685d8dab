"""Reports without a fixed output, checked against brute-force recomputation and worked cases."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from millwright.sources import read_table
from millwright.streaming.jobs import ledger_spend_stream, open_breaks_stream


def test_ledger_stream_equals_batch(spark, sf0001):
    got = ledger_spend_stream(spark, sf0001, tempfile.mkdtemp(prefix="millwright-test-"))
    moves = read_table(spark, sf0001, "ledger_moves").filter((F.col("deleted") == F.lit(False)) & F.col("time").isNotNull())
    want = {}
    for r in moves.collect():
        k = (r["cost_center_id"], r["account_id"], r["time"].date().replace(day=1))
        s, n = want.get(k, (0, 0))
        want[k] = (s + (r["debit_amount"] or 0) - (r["credit_amount"] or 0), n + 1)
    assert {(r[0], r[1], r[2]): (r[3], r[4]) for r in got.collect()} == want


def test_open_breaks_stream_equals_brute_force(spark, sf0001):
    got = {r["leave_id"] for r in open_breaks_stream(spark, sf0001, tempfile.mkdtemp(prefix="millwright-test-")).collect()}
    punches = read_table(spark, sf0001, "attendance_records").filter(F.col("is_break") == F.lit(True)).collect()
    days = {}
    for p in punches:
        days.setdefault((p["person_id"], p["time"].date() if p["time"] else None), []).append(p)
    want = set()
    for rows in days.values():
        rows.sort(key=lambda p: (p["time"], p["id"]))
        for i, p in enumerate(rows):
            nxt = rows[i + 1]["type"] if i + 1 < len(rows) else None
            if p["type"] == "LEAVE" and nxt != "ARRIVE":
                want.add(p["id"])
    assert got == want
