"""As-of exchange rates: overlapping, expiring and zero rates."""

from __future__ import annotations

from decimal import Decimal

from millwright.plans.finance.rates import converted_spend, moves_with_rate, segments
from tests.builders import dec, table, ts


def rates(spark, feb_imported=24):
    return table(spark, "currency_rates", [
        {"currency_id": "EUR", "valid_from": ts("2026-01-01 00:00"), "valid_to": None, "imported_rate": dec(25)},
        {"currency_id": "EUR", "valid_from": ts("2026-02-01 00:00"), "valid_to": ts("2026-03-01 00:00"),
         "imported_rate": dec(feb_imported), "fixed_rate": None},
        {"currency_id": "USD", "valid_from": ts("2026-01-01 00:00"), "valid_to": None, "imported_rate": dec(22)},
    ])


def ledger(spark):
    return table(spark, "ledger_moves", [
        {"id": 1, "account_id": 5, "cost_center_id": 1, "time": ts("2026-02-15 10:00"), "debit_amount": dec(600),
         "deleted": False},
        {"id": 2, "account_id": 5, "cost_center_id": 1, "time": ts("2026-03-01 00:00"), "debit_amount": dec(100),
         "deleted": False},
        {"id": 3, "account_id": 5, "cost_center_id": 1, "time": ts("2026-01-05 00:00"), "credit_amount": dec(100),
         "deleted": False},
    ])


def test_newer_rate_wins_until_it_expires(spark):
    got = {r["id"]: r["rate"] for r in moves_with_rate(ledger(spark), rates(spark)).collect()}
    assert got == {1: Decimal("24.000000"), 2: Decimal("25.000000"), 3: Decimal("25.000000")}


def test_zero_rate_has_no_fallback(spark):
    got = {r["id"]: r["rate"] for r in moves_with_rate(ledger(spark), rates(spark, feb_imported=0)).collect()}
    assert got[1] is None
    row = converted_spend(moves_with_rate(ledger(spark), rates(spark, feb_imported=0))).collect()[0]
    assert row["moves_without_rate"] == 1 and row["spent_converted"] is None and row["move_count"] == 3


def test_segments_are_disjoint_and_cover_the_rows(spark):
    segs = sorted((r["seg_from"], r["seg_to"], r["rate"]) for r in segments(rates(spark)).collect())
    assert segs == [
        (ts("2026-01-01 00:00"), ts("2026-02-01 00:00"), Decimal("25.000000")),
        (ts("2026-02-01 00:00"), ts("2026-03-01 00:00"), Decimal("24.000000")),
        (ts("2026-03-01 00:00"), None, Decimal("25.000000")),
    ]
