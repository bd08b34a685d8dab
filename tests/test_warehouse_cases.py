"""Worked cases of the transfer report, computed by hand."""

from __future__ import annotations

from millwright.plans.warehouse.transfers import balanced_items, transfer_totals
from tests.builders import dec, table, ts


def move(i, doc, qty, pos, when="2025-03-10 10:00", stock=1, goods=7, cancels=None):
    return {"id": i, "stock_document_id": doc, "document_type": "TRANSFER", "stock_id": stock, "goods_id": goods,
            "position": pos, "quantity": dec(qty), "moved_at": ts(when), "cancelled_stock_move_id": cancels}


def totals(spark, rows):
    return [tuple(r) for r in transfer_totals(balanced_items(table(spark, "stock_moves", rows))).collect()]


def test_one_leg_out_two_in(spark):
    rows = [move(1, 10, -5, "A"), move(2, 10, 3, "B"), move(3, 10, 2, "C")]
    assert totals(spark, rows) == [(2025, "2025-03", 1, 1, 1), (2025, "CELKEM ZA ROK", 1, 1, 1)]


def test_unbalanced_shapes_give_nothing(spark):
    same_position = [move(1, 10, -5, "A"), move(2, 10, 5, " A ")]
    two_stocks = [move(1, 11, -5, "A", stock=1), move(2, 11, 5, "B", stock=2)]
    reversed_later = [move(1, 12, -5, "A"), move(2, 12, 5, "B"), move(3, 99, 5, "A", when="2028-01-05 08:00", cancels=1)]
    for rows in (same_position, two_stocks, reversed_later):
        assert totals(spark, rows) == []


def test_documents_are_distinct_per_year(spark):
    rows = [
        move(1, 20, -1, "A", when="2025-01-10 10:00", goods=1), move(2, 20, 1, "B", when="2025-01-10 10:00", goods=1),
        move(3, 20, -1, "A", when="2025-02-10 10:00", goods=2), move(4, 20, 1, "B", when="2025-02-10 10:00", goods=2),
    ]
    assert totals(spark, rows) == [
        (2025, "2025-01", 1, 1, 1), (2025, "2025-02", 1, 1, 1), (2025, "CELKEM ZA ROK", 2, 1, 2)]
