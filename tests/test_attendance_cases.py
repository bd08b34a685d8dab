"""Worked cases of the attendance reconciliation, computed by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from millwright.plans.attendance.reconciliation import reconcile
from tests.builders import dec, table, ts

OK = "V pořádku"
MISSING = "CHYBÍ DOCHÁZKA"


def run(spark, punches=(), work=(), activities=(), people=None):
    people = people or [{"id": 1, "firstname": "Jana", "lastname": "Nová", "cost_center_id": 1}]
    centers = [{"id": 1, "code": "510", "name": '{"2": "510 Montáž"}', "deleted": False}]
    df = reconcile(
        table(spark, "attendance_records", list(punches)),
        table(spark, "work_records", list(work)),
        table(spark, "activities", list(activities)),
        table(spark, "people", people),
        table(spark, "cost_centers", centers),
    )
    return {r["day"].isoformat(): r for r in df.collect()}


def punch(i, t, kind, person=1):
    return {"id": i, "person_id": person, "time": ts(t), "type": kind, "is_break": False, "created_at": ts(t)}


def work(i, start, minutes, person=1):
    return {"id": i, "person_id": person, "started_at": ts(start), "created_at": ts(start),
            "worker_minutes": dec(minutes), "deleted": False}


def activity(i, start, end, person=1):
    return {"id": i, "person_id": person, "started_at": ts(start), "finished_at": ts(end), "deleted": False}


def test_arrival_only_gets_a_default_shift(spark):
    r = run(spark, punches=[punch(1, "2026-03-02 07:00", "ARRIVE")])["2026-03-02"]
    assert r["left_at"] == ts("2026-03-02 15:00") and r["attendance_hours"] == Decimal("7.50")
    assert r["attendance_status"] == OK


def test_leave_only_counts_from_six(spark):
    r = run(spark, punches=[punch(1, "2026-03-02 10:00", "LEAVE")])["2026-03-02"]
    assert r["attendance_hours"] == Decimal("3.50") and r["attendance_status"] == OK


@pytest.mark.parametrize("firstname", [None])
def test_unnamed_person_has_no_row(spark, firstname):
    people = [{"id": 1, "firstname": firstname, "lastname": "Nová", "cost_center_id": 1}]
    assert run(spark, punches=[punch(1, "2026-03-02 07:00", "ARRIVE")], people=people) == {}


def test_activity_only_day_has_no_row(spark):
    assert run(spark, activities=[activity(1, "2026-03-02 08:00", "2026-03-02 09:00")]) == {}
