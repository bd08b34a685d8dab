"""Attendance reports: daily punches, booked work, activities and their reconciliation."""
from millwright.plans.attendance.punches import (
    approx_daily_workers,
    daily_attendance,
    duplicate_punches,
    late_punch_corrections,
)
from millwright.plans.attendance.reconciliation import attendance_reconciliation, punch_anomaly_scores

__all__ = [
    "approx_daily_workers",
    "attendance_reconciliation",
    "daily_attendance",
    "duplicate_punches",
    "late_punch_corrections",
    "punch_anomaly_scores",
]
