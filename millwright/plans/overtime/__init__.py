"""Overtime reports: requests, their batch and orders, real attendance and breaks."""
from millwright.plans.overtime.reports import (
    overtime_leave_risk,
    overtime_net_hours,
    overtime_requests,
    planned_demand_links,
    reached_machine_serials,
    supply_closure,
)

__all__ = [
    "overtime_leave_risk",
    "overtime_net_hours",
    "overtime_requests",
    "planned_demand_links",
    "reached_machine_serials",
    "supply_closure",
]
