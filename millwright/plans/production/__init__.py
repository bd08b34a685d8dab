"""Production reports: booked time against standards, stage statistics and a minutes model."""
from millwright.plans.production.standards import (
    approx_stage_duration_quantiles,
    record_variance,
    sales_order_labour,
    stage_month_efficiency,
    time_vs_standard,
    time_vs_standard_by_order,
    work_minutes_model,
)

__all__ = [
    "approx_stage_duration_quantiles",
    "record_variance",
    "sales_order_labour",
    "stage_month_efficiency",
    "time_vs_standard",
    "time_vs_standard_by_order",
    "work_minutes_model",
]
