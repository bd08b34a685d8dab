"""Sales orders: the machines they build, the batches that serve them, and broken references."""

from millwright.plans.orders.attribution import (
    batch_lineage_orders,
    batch_sales_order,
    goods_plan_orders,
    order_machines,
    overtime_order_links,
    routing_time_orders,
)

__all__ = [
    "batch_lineage_orders",
    "batch_sales_order",
    "goods_plan_orders",
    "order_machines",
    "overtime_order_links",
    "routing_time_orders",
]
