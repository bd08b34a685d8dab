"""Warehouse reports: position-to-position transfers, balances and reversal checks."""
from millwright.plans.warehouse.transfers import (
    balanced_transfers,
    effective_transfer_moves,
    goods_monthly_transfers,
    unbalanced_transfer_groups,
    warehouse_transfers,
)

__all__ = [
    "balanced_transfers",
    "effective_transfer_moves",
    "goods_monthly_transfers",
    "unbalanced_transfer_groups",
    "warehouse_transfers",
]
