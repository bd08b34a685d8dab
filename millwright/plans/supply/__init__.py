"""Supply-graph reports: the planner's supply matches and the batch genealogy as graphs."""

from millwright.plans.supply.graphs import (
    batch_genealogy_reach,
    consuming_order_links,
    planning_reach,
    supply_bounded_reach,
    supply_components,
    supply_graph_cycles,
    supply_paths,
)

__all__ = [
    "batch_genealogy_reach",
    "consuming_order_links",
    "planning_reach",
    "supply_bounded_reach",
    "supply_components",
    "supply_graph_cycles",
    "supply_paths",
]
