"""Finance reports: cost centres, accounts, budgets, exchange rates and ledger spend."""

from millwright.plans.finance.dimensions import (
    budget_attributes,
    budget_matrix,
    classify_accounts,
    localized_labels,
    select_cost_centers,
)
from millwright.plans.finance.ledger import (
    budget_vs_actual,
    cost_center_expenses,
    ledger_repeated_rows,
    monthly_cost_center_spend,
    sample_ledger_audit,
    spend_forecast,
    supplier_spend_ranking,
)
from millwright.plans.finance.rates import rate_as_of, rate_segments, strict_converted_spend

__all__ = [
    "budget_attributes",
    "budget_matrix",
    "budget_vs_actual",
    "classify_accounts",
    "cost_center_expenses",
    "ledger_repeated_rows",
    "localized_labels",
    "monthly_cost_center_spend",
    "rate_as_of",
    "rate_segments",
    "sample_ledger_audit",
    "select_cost_centers",
    "spend_forecast",
    "strict_converted_spend",
    "supplier_spend_ranking",
]
