"""Forecasts and leave risk on rows whose answer is known."""

from __future__ import annotations

from millwright.plans.finance.ledger import spend_forecast


def test_centre_without_a_code_has_a_forecast_of_its_own(spark, sf001):
    rows = spend_forecast(spark, sf001).filter("code is null").collect()
    assert rows and any(r["forecast_spent"] != 0 for r in rows)
