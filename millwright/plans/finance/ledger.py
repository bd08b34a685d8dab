"""Ledger reports: expense postings, budget against actual, monthly spend, suppliers, audits.

``ledger_moves`` is an export in which about one row in two hundred appears
twice, identical in every column; reports count such copies as the export
does unless they say otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions import json_text, ntz, strip_code_prefix
from millwright.functions.rows import live
from millwright.plans.finance.dimensions import budget_entries, cost_accounts, is_selected_center, selected_centers
from millwright.plans.finance.rates import DEFAULT_CURRENCY, converted_spend, moves_with_rate
from millwright.sources import read_table

# Account prefixes left out of the expense listing.
EXCLUDED_ACCOUNT_PREFIXES = ("521", "524", "527", "551", "563")
# Document types containing this text (case-insensitively) are internal and not listed.
INTERNAL_DOCUMENT_MARK = "interní"


def supplier_name(unknown: str = labels.UNKNOWN_SUPPLIER) -> F.Column:
    return F.coalesce(F.col("supplier_address_name"), F.col("supplier_company_name"), F.lit(unknown))


def expense_lines(
    ledger: DataFrame,
    accounts: DataFrame,
    centers: DataFrame,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    end_inclusive: dt.datetime = dt.datetime(2026, 12, 31),
) -> DataFrame:
    """Positive debits on 5xx cost accounts of selected centres, with document and supplier.

    The period is closed at both ends: ``end_inclusive`` at midnight keeps
    that midnight but not later postings of the same day.  The dimension
    filters run on the small tables before the joins.
    """
    number = F.col("number")
    excluded = F.lit(False)
    for prefix in EXCLUDED_ACCOUNT_PREFIXES:
        excluded = excluded | number.startswith(prefix)
    acc = accounts.filter(number.startswith("5") & ~excluded).select(
        F.col("id").alias("account_id"), number.alias("account_number"), json_text("name", "2").alias("account_name")
    )
    name2 = json_text("name", "2")
    cc = centers.filter(is_selected_center(F.col("code"), name2)).select(
        F.col("id").alias("cost_center_id"),
        F.concat(F.col("code"), F.lit("  "), strip_code_prefix(name2)).alias("cost_center"),
    )
    doc_type = json_text("document_type", "2")
    moves = live(ledger).filter(
        (F.col("document_deleted") == F.lit(False))
        & F.col("accounting_document_id").isNotNull()
        & (F.col("debit_amount") > 0)
        & (F.col("time") >= ntz(start))
        & (F.col("time") <= ntz(end_inclusive))
        & ~doc_type.ilike(f"%{INTERNAL_DOCUMENT_MARK}%")
    )
    return (
        moves.join(acc, "account_id", "inner")
        .join(cc, "cost_center_id", "inner")
        .select(
            "document_number",
            F.col("received_document_number").alias("payment_reference"),
            doc_type.alias("document_type"),
            supplier_name().alias("supplier"),
            "cost_center",
            "account_number",
            "account_name",
            F.to_date("time").alias("posting_date"),
            "issue_date",
            "due_date",
            json_text("text", "2").alias("detail"),
            F.col("debit_amount").alias("net_amount"),
        )
    )


def budget_report(
    ledger: DataFrame,
    accounts: DataFrame,
    centers: DataFrame,
    rates: DataFrame,
    year: int = 2026,
    currency: str = DEFAULT_CURRENCY,
    status_labels: Mapping[str, str] = labels.BUDGET_STATUS,
) -> DataFrame:
    """Per selected centre and cost account of ``year``: budget, spend, remainder, status, converted spend.

    Kept are the pairs with a budget or with moves.  Budget pairs come from
    exploding the account attributes and joining on the trimmed centre code;
    spend pairs from one aggregation of the year's moves; the two are fully
    joined on (centre, account), so no centre-by-account product is built.
    """
    sel = selected_centers(centers)
    acc = cost_accounts(accounts).drop("free_attributes")
    budgets = (
        budget_entries(accounts)
        .filter((F.col("year") == year) & F.col("budget").isNotNull())
        .join(sel.select("cost_center_id", F.col("code").alias("cost_center_code")), "cost_center_code")
        .join(acc.select("account_id"), "account_id", "left_semi")
        .select("cost_center_id", "account_id", "budget")
    )
    moves = (
        moves_with_rate(ledger, rates, year, currency)
        .join(sel.select("cost_center_id"), "cost_center_id", "left_semi")
        .join(acc.select("account_id"), "account_id", "left_semi")
    )
    spend = converted_spend(moves)
    pairs = budgets.join(spend, ["cost_center_id", "account_id"], "full")
    spent = F.coalesce(F.col("spent"), F.lit(0))
    budget = F.col("budget")
    status = (
        F.when(budget.isNull(), F.lit(status_labels["unset"]))
        .when(spent > budget, F.lit(status_labels["exceeded"]))
        .when(spent == budget, F.lit(status_labels["exhausted"]))
        .otherwise(F.lit(status_labels["within"]))
    )
    return (
        pairs.join(sel, "cost_center_id", "left")
        .join(acc, "account_id", "left")
        .select(
            F.lit(year).cast("int").alias("year"),
            F.col("code").alias("cost_center_code"),
            F.col("label").alias("cost_center"),
            "account_number",
            "account_name",
            "category",
            F.round(budget, 2).cast("decimal(18,2)").alias("budget"),
            F.round(spent, 2).cast("decimal(28,2)").alias("spent"),
            F.round(budget - spent, 2).cast("decimal(28,2)").alias("remaining"),
            F.round(F.lit(100) * spent / F.nullif(budget, F.lit(0)), 2).cast("decimal(28,2)").alias("spent_pct"),
            status.alias("budget_status"),
            F.round(
                F.when(F.col("move_count").isNull(), F.lit(0)).otherwise(F.col("spent_converted")), 2
            ).cast("decimal(38,2)").alias("spent_converted"),
            F.coalesce("move_count", F.lit(0)).alias("move_count"),
            F.coalesce("moves_without_rate", F.lit(0)).alias("moves_without_rate"),
        )
        .orderBy(F.col("cost_center_code").asc_nulls_last(), F.col("account_number").asc_nulls_last())
    )


def monthly_spend(ledger: DataFrame, accounts: DataFrame, centers: DataFrame) -> DataFrame:
    """Net spend per centre code and account category by month, plus a yearly row per centre and category."""
    acc = cost_accounts(accounts).select("account_id", "category")
    cc = centers.select(F.col("id").alias("cost_center_id"), F.trim("code").alias("code"))
    zero = F.lit(0).cast("decimal(18,4)")
    moves = (
        live(ledger)
        .filter(F.col("time").isNotNull())
        .join(acc, "account_id", "inner")
        .join(cc, "cost_center_id", "inner")
        .select(
            "code",
            "category",
            F.year("time").alias("year"),
            F.month("time").alias("month"),
            (F.coalesce("debit_amount", zero) - F.coalesce("credit_amount", zero)).alias("amount"),
        )
    )
    return moves.groupingSets(
        [["code", "category", "year", "month"], ["code", "category", "year"]], "code", "category", "year", "month"
    ).agg(F.sum("amount").cast("decimal(28,4)").alias("spent"), F.count(F.lit(1)).alias("moves")).select(
        "code", "category", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "spent", "moves"
    )


def top_suppliers(ledger: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` suppliers by posted expense per year, with their share of that year.

    Spend is aggregated per (year, supplier) first; the ranking window keeps
    ``top`` rows per year and Spark applies that limit within each task
    before the shuffle, so a year with many suppliers stays cheap.
    """
    spend = (
        live(ledger)
        .filter((F.col("document_deleted") == F.lit(False)) & (F.col("debit_amount") > 0) & F.col("time").isNotNull())
        .groupBy(F.year("time").alias("year"), supplier_name().alias("supplier"))
        .agg(F.sum("debit_amount").cast("decimal(28,4)").alias("spend"))
    )
    totals = spend.groupBy("year").agg(F.sum("spend").alias("year_total"))
    order = Window.partitionBy("year").orderBy(F.col("spend").desc(), F.col("supplier").asc())
    ranked = spend.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "year").select(
        F.col("year").cast("int").alias("year"),
        F.col("rank").cast("int").alias("rank"),
        "supplier",
        "spend",
        (F.col("spend").cast("double") / F.col("year_total").cast("double")).alias("share"),
    )


def repeated_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows exported more than once, identical in every column, and the debit they double count."""
    groups = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    return groups.select(
        "id",
        "accounting_document_id",
        "copies",
        ((F.col("copies") - 1) * F.coalesce("debit_amount", F.lit(0).cast("decimal(18,4)")))
        .cast("decimal(28,4)")
        .alias("excess_debit"),
    )


def audit_sample(ledger: DataFrame, size: int = 50, seed: int = 20260101) -> DataFrame:
    """Up to ``size`` distinct live expense postings per cost centre, drawn reproducibly.

    Each candidate id gets a pseudo-random priority, a 64-bit hash of the
    id and the seed, so every subset of a centre's candidates is equally
    likely and the same seed gives the same sample.  The per-centre limit is
    applied within each task before the shuffle, so a centre holding a third
    of the ledger sends only ``size`` rows per task.
    """
    candidates = (
        live(ledger)
        .filter(F.col("debit_amount") > 0)
        .select("id", "cost_center_id", "account_id", "time", "debit_amount")
        .dropDuplicates(["id"])
    )
    priority = F.xxhash64(F.col("id"), F.lit(seed))
    order = Window.partitionBy("cost_center_id").orderBy(priority, F.col("id"))
    return (
        candidates.withColumn("pick", F.row_number().over(order))
        .filter(F.col("pick") <= size)
        .select("id", "cost_center_id", "account_id", "time", "debit_amount")
    )


def spend_outlook(
    ledger: DataFrame,
    accounts: DataFrame,
    centers: DataFrame,
    as_of: dt.date = dt.date(2027, 1, 1),
    horizon_months: int = 3,
) -> DataFrame:
    """Monthly net spend forecast per centre code and account category for the quarter after ``as_of``.

    History is every month before ``as_of`` from the group's first posting,
    with months without postings counted as zero.  The forecast blends a
    least-squares trend (``regr_slope``/``regr_intercept`` aggregates) with
    the mean of the last three months, half each; groups with fewer than
    three months get the mean alone.  All of it is per-group aggregation:
    one shuffle of monthly totals, no data on the driver.
    """
    monthly = (
        monthly_spend(ledger, accounts, centers)
        .filter(F.col("month").isNotNull())
        .select("code", "category", F.make_date("year", "month", F.lit(1)).alias("month"), "spent")
        .filter(F.col("month") < F.lit(as_of))
    )
    span = monthly.groupBy("code", "category").agg(F.min("month").alias("first_month"))
    last_month = F.add_months(F.lit(as_of), -1)
    grid = span.select(
        "code",
        "category",
        "first_month",
        F.explode(F.sequence("first_month", F.trunc(last_month, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    # The centre without a code has a history too, so codes are compared with NULL equal to NULL.
    spent = monthly.select(*[F.col(c).alias(f"own_{c}") for c in ("code", "category", "month")], "spent")
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in ("code", "category", "month")]
    filled = grid.join(spent, same, "left").select(
        "code",
        "category",
        "month",
        F.months_between("month", "first_month").cast("int").alias("t"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("y"),
    )
    recent_from = F.add_months(F.trunc(F.lit(as_of), "month"), -3)
    fit = filled.groupBy("code", "category").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg(F.when(F.col("month") >= recent_from, F.col("y"))).alias("recent_mean"),
        F.max("t").alias("last_t"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("step")
    ahead = fit.select("*", steps)
    trend = F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step"))
    forecast = F.when(
        (F.col("history_months") >= 3) & F.col("slope").isNotNull(), (trend + F.col("recent_mean")) / 2
    ).otherwise(F.coalesce(F.col("recent_mean"), F.lit(0.0)))
    return ahead.select(
        "code",
        "category",
        F.add_months(F.trunc(F.lit(as_of), "month"), F.col("step") - 1).alias("month"),
        F.round(forecast, 2).cast("decimal(28,2)").alias("forecast_spent"),
        "history_months",
        F.round("slope", 2).alias("monthly_trend"),
    )


# ---- reports over a table folder -------------------------------------------------------------


def cost_center_expenses(spark: SparkSession, base: str) -> DataFrame:
    """Every 2026 expense posting on production and overhead cost centres."""
    return expense_lines(
        read_table(spark, base, "ledger_moves"), read_table(spark, base, "accounts"), read_table(spark, base, "cost_centers")
    ).orderBy(F.col("cost_center").asc_nulls_last(), "posting_date", F.col("document_number").asc_nulls_last())


def budget_vs_actual(spark: SparkSession, base: str, year: int = 2026, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Budget against net and converted spend per selected centre and cost account."""
    return budget_report(
        read_table(spark, base, "ledger_moves"),
        read_table(spark, base, "accounts"),
        read_table(spark, base, "cost_centers"),
        read_table(spark, base, "currency_rates"),
        year,
        currency,
    )


def monthly_cost_center_spend(spark: SparkSession, base: str) -> DataFrame:
    """Net spend per centre code and category by month, with yearly subtotals."""
    return monthly_spend(
        read_table(spark, base, "ledger_moves"), read_table(spark, base, "accounts"), read_table(spark, base, "cost_centers")
    )


def supplier_spend_ranking(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ten largest suppliers by posted expense per year, with their share."""
    return top_suppliers(read_table(spark, base, "ledger_moves"), top)


def ledger_repeated_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows exported more than once and the amount they would double count."""
    return repeated_rows(read_table(spark, base, "ledger_moves"))


def sample_ledger_audit(spark: SparkSession, base: str, size: int = 50, seed: int = 20260101) -> DataFrame:
    """A reproducible random audit sample of live expense postings per cost centre."""
    return audit_sample(read_table(spark, base, "ledger_moves"), size, seed)


def spend_forecast(spark: SparkSession, base: str, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Next quarter's monthly net spend per cost centre code and account category."""
    return spend_outlook(
        read_table(spark, base, "ledger_moves"),
        read_table(spark, base, "accounts"),
        read_table(spark, base, "cost_centers"),
        as_of,
    )
