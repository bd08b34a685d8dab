"""Cost centres, accounts and the budgets stored in account attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import labels
from millwright.functions import json_map, json_text, localized, strip_code_prefix
from millwright.operators.joins import pairs_of_dimensions
from millwright.sources import read_table

# Codes of the production and overhead cost centres the finance reports cover.
CENTER_CODES = ("510", "512", "515", "520", "530", "536", "540", "550", "553", "560", "570")
# Name fragments (matched case-insensitively) that also select a cost centre.
CENTER_NAME_FRAGMENTS = (
    "Montáž",
    "Elektromontáž",
    "Předvýroba",
    "Výroba",
    "Konstrukce",
    "Servis",
    "Obchod",
    "Ekonomika",
    "Provoz",
    "Vedení",
    "IT",
)
# Accounts kept besides the 5xx cost accounts: the two subsidy accounts.
SUBSIDY_ACCOUNTS = ("648200", "346100")
WAGE_PREFIX = "52"
BUDGET_KEY_PATTERN = r"^rozpocet_([0-9]{4})_(.*)$"
BUDGET_TYPE = "decimal(18,2)"


def is_selected_center(
    code: Column, name2: Column, codes: Sequence[str] = CENTER_CODES, fragments: Sequence[str] = CENTER_NAME_FRAGMENTS
) -> Column:
    """Code on the list (exact, untrimmed) or a name fragment in name key '2' (NULL name fails)."""
    by_name = F.lit(False)
    for frag in fragments:
        by_name = by_name | F.coalesce(name2.ilike(f"%{frag}%"), F.lit(False))
    return F.coalesce(code.isin(list(codes)), F.lit(False)) | by_name


def selected_centers(
    centers: DataFrame, codes: Sequence[str] = CENTER_CODES, fragments: Sequence[str] = CENTER_NAME_FRAGMENTS
) -> DataFrame:
    """Selected cost centres with trimmed code and display label (code, two spaces, bare name)."""
    name2 = json_text("name", "2")
    code = F.trim("code")
    return centers.filter(is_selected_center(F.col("code"), name2, codes, fragments)).select(
        F.col("id").alias("cost_center_id"),
        code.alias("code"),
        F.concat(code, F.lit("  "), F.coalesce(strip_code_prefix(name2), F.lit(""))).alias("label"),
    )


def account_category(number: Column, category_labels: Mapping[str, str] = labels.ACCOUNT_CATEGORY) -> Column:
    return (
        F.when(number.startswith(WAGE_PREFIX), F.lit(category_labels["wages"]))
        .when(number.isin(list(SUBSIDY_ACCOUNTS)), F.lit(category_labels["subsidies"]))
        .otherwise(F.lit(category_labels["other"]))
    )


def cost_accounts(accounts: DataFrame) -> DataFrame:
    """Cost (5xx) and subsidy accounts with their category; numbers are not trimmed."""
    number = F.col("number")
    return accounts.filter(number.startswith("5") | number.isin(list(SUBSIDY_ACCOUNTS))).select(
        F.col("id").alias("account_id"),
        number.alias("account_number"),
        json_text("name", "2").alias("account_name"),
        account_category(number).alias("category"),
        "free_attributes",
    )


def budget_value(text: Column) -> Column:
    """Budget text read as a number: spaces trimmed, blank (or unreadable) as unset."""
    t = F.trim(text)
    return F.when(t != "", t.try_cast(BUDGET_TYPE))


def budget_entries(accounts: DataFrame) -> DataFrame:
    """One row per budget key of the account attributes: account, year, centre code, raw and parsed value.

    The attributes are parsed once to a map and exploded; accounts with
    NULL or unparseable attributes give no rows.
    """
    entries = accounts.select(F.col("id").alias("account_id"), F.explode(json_map("free_attributes")).alias("key", "raw_value"))
    return entries.filter(F.col("key").rlike(BUDGET_KEY_PATTERN)).select(
        "account_id",
        F.regexp_extract("key", BUDGET_KEY_PATTERN, 1).cast("int").alias("year"),
        F.regexp_extract("key", BUDGET_KEY_PATTERN, 2).alias("cost_center_code"),
        "raw_value",
        budget_value(F.col("raw_value")).alias("budget"),
    )


def matrix(centers: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Budget of every selected centre and cost account pair for ``year`` (NULL when unset)."""
    sel = selected_centers(centers).select("cost_center_id", "code")
    acc = cost_accounts(accounts).select("account_id", "free_attributes")
    key = F.concat(F.lit(f"rozpocet_{year}_"), F.col("code"))
    return pairs_of_dimensions(acc, sel).select(
        "cost_center_id",
        "account_id",
        F.lit(year).cast("int").alias("year"),
        budget_value(F.try_element_at(json_map("free_attributes"), key)).alias("budget"),
    )


def names(centers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One display label per cost centre and account: localised name keys 2, then 1, then cs."""
    keys = ["2", "1", "cs"]
    return centers.select(F.lit("cost_center").alias("entity"), "id", localized("name", keys).alias("label")).unionByName(
        accounts.select(F.lit("account").alias("entity"), "id", localized("name", keys).alias("label"))
    )


# ---- reports over a table folder -------------------------------------------------------------


def select_cost_centers(spark: SparkSession, base: str) -> DataFrame:
    """Production and overhead cost centres with their display labels."""
    return selected_centers(read_table(spark, base, "cost_centers"))


def classify_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Cost and subsidy accounts classified as wages, subsidies or other costs."""
    return cost_accounts(read_table(spark, base, "accounts")).drop("free_attributes")


def budget_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Every budget entry of the account attributes, one row per account, year and centre code."""
    return budget_entries(read_table(spark, base, "accounts"))


def budget_matrix(spark: SparkSession, base: str, year: int = 2026) -> DataFrame:
    """Yearly budget of every selected cost centre and cost account."""
    return matrix(read_table(spark, base, "cost_centers"), read_table(spark, base, "accounts"), year)


def localized_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display text of every cost centre and account name."""
    return names(read_table(spark, base, "cost_centers"), read_table(spark, base, "accounts"))
