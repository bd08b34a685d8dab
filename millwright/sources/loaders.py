"""Validating loaders: declared schema in, partitioned table and quarantine out.

Each loader reads a source with its declared schema, splits rows into
valid and invalid by explicit checks, writes the valid rows to a table
partitioned by a date column and the invalid ones, with the first failed
check as ``reason``, to a quarantine table.  Both writes overwrite what a
previous run of the same load wrote, so a rerun on the same input leaves
the same tables.  The returned DataFrame reads the written table back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions import first_of_month
from millwright.session import source_tag, table_root
from millwright.sources.tables import SCHEMAS, read_table


def split_valid(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Rows passing every check, and the others with the first failed check's name as ``reason``."""
    reason = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    tagged = df.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def write_partitioned(df: DataFrame, path: str, partition: str) -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``partition``.

    The rebalance hint groups rows of a partition value into few files while
    letting adaptive execution split a value holding a large share of rows.
    """
    df.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(path)


def load_table(
    df: DataFrame,
    target: str,
    quarantine: str,
    checks: Sequence[tuple[str, Column]],
    partition: str,
    partition_value: Column,
) -> DataFrame:
    """Validate, write the partitioned table and the quarantine, and read the table back."""
    valid, invalid = split_valid(df, checks)
    out = valid.withColumn(partition, partition_value)
    write_partitioned(out, target, partition)
    invalid.write.mode("overwrite").parquet(quarantine)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(partition, T.DateType(), True)])
    spark = df.sparkSession
    return spark.read.schema(schema).parquet(target).select(*[f.name for f in schema.fields])


def punch_checks() -> list[tuple[str, Column]]:
    """Checks of a punch: id, person and time present, type exactly ARRIVE or LEAVE."""
    return [
        ("missing id", F.col("id").isNotNull()),
        ("missing person", F.col("person_id").isNotNull()),
        ("missing time", F.col("time").isNotNull()),
        ("unknown type", F.col("type").isin("ARRIVE", "LEAVE")),
    ]


def ledger_checks() -> list[tuple[str, Column]]:
    """Checks of a ledger row: posting time and account present."""
    return [
        ("missing posting time", F.col("time").isNotNull()),
        ("missing account", F.col("account_id").isNotNull()),
    ]


def stock_checks() -> list[tuple[str, Column]]:
    """Checks of a stock move: id, document, time and quantity present."""
    return [
        ("missing id", F.col("id").isNotNull()),
        ("missing document", F.col("stock_document_id").isNotNull()),
        ("missing time", F.col("moved_at").isNotNull()),
        ("missing quantity", F.col("quantity").isNotNull()),
    ]


def _paths(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    root = f"{table_root(spark)}/{name}-{source_tag(base)}"
    return f"{root}/table", f"{root}/quarantine"


def punches_into(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Load punches into a table partitioned by ``day``; repeated punches are data and stay."""
    return load_table(df, target, quarantine, punch_checks(), "day", F.to_date("time"))


def ledger_into(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Load ledger rows into a table partitioned by ``posting_month``; the ledger is a bag, copies stay."""
    return load_table(df, target, quarantine, ledger_checks(), "posting_month", first_of_month("time"))


def stock_moves_into(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Load stock moves into a table partitioned by ``move_month``."""
    return load_table(df, target, quarantine, stock_checks(), "move_month", first_of_month("moved_at"))


# ---- jobs over a table folder ----------------------------------------------------------------


def load_attendance_punches(spark: SparkSession, base: str) -> DataFrame:
    """Load raw punches into a day-partitioned table, quarantining invalid rows."""
    return punches_into(read_table(spark, base, "attendance_records"), *_paths(spark, "attendance_punches", base))


def load_ledger_moves(spark: SparkSession, base: str) -> DataFrame:
    """Load the ledger export into a month-partitioned table, quarantining rows without time or account."""
    return ledger_into(read_table(spark, base, "ledger_moves"), *_paths(spark, "ledger_moves", base))


def load_stock_moves(spark: SparkSession, base: str) -> DataFrame:
    """Load stock moves into a month-partitioned table, quarantining invalid rows."""
    return stock_moves_into(read_table(spark, base, "stock_moves"), *_paths(spark, "stock_moves", base))


__all__ = ["SCHEMAS", "load_attendance_punches", "load_ledger_moves", "load_stock_moves"]
