"""Streaming jobs: per-day attendance, ledger spend, open breaks and transfer totals.

Each job reads a table folder as a file stream with the declared schema,
keeps its state in a checkpoint location (so a restarted job resumes where
it stopped) and maintains a result table through ``foreachBatch``.  Runs
use the ``availableNow`` trigger: everything present is processed in one or
more micro-batches and the query stops; the same job on a continuous
trigger keeps the table current.  A result is replaced by a whole new version, so a stop
at any moment leaves the version before it, on which the micro-batch is applied again.

* Attendance and ledger spend are streaming aggregations in update mode
  without a watermark: every punch or posting counts however late it
  arrives, and the state is one row per key (person-day, centre-account-
  month), which stays small.
* Open breaks and transfer totals depend on the order of events or on
  reversals that arrive after the moves they cancel.  Each micro-batch is
  appended to a raw table (one partition per batch id, so a replayed batch
  overwrites itself) and the keys it touches are recomputed from the raw
  table: the person-days of its break punches, or the transfer totals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions import first_of_month
from millwright.plans.warehouse.transfers import ITEM_KEYS, balanced_items, transfer_totals
from millwright.session import cut_lineage, source_tag, table_root
from millwright.sources.tables import SCHEMAS
from millwright.sources.versions import VersionedTable

KEY_COLS = {
    "daily_attendance": ["person_id", "day"],
    "ledger_spend": ["cost_center_id", "account_id", "month"],
}


def _root(spark: SparkSession, name: str, base: str) -> str:
    return f"{table_root(spark)}/stream-{name}-{source_tag(base)}"


def read_stream(
    spark: SparkSession, base: str, table: str, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    ``source`` names a folder into which the table's files land; without it
    the table ``<table>.parquet`` in ``base`` is read: its part files when it is a
    folder, else the single file.
    ``files_per_batch`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source is not None:
        return reader.parquet(source)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(f"{base}/{table}.parquet")
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    """Whether all ``keys`` are equal, NULL keys being equal too."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_keys(batch: DataFrame, target: VersionedTable, keys: list[str]) -> None:
    """Replace the rows of ``target`` whose keys appear in ``batch`` by ``batch``'s rows."""
    old = target.read()
    target.replace(batch if old is None else old.join(batch, _same_keys(old, batch, keys), "left_anti").unionByName(batch))


def run_available(query_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str) -> None:
    """Process every available input, then stop; progress lives in ``checkpoint``."""
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("first_arrival", T.TimestampNTZType(), True),
        T.StructField("last_leave", T.TimestampNTZType(), True),
    ]
)

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("cost_center_id", T.LongType(), True),
        T.StructField("account_id", T.LongType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("spent", T.DecimalType(28, 4), True),
        T.StructField("move_count", T.LongType(), True),
    ]
)

OPEN_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("leave_id", T.LongType(), True),
        T.StructField("left_at", T.TimestampNTZType(), True),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("outgoing_moves", T.LongType(), True),
        T.StructField("documents", T.LongType(), True),
        T.StructField("items", T.LongType(), True),
    ]
)


def daily_attendance_stream(
    spark: SparkSession, base: str, root: str, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per person and day, first arrival and last leave, kept current as punches stream in."""
    punches = read_stream(spark, base, "attendance_records", source, files_per_batch)
    agg = punches.groupBy("person_id", F.to_date("time").alias("day")).agg(
        F.min(F.when(F.col("type") == "ARRIVE", F.col("time"))).alias("first_arrival"),
        F.max(F.when(F.col("type") == "LEAVE", F.col("time"))).alias("last_leave"),
    )
    target = VersionedTable(spark, f"{root}/result", DAILY_SCHEMA)

    def handle(batch: DataFrame, _: int) -> None:
        upsert_keys(batch.select(*DAILY_SCHEMA.names), target, KEY_COLS["daily_attendance"])

    run_available(agg, f"{root}/checkpoint", handle, "update")
    return target.rows()


def ledger_spend_stream(
    spark: SparkSession, base: str, root: str, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Net spend and live move count per centre, account and month from a stream of ledger rows."""
    moves = read_stream(spark, base, "ledger_moves", source, files_per_batch).filter(
        (F.col("deleted") == F.lit(False)) & F.col("time").isNotNull()
    )
    zero = F.lit(0).cast("decimal(18,4)")
    agg = moves.groupBy("cost_center_id", "account_id", first_of_month("time").alias("month")).agg(
        F.sum(F.coalesce("debit_amount", zero) - F.coalesce("credit_amount", zero)).cast("decimal(28,4)").alias("spent"),
        F.count(F.lit(1)).alias("move_count"),
    )
    target = VersionedTable(spark, f"{root}/result", SPEND_SCHEMA)

    def handle(batch: DataFrame, _: int) -> None:
        upsert_keys(batch.select(*SPEND_SCHEMA.names), target, KEY_COLS["ledger_spend"])

    run_available(agg, f"{root}/checkpoint", handle, "update")
    return target.rows()


def open_leaves(break_punches: DataFrame) -> DataFrame:
    """Break LEAVE punches whose next break punch of the person's day is not an ARRIVE, or is missing."""
    w = Window.partitionBy("person_id", "day").orderBy("time", "id")
    seq = break_punches.withColumn("next_type", F.lead("type").over(w))
    return seq.filter(
        (F.col("type") == "LEAVE") & ~F.coalesce(F.col("next_type") == "ARRIVE", F.lit(False))
    ).select("person_id", "day", F.col("id").alias("leave_id"), F.col("time").alias("left_at"))


def open_breaks_stream(
    spark: SparkSession, base: str, root: str, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Break departures without a return the same day, revised as late punches arrive."""
    raw_path, target = f"{root}/raw", VersionedTable(spark, f"{root}/result", OPEN_SCHEMA)
    punches = read_stream(spark, base, "attendance_records", source, files_per_batch).filter(
        F.col("is_break") == F.lit(True)
    ).select(
        "id", "person_id", "type", "time", F.to_date("time").alias("day")
    )
    raw_schema = T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("person_id", T.LongType(), True),
            T.StructField("type", T.StringType(), True),
            T.StructField("time", T.TimestampNTZType(), True),
            T.StructField("day", T.DateType(), True),
            T.StructField("micro_batch", T.LongType(), True),
        ]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("micro_batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("micro_batch").parquet(raw_path)
        raw = spark.read.schema(raw_schema).parquet(raw_path).drop("micro_batch")
        touched = batch.select("person_id", "day").distinct()
        days = ["person_id", "day"]
        new = open_leaves(raw.join(touched, _same_keys(raw, touched, days), "left_semi"))
        old = target.read()
        if old is not None:
            new = old.join(touched, _same_keys(old, touched, days), "left_anti").unionByName(new)
        target.replace(new)

    run_available(punches, f"{root}/checkpoint", handle, "append")
    return target.rows()


def transfer_totals_stream(
    spark: SparkSession, base: str, root: str, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Monthly and yearly balanced-transfer counts, retracting items when later reversals arrive.

    Per micro-batch only the transfer items it touches are recomputed: the
    items of its own moves and the items of the moves its reversals cancel.
    They are rebuilt from the raw moves of those items (reversed ids are read
    from all raw moves, one column), replace their rows in the table of
    balanced items, and the totals are recomputed from that table, which
    holds one row per balanced item.
    """
    raw_path, target = f"{root}/raw", VersionedTable(spark, f"{root}/result", TOTALS_SCHEMA)
    items = VersionedTable(spark, f"{root}/items", balanced_items(spark.createDataFrame([], SCHEMAS["stock_moves"])).schema)
    moves = read_stream(spark, base, "stock_moves", source, files_per_batch)
    raw_schema = T.StructType(list(SCHEMAS["stock_moves"].fields) + [T.StructField("micro_batch", T.LongType(), True)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("micro_batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("micro_batch").parquet(raw_path)
        raw = spark.read.schema(raw_schema).parquet(raw_path).drop("micro_batch")
        targets = batch.filter(F.col("cancelled_stock_move_id").isNotNull()).select(
            F.col("cancelled_stock_move_id").alias("id")
        )
        touched = (
            batch.select(*ITEM_KEYS)
            .unionByName(raw.join(targets, "id", "left_semi").select(*ITEM_KEYS))
            .distinct()
        )
        touched = cut_lineage(touched)
        reversal_rows = raw.filter(F.col("cancelled_stock_move_id").isNotNull())
        item_moves = raw.join(touched, _same_keys(raw, touched, ITEM_KEYS), "left_semi")
        rebuilt = balanced_items(item_moves.unionByName(reversal_rows).distinct())
        rebuilt = rebuilt.join(touched, _same_keys(rebuilt, touched, ITEM_KEYS), "left_semi")
        old = items.read()
        if old is not None:
            rebuilt = old.join(touched, _same_keys(old, touched, ITEM_KEYS), "left_anti").unionByName(rebuilt)
        target.replace(transfer_totals(items.replace(rebuilt)))

    run_available(moves, f"{root}/checkpoint", handle, "append")
    return target.rows().orderBy("year", F.col("month") == "CELKEM ZA ROK", "month")


# ---- jobs over a table folder ----------------------------------------------------------------


def stream_daily_attendance(spark: SparkSession, base: str) -> DataFrame:
    """First arrival and last leave per person and day from punches read as a stream."""
    return daily_attendance_stream(spark, base, _root(spark, "daily_attendance", base))


def stream_ledger_spend(spark: SparkSession, base: str) -> DataFrame:
    """Net spend per cost centre, account and month from ledger moves read as a stream."""
    return ledger_spend_stream(spark, base, _root(spark, "ledger_spend", base))


def stream_open_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Tracked break departures with no return the same day, from punches read as a stream."""
    return open_breaks_stream(spark, base, _root(spark, "open_breaks", base))


def stream_transfer_totals(spark: SparkSession, base: str) -> DataFrame:
    """Balanced-transfer counts per month and year, from stock moves read as a stream."""
    return transfer_totals_stream(spark, base, _root(spark, "transfer_totals", base))
