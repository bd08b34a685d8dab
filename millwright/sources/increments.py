"""Incremental loads: ordered increments upserted into partitioned Parquet tables.

A job replays its input as increments (a month, a day, a range of days),
in order.  Each increment is upserted by key into the target: only the
partitions it touches are recomputed, written to a folder beside the
target and from there over the old partitions.  Of the rest of the target only
keys are read, and its rows are never shuffled, so that a long history costs
each increment little.  A stop while old partitions are
being replaced loses nothing: the next run first writes the last ones again.  After each
commit the increment's key and a fingerprint of its rows are appended to a
progress table; a restarted job skips the increments recorded with the rows
they hold now, and applies again one that gained or changed rows.
Re-applying an increment gives the same table, so a stop between the data
write and the progress write loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions import first_of_month
from millwright.session import cut_lineage, source_tag, table_root
from millwright.sources.tables import SCHEMAS, read_table
from millwright.sources.versions import VersionedTable

UNDATED = "undated"


def read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class IncrementLog:
    """The increments committed to a target, each with a fingerprint of its rows, as a small Parquet table."""

    SCHEMA = T.StructType(
        [
            T.StructField("increment", T.StringType()),
            T.StructField("content", T.StringType()),
            T.StructField("committed_at", T.TimestampType()),
        ]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self) -> dict[str, str]:
        """Fingerprint of each increment as it was last committed."""
        log = read_existing(self.spark, self.path, self.SCHEMA)
        if log is None:
            return {}
        return dict(map(tuple, log.groupBy("increment").agg(F.max_by("content", "committed_at")).collect()))

    def record(self, increments: dict[str, str]) -> None:
        """Append the increments of one commit (one small file per commit)."""
        self.spark.createDataFrame(list(increments.items()), "increment string, content string").coalesce(1).withColumn(
            "committed_at", F.current_timestamp()
        ).write.mode("append").parquet(self.path)


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions of ``path`` present in ``df``, with a file for each task that has rows of one."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


class PartitionedTarget:
    """A table partitioned by one column, whose partitions are replaced so that a stop can be made good."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path, schema, partition
        self.staged = VersionedTable(spark, f"{path.rstrip('/')}-staged", schema)
        self.resent = spark.createDataFrame([], "id long")
        last = self.staged.read()
        if last is not None:
            overwrite_partitions(last, path, partition)

    def read(self) -> DataFrame:
        """All rows, none before the first write."""
        found = read_existing(self.spark, self.path, self.schema)
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def expect(self, rows: DataFrame) -> None:
        """Find the ids that come more than once in ``rows``, which are to be applied, or are in the table already.

        One pass over the ids of the whole run spares every increment a search of its own.
        """
        ids = rows.select("id", F.lit(True).alias("new")).unionByName(self.read().select("id", F.lit(False).alias("new")))
        found = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new"))
        self.resent = cut_lineage(found.filter(F.col("new") & (F.col("n") > 1)).select("id"), as_table=True)

    def replace(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``, which is kept until the next replacement."""
        overwrite_partitions(self.staged.replace(df), self.path, self.partition)


def increment_contents(df: DataFrame, key: str) -> dict[str, str]:
    """Increment keys in order, undated rows last, each with a fingerprint of its rows (one entry per period)."""
    row_hash = F.xxhash64(*[c for c in df.columns if c != key]).cast("decimal(38,0)")
    print_of = F.concat_ws(":", F.count(F.lit(1)), F.sum(row_hash))
    found = dict(map(tuple, df.groupBy(key).agg(print_of).collect()))
    return {k: found[k] for k in sorted(found, key=lambda k: (k == UNDATED, k))}


def replay(
    source: DataFrame,
    key: F.Column,
    apply: Callable[[DataFrame, str], None],
    log: IncrementLog,
    group: int = 1,
    stop_after: int | None = None,
    expect: Callable[[DataFrame], None] | None = None,
) -> int:
    """Apply ``source`` increment by increment (``group`` consecutive keys per commit).

    Increments that ``log`` holds with the same rows are skipped.  ``expect`` is first given
    the rows of all others.  ``stop_after`` ends the run
    after that many commits, as a stopped job would.  Returns the commits made.
    """
    tagged = source.withColumn("_increment", key)
    done = log.done()
    contents = increment_contents(tagged, "_increment")
    pending = [k for k, content in contents.items() if done.get(k) != content]
    if pending and expect:
        expect(tagged.filter(F.col("_increment").isin(pending)))
    commits = 0
    for start in range(0, len(pending), group):
        if stop_after is not None and commits >= stop_after:
            break
        batch = pending[start : start + group]
        # Read several times by one commit; the source is as long as the whole history.
        inc = tagged.filter(F.col("_increment").isin(batch)).persist()
        apply(inc, batch[-1])
        inc.unpersist()
        log.record({k: contents[k] for k in batch})
        commits += 1
    return commits


def upserted(target: PartitionedTarget, inc: DataFrame, newest: str, changed: DataFrame | None = None) -> DataFrame:
    """The touched partitions of ``target`` after ``inc`` is upserted by ``id``.

    Of all versions of an id the one with the latest ``newest`` stays, whatever order they
    arrive in; of equally late ones, the one that arrived last.  An id that moved to another
    partition leaves a row marked ``superseded`` in the old one, so that a partition losing
    its last row is still rewritten.  Partitions with an id of ``changed`` are returned too.

    Versions are compared only for ids that ``target`` expects more than once.  Their list is
    written first: its size is then known, and a short one is sent to the rows, not the rows
    to it.
    """
    old, partition = target.read(), target.partition
    fields = [c for c in inc.columns if c != "superseded"]
    inc = inc.withColumn("superseded", F.lit(False))
    again = cut_lineage(inc.select("id").join(target.resent, "id", "left_semi").distinct(), as_table=True)
    same = old.join(again, "id", "left_semi")
    several = inc.join(again, "id", "left_semi").unionByName(inc.filter(F.col("id").isNull()))
    versions = several.withColumn("_incoming", F.lit(True)).unionByName(
        same.filter(~F.col("superseded")).withColumn("_incoming", F.lit(False))
    )
    order = F.struct(F.col(newest).isNotNull(), newest, "_incoming")
    winners = versions.groupBy("id").agg(F.max_by(F.struct(*fields), order).alias("row")).select("row.*")
    home = winners.select("id", F.col(partition).alias("_home"))
    places = several.select("id", partition).unionByName(same.select("id", partition)).distinct()
    left = (
        places.join(home, "id").filter(~F.col(partition).eqNullSafe(F.col("_home"))).drop("_home")
        .withColumn("superseded", F.lit(True))
    )
    once = inc.filter(F.col("id").isNotNull()).join(again, "id", "left_anti")
    new = once.unionByName(winners.withColumn("superseded", F.lit(False))).unionByName(left, allowMissingColumns=True)

    touched = inc.select(partition).unionByName(same.select(partition))
    if changed is not None:
        touched = touched.unionByName(old.join(changed, "id", "left_semi").select(partition))
    # One value a partition; as a list it keeps Spark from opening the files of the others.
    values = [row[0] for row in touched.distinct().collect()]
    kept = old.filter(F.col(partition).isin([v for v in values if v is not None]) | (F.lit(None in values) & F.col(partition).isNull()))
    return new.unionByName(kept.join(again, "id", "left_anti"))


# ---- stock moves: monthly upsert with reversal marks -------------------------------------------

STOCK_SCHEMA = T.StructType(
    list(SCHEMAS["stock_moves"].fields)
    + [
        T.StructField("reversed", T.BooleanType(), True),
        T.StructField("superseded", T.BooleanType(), True),
        T.StructField("move_month", T.DateType(), True),
    ]
)


def upsert_stock_increment(target: PartitionedTarget) -> Callable[[DataFrame, str], None]:
    """An increment applier that upserts stock moves by id and marks reversed moves."""

    def cancelled(moves: DataFrame) -> DataFrame:
        ids = moves.select(F.col("cancelled_stock_move_id").alias("id"))
        return ids.filter(F.col("id").isNotNull()).distinct()

    def apply(inc: DataFrame, _: str) -> None:
        inc = inc.drop("_increment").withColumn("move_month", first_of_month("moved_at")).withColumn("reversed", F.lit(False))
        # Moves that this increment reverses, and its own that an earlier one reversed.
        waiting = inc.select("id").join(cancelled(target.read()), "id", "left_semi")
        hits = cut_lineage(cancelled(inc).unionByName(waiting).distinct(), as_table=True)
        new = upserted(target, inc, "moved_at", hits)
        new = new.join(hits.withColumn("hit", F.lit(True)), "id", "left").withColumn(
            "reversed", F.coalesce("reversed", F.lit(False)) | F.coalesce("hit", F.lit(False))
        )
        # A commit reaches few months, so each task may write a file to each of them.
        target.replace(new)

    return apply


def merge_stock_increments(
    moves: DataFrame, target: str, progress: str, months_per_commit: int = 1, stop_after: int | None = None
) -> DataFrame:
    """Upsert stock moves month by month of ``moved_at`` into ``target``; return the table."""
    spark = moves.sparkSession
    key = F.coalesce(F.date_format("moved_at", "yyyy-MM"), F.lit(UNDATED))
    table = PartitionedTarget(spark, target, STOCK_SCHEMA, "move_month")
    replay(moves, key, upsert_stock_increment(table), IncrementLog(spark, progress), months_per_commit, stop_after, table.expect)
    return spark.read.schema(STOCK_SCHEMA).parquet(target).filter(~F.col("superseded")).drop("superseded", "move_month")


# ---- work records: daily upsert into start-day partitions ---------------------------------------

WORK_SCHEMA = T.StructType(
    list(SCHEMAS["work_records"].fields)
    + [T.StructField("superseded", T.BooleanType(), True), T.StructField("start_day", T.DateType(), True)]
)


def upsert_work_increment(target: PartitionedTarget) -> Callable[[DataFrame, str], None]:
    """An increment applier that upserts work records by id into the partition of their start day."""

    def apply(inc: DataFrame, _: str) -> None:
        inc = inc.drop("_increment").withColumn("start_day", F.to_date("started_at"))
        # Many days are touched at once: gather each day's rows, or every task writes a file to every day.
        target.replace(upserted(target, inc, "created_at").hint("rebalance", "start_day"))

    return apply


def merge_work_increments(
    work: DataFrame, target: str, progress: str, days_per_commit: int = 1, stop_after: int | None = None
) -> DataFrame:
    """Upsert work records by creation day into start-day partitions; return the table.

    Increments are calendar days of ``created_at``, each a commit of its own.  To load a
    long history faster, ``days_per_commit`` consecutive days can share a commit, which
    gives the same table because ids are upserted, not appended.
    """
    spark = work.sparkSession
    key = F.coalesce(F.date_format("created_at", "yyyy-MM-dd"), F.lit(UNDATED))
    table = PartitionedTarget(spark, target, WORK_SCHEMA, "start_day")
    replay(work, key, upsert_work_increment(table), IncrementLog(spark, progress), days_per_commit, stop_after, table.expect)
    return spark.read.schema(WORK_SCHEMA).parquet(target).filter(~F.col("superseded")).drop("superseded")


# ---- daily attendance: resumable partial aggregates ---------------------------------------------

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("first_arrival", T.TimestampNTZType(), True),
        T.StructField("last_leave", T.TimestampNTZType(), True),
        T.StructField("punch_count", T.LongType(), True),
        T.StructField("increment", T.StringType(), True),
    ]
)


def daily_partials(target: str) -> Callable[[DataFrame, str], None]:
    """An increment applier writing per-(person, day) partial aggregates into the increment's own partition."""

    def apply(inc: DataFrame, _: str) -> None:
        part = inc.groupBy("_increment", "person_id", F.to_date("time").alias("day")).agg(
            F.min(F.when(F.col("type") == "ARRIVE", F.col("time"))).alias("first_arrival"),
            F.max(F.when(F.col("type") == "LEAVE", F.col("time"))).alias("last_leave"),
            F.count(F.lit(1)).alias("punch_count"),
        ).withColumnRenamed("_increment", "increment")
        part = part.select(*[f.name for f in PARTIAL_SCHEMA.fields]).hint("rebalance", "increment")
        overwrite_partitions(part, target, "increment")

    return apply


def resume_daily(
    punches: DataFrame, root: str, months_per_commit: int = 1, stop_after: int | None = None
) -> DataFrame:
    """Maintain the daily first-arrival / last-leave table from punches in creation-time increments.

    Each increment (a month of ``created_at``) writes partial aggregates to
    its own partition, so re-applying one replaces rather than adds; the
    daily table combines all partials (earliest arrival, latest leave,
    summed counts), which lets a punch created weeks late update its old
    day.  The daily table is rewritten after each run.
    """
    spark = punches.sparkSession
    partials, progress, daily = f"{root}/partials", f"{root}/progress", f"{root}/daily"
    key = F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(UNDATED))
    replay(punches, key, daily_partials(partials), IncrementLog(spark, progress), months_per_commit, stop_after)
    combined = (
        spark.read.schema(PARTIAL_SCHEMA)
        .parquet(partials)
        .groupBy("person_id", "day")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_leave").alias("last_leave"),
            F.sum("punch_count").cast("bigint").alias("punch_count"),
        )
    )
    cut_lineage(combined, as_table=True).write.mode("overwrite").parquet(daily)
    return spark.read.parquet(daily)


# ---- jobs over a table folder ----------------------------------------------------------------


def _root(spark: SparkSession, name: str, base: str) -> str:
    """Folder of a job's tables, one per input folder, so reruns on the same input resume."""
    return f"{table_root(spark)}/{name}-{source_tag(base)}"


def merge_stock_moves_increment(spark: SparkSession, base: str) -> DataFrame:
    """Stock moves applied month by month by upsert on id, with late reversals marking earlier moves."""
    root = _root(spark, "stock_moves_merged", base)
    return merge_stock_increments(read_table(spark, base, "stock_moves"), f"{root}/table", f"{root}/progress")


def merge_work_records_late(spark: SparkSession, base: str, days_per_commit: int = 183) -> DataFrame:
    """Work records loaded by creation day and upserted into start-day partitions.

    The first run meets the whole history, so creation days share commits here; for the
    daily load, which brings one new day, this makes no difference.
    """
    root = _root(spark, "work_records_by_start_day", base)
    work = read_table(spark, base, "work_records")
    return merge_work_increments(work, f"{root}/table", f"{root}/progress", days_per_commit)


def resume_daily_attendance(spark: SparkSession, base: str) -> DataFrame:
    """The daily first-arrival / last-leave table, maintained incrementally and resumably."""
    return resume_daily(read_table(spark, base, "attendance_records"), _root(spark, "daily_attendance", base))


__all__: Iterable[str] = ["merge_stock_moves_increment", "merge_work_records_late", "resume_daily_attendance"]
