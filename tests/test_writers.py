"""Loaders, incremental upserts and streams: reruns, stops and restarts give the single-run answer."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from millwright.plans.attendance.punches import first_and_last
from millwright.plans.warehouse.transfers import balanced_items, transfer_totals
from millwright.sources import increments, read_table
from millwright.sources.increments import merge_stock_increments, merge_work_increments, resume_daily
from millwright.sources.loaders import punches_into, stock_moves_into
from millwright.sources.tables import SCHEMAS
from millwright.sources.versions import VersionedTable
from millwright.streaming.jobs import daily_attendance_stream, transfer_totals_stream
from tests.builders import dec, table, ts


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="millwright-test-")


def test_punch_load_is_idempotent_and_quarantines(spark, odd, scratch):
    src = read_table(spark, odd, "attendance_records")
    first = rows(punches_into(src, f"{scratch}/t", f"{scratch}/q"), ["id"])
    again = rows(punches_into(src, f"{scratch}/t", f"{scratch}/q"), ["id"])
    valid = src.filter(F.col("id").isNotNull() & F.col("person_id").isNotNull() & F.col("time").isNotNull()
                       & F.col("type").isin("ARRIVE", "LEAVE"))
    assert first == again and len(first) == valid.count()
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == src.count() - valid.count()
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_stock_load_keeps_exact_quantities(spark, odd, scratch):
    src = read_table(spark, odd, "stock_moves")
    out = stock_moves_into(src, f"{scratch}/t", f"{scratch}/q")
    assert dict(out.dtypes)["quantity"] == "decimal(18,8)"
    want = src.filter(F.col("id").isNotNull() & F.col("stock_document_id").isNotNull()
                      & F.col("moved_at").isNotNull() & F.col("quantity").isNotNull())
    assert out.drop("move_month").exceptAll(want).count() == 0 and want.exceptAll(out.drop("move_month")).count() == 0


def test_stock_merge_stop_and_resume(spark, sf0001, scratch):
    moves = read_table(spark, sf0001, "stock_moves")
    stopped = merge_stock_increments(moves, f"{scratch}/a/t", f"{scratch}/a/p", stop_after=3).count()
    assert stopped < moves.count()
    resumed = merge_stock_increments(moves, f"{scratch}/a/t", f"{scratch}/a/p")
    reversed_ids = {r[0] for r in moves.filter(F.col("cancelled_stock_move_id").isNotNull()).select("cancelled_stock_move_id").collect()}
    got = {r["id"]: r["reversed"] for r in resumed.collect()}
    assert got == {r["id"]: r["id"] in reversed_ids for r in moves.select("id").collect()}


def test_work_merge_independent_of_grouping(spark, sf0001, scratch):
    work = read_table(spark, sf0001, "work_records")
    a = merge_work_increments(work, f"{scratch}/a/t", f"{scratch}/a/p", days_per_commit=400)
    merge_work_increments(work, f"{scratch}/b/t", f"{scratch}/b/p", days_per_commit=200, stop_after=1).count()
    b = merge_work_increments(work, f"{scratch}/b/t", f"{scratch}/b/p", days_per_commit=200)
    assert rows(a, ["id"]) == rows(b, ["id"])
    assert a.count() == work.count()


def test_resent_records_move_and_leave_no_older_version(spark, scratch):
    def record(start, created, **more):
        return {"id": 1, "started_at": ts(start), "created_at": ts(created), "deleted": False} | more

    first = record("2026-01-05", "2026-01-05")
    moved = record("2026-02-07", "2026-02-08", quantity=dec(2))
    late = {"id": 2, "started_at": ts("2026-01-06"), "created_at": ts("2026-01-05"), "deleted": False}
    target = [f"{scratch}/t", f"{scratch}/p", 1]
    merge_work_increments(table(spark, "work_records", [first]), *target).count()
    merge_work_increments(table(spark, "work_records", [first, moved]), *target).count()
    # A row added to the creation day loaded first applies that day again; the newer version stays.
    got = merge_work_increments(table(spark, "work_records", [first, moved, late]), *target)
    once = merge_work_increments(table(spark, "work_records", [late, moved, first]), f"{scratch}/t1", f"{scratch}/p1", 99)
    assert rows(got, ["id"]) == rows(once, ["id"])
    assert [(r["id"], str(r["start_day"])) for r in got.orderBy("id").collect()] == [(1, "2026-02-07"), (2, "2026-01-06")]


def test_stock_moves_added_to_a_loaded_month(spark, scratch):
    def move(key, at, **more):
        return {"id": key, "moved_at": ts(at), "quantity": dec(1)} | more

    early, resent = move(1, "2026-01-05"), move(1, "2026-03-05")
    other, reversal = move(2, "2026-01-09"), move(3, "2026-02-01", cancelled_stock_move_id=2)
    target = [f"{scratch}/t", f"{scratch}/p"]
    merge_stock_increments(table(spark, "stock_moves", [early, reversal]), *target).count()
    got = merge_stock_increments(table(spark, "stock_moves", [early, reversal, other, resent]), *target)
    assert [(r["id"], r["moved_at"].month, r["reversed"]) for r in got.orderBy("id").collect()] == [
        (1, 3, False), (2, 1, True), (3, 2, False)
    ]


def test_a_new_month_does_not_shuffle_the_stored_moves(spark, scratch, monkeypatch):
    def month(number):
        first = 10_000 * number
        return spark.range(first, first + 5_000).select(
            "id",
            F.lit(ts(f"2026-{number:02d}-05")).cast("timestamp_ntz").alias("moved_at"),
            (F.xxhash64("id") % 1_000_000).cast("decimal(18,8)").alias("quantity"),
            F.when(F.col("id") == 20_007, 10_003).cast("long").alias("cancelled_stock_move_id"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["stock_moves"] if f.name not in known],
        )

    known = {"id", "moved_at", "quantity", "cancelled_stock_move_id"}
    target, plans = [f"{scratch}/t", f"{scratch}/p"], []
    merge_stock_increments(month(1), *target).count()
    replace = increments.PartitionedTarget.replace

    def explained(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace(self, df)

    monkeypatch.setattr(increments.PartitionedTarget, "replace", explained)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # The moves of a month are long for this session, a list of a few ids is short.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
        got = merge_stock_increments(month(1).unionByName(month(2)), *target)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [r["id"] for r in got.filter("reversed").collect()] == [10_003] and got.count() == 10_000
    # An exchange that reads whole stored rows, with no join in between that picks a few of them.
    whole = r"Exchange hashpartitioning[^\n]*\n(?:[^\n]*(?:Project|Filter|ColumnarToRow)[^\n]*\n)*[^\n]*FileScan parquet \[[^\]]*quantity"
    assert len(plans) == 1 and not re.search(whole, plans[0])


def test_daily_attendance_takes_punches_added_to_a_loaded_month(spark, sf0001, scratch):
    punches = read_table(spark, sf0001, "attendance_records")
    order = ["person_id", "day"]
    resume_daily(punches.filter(F.col("id") % 3 == 0), f"{scratch}/d").count()
    got = resume_daily(punches, f"{scratch}/d")
    assert rows(got, order) == rows(first_and_last(punches).select(*got.columns), order)


def test_daily_attendance_resumes_after_stop(spark, sf0001, scratch):
    punches = read_table(spark, sf0001, "attendance_records")
    order = ["person_id", "day"]
    resume_daily(punches, f"{scratch}/d", stop_after=2).count()
    got_df = resume_daily(punches, f"{scratch}/d")
    got = rows(got_df, order)
    again = rows(resume_daily(punches, f"{scratch}/d"), order)
    want = first_and_last(punches)
    assert got == rows(want.select(*got_df.columns), order) == again


def test_streams_equal_batch_answers(spark, sf0001, scratch):
    punches = read_table(spark, sf0001, "attendance_records")
    daily = daily_attendance_stream(spark, sf0001, f"{scratch}/s1")
    want = first_and_last(punches).drop("punch_count")
    assert rows(daily, ["person_id", "day"]) == rows(want.select(*daily.columns), ["person_id", "day"])
    totals = transfer_totals_stream(spark, sf0001, f"{scratch}/s2")
    batch = transfer_totals(balanced_items(read_table(spark, sf0001, "stock_moves")))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, batch.collect()))


def test_late_reversal_retracts_an_earlier_transfer(spark, sf0001, scratch):
    moves = read_table(spark, sf0001, "stock_moves")
    early = moves.filter(F.col("cancelled_stock_move_id").isNull())
    late = moves.filter(F.col("cancelled_stock_move_id").isNotNull())
    folder, state = f"{scratch}/moves", f"{scratch}/state"
    early.coalesce(1).write.parquet(folder)
    before = sorted(map(tuple, transfer_totals_stream(spark, sf0001, state, source=folder).collect()))
    # The reversals land as a new file; the restarted stream reads only that file as a later micro-batch.
    late.coalesce(1).write.mode("append").parquet(folder)
    after = sorted(map(tuple, transfer_totals_stream(spark, sf0001, state, source=folder, files_per_batch=1).collect()))
    assert before == sorted(map(tuple, transfer_totals(balanced_items(early)).collect()))
    assert after == sorted(map(tuple, transfer_totals(balanced_items(moves)).collect()))
    assert before != after


RESUME_SCRIPT = """
import sys
from millwright.session import checkpoint_root, local_session, table_root
from millwright.sources import read_table
from millwright.sources.increments import resume_daily

spark = local_session(cores=2, shuffle_partitions=2)
spark.conf.set("millwright.tables.dir", sys.argv[3])
checkpoint_root(spark)
stop = int(sys.argv[4]) if len(sys.argv) > 4 else None
resume_daily(read_table(spark, sys.argv[1], "attendance_records"), sys.argv[2], stop_after=stop).count()
print("ROOT=" + table_root(spark))
"""


def test_daily_attendance_resumes_in_a_new_application(spark, sf0001, scratch):
    import os
    import subprocess
    import sys

    script = f"{scratch}/resume.py"
    with open(script, "w") as fh:
        fh.write(RESUME_SCRIPT)
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    root, tables = f"{scratch}/daily", f"{scratch}/tables"
    roots = []
    for extra in (["2"], []):
        out = subprocess.run(
            [sys.executable, script, sf0001, root, tables, *extra], env=env, capture_output=True, text=True, timeout=600
        )
        assert out.returncode == 0, out.stderr[-2000:]
        roots += [line for line in out.stdout.splitlines() if line.startswith("ROOT=")]
    assert roots == [f"ROOT={tables}", f"ROOT={tables}"]
    got = spark.read.parquet(f"{root}/daily")
    want = first_and_last(read_table(spark, sf0001, "attendance_records")).select(*got.columns)
    assert rows(got, ["person_id", "day"]) == rows(want, ["person_id", "day"])


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    from millwright.streaming.jobs import stream_daily_attendance

    punches = spark.read.parquet(f"{sf0001}/attendance_records.parquet")
    punches.repartition(3).write.parquet(f"{tmp_path}/parts/attendance_records.parquet")
    for table in ("people", "cost_centers"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_path}/parts/{table}.parquet")
    whole = stream_daily_attendance(spark, sf0001)
    parts = stream_daily_attendance(spark, f"{tmp_path}/parts")
    assert whole.count() > 0 and parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()


class Stopped(Exception):
    """Ends a job in the middle of a write, as the loss of its process would."""


def test_stop_while_partitions_are_replaced_loses_no_row(spark, scratch, monkeypatch):
    def record(i, start, created):
        return {"id": i, "started_at": ts(start), "created_at": ts(created), "deleted": False}

    early = [record(1, "2026-01-05", "2026-01-05"), record(2, "2026-01-06", "2026-01-06")]
    late = record(3, "2026-01-05", "2026-01-20")
    target = [f"{scratch}/t", f"{scratch}/p"]
    merge_work_increments(table(spark, "work_records", early), *target).count()

    overwrite = increments.overwrite_partitions

    def stopped(df, path, partition):
        if df.filter("id = 3").isEmpty():
            return overwrite(df, path, partition)
        # The old partition is gone and the new one not yet there.
        day = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/start_day=2026-01-05")
        assert day.getFileSystem(spark._jsc.hadoopConfiguration()).delete(day, True)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(increments, "overwrite_partitions", stopped)
        merge_work_increments(table(spark, "work_records", [*early, late]), *target)
    got = merge_work_increments(table(spark, "work_records", [*early, late]), *target)
    assert [r["id"] for r in got.orderBy("id").collect()] == [1, 2, 3]


def test_stream_stopped_while_writing_gives_the_batch_answer(spark, sf0001, scratch, monkeypatch):
    punches = read_table(spark, sf0001, "attendance_records")
    punches.repartition(3).write.parquet(f"{scratch}/in")
    replace, written = VersionedTable.replace, []

    def stopped(self, df):
        written.append(1)
        if len(written) == 2:
            # Some files of the second version are there, the success mark is not.
            df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.path}/v2")
            raise Stopped
        return replace(self, df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        patch.setattr(VersionedTable, "replace", stopped)
        daily_attendance_stream(spark, sf0001, f"{scratch}/s", f"{scratch}/in", 1)
    got = daily_attendance_stream(spark, sf0001, f"{scratch}/s", f"{scratch}/in", 1)
    want = punches.groupBy("person_id", F.to_date("time").alias("day")).agg(
        F.min(F.when(F.col("type") == "ARRIVE", F.col("time"))).alias("first_arrival"),
        F.max(F.when(F.col("type") == "LEAVE", F.col("time"))).alias("last_leave"),
    )
    assert rows(got, ["person_id", "day"]) == rows(want, ["person_id", "day"])
