"""The daily run: every report for one as-of time, each written to its own folder."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millwright.session import source_tag, table_root

DEFAULT_AS_OF = dt.datetime(2027, 1, 1)

# Jobs that maintain their own tables or run the other reports are not re-run here.
SKIPPED = {
    "run_daily_reports",
    "load_attendance_punches",
    "load_ledger_moves",
    "load_stock_moves",
    "merge_stock_moves_increment",
    "merge_work_records_late",
    "resume_daily_attendance",
    "stream_daily_attendance",
    "stream_ledger_spend",
    "stream_open_breaks",
    "stream_transfer_totals",
}


#: Steps that several reports build on: the parameter that takes one, and the report that gives it.
SHARED = {
    "links": "batch_sales_order",
    "closure": "supply_closure",
    "effective": "effective_transfer_moves",
    "actual": "actual_overtime",
    "breaks": "daily_breaks",
    "balanced": "balanced_transfers",
}


def parameters_at(report: Callable, as_of: dt.datetime) -> dict:
    """Date parameters of ``report`` moved from the default as-of time to ``as_of``.

    Years, and periods that start or end with a year, move by whole years to the year that
    ``as_of`` closes or falls in; other dates keep their distance from the as-of time.
    """
    moment = dt.timedelta(microseconds=1)
    years = (as_of - moment).year - (DEFAULT_AS_OF - moment).year
    moved = {}
    for name, parameter in inspect.signature(report).parameters.items():
        default = parameter.default
        if name == "year" and isinstance(default, int):
            moved[name] = default + years
        elif isinstance(default, dt.date):
            if name != "as_of" and (default.month, default.day) == (1, 1):
                moved[name] = default.replace(year=default.year + years)
            elif isinstance(default, dt.datetime):
                moved[name] = as_of + (default - DEFAULT_AS_OF)
            else:
                # A cut-off day before a midnight stays the day before.
                moved[name] = (as_of + (dt.datetime.combine(default, dt.time(0)) - DEFAULT_AS_OF)).date()
    return moved


def run_reports(
    spark: SparkSession, base: str, out: str, as_of: dt.datetime = DEFAULT_AS_OF, parallel: int = 4
) -> DataFrame:
    """Write every report for ``as_of`` to ``out/<report>`` and return one row per report.

    The reports' years, periods and as-of times follow ``as_of`` (see
    :func:`parameters_at`).  Each report is written by its own Spark job; ``parallel`` reports are submitted at
    once from driver threads, so the many small jobs of graph walks overlap
    with other reports instead of leaving the cluster idle between them.  The reports
    in ``SHARED`` come first, those that build on them come last and read what they wrote,
    and the others run in between, so that none of them waits for a long walk.
    The returned rows name the report, its folder and its row count.
    """
    from millwright.catalog import REPORTS

    def uses(name: str) -> list[str]:
        return [p for p in SHARED if p in inspect.signature(REPORTS[name]).parameters]

    def write(name: str):
        fn, path = REPORTS[name], f"{out.rstrip('/')}/{name}"
        # What a report waits for was submitted before it, so it is running or done.
        known = {p: spark.read.parquet(written[SHARED[p]].result()[1]) for p in uses(name)}
        fn(spark, base, **parameters_at(fn, as_of), **known).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    others = [n for n in REPORTS if n not in SKIPPED and n not in SHARED.values()]
    written: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for name in [*SHARED.values(), *sorted(others, key=lambda n: bool(uses(n)))]:
            written[name] = pool.submit(write, name)
        try:
            rows = [report.result() for report in written.values()]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    schema = T.StructType(
        [
            T.StructField("report", T.StringType(), False),
            T.StructField("path", T.StringType(), False),
            T.StructField("rows", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def run_daily_reports(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run every report for one as-of time, each into its own folder under the tables folder."""
    out = f"{table_root(spark)}/daily-{source_tag(base)}/{as_of:%Y%m%dT%H%M}"
    return run_reports(spark, base, out, as_of)
