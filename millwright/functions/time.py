"""Time helpers over ``timestamp_ntz`` (local wall-clock) columns.

Durations are held as integer microseconds and turned into hours with exact
decimal arithmetic, so rounding to 2 decimals is half away from zero on the
true value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_at(day: Column | str, hour: int, minute: int = 0) -> Column:
    """The timestamp_ntz of ``hour:minute`` on a date."""
    d = _col(day)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(minute), F.lit(0))


def first_of_month(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_from_micros(micros: Column | str) -> Column:
    """Exact hours as ``decimal(38,12)`` from a microsecond count."""
    return _col(micros).cast("decimal(38,0)") / F.lit(MICROS_PER_HOUR).cast("decimal(12,0)")


def hours_from_minutes(minutes: Column | str) -> Column:
    """Exact hours from decimal minutes."""
    return _col(minutes).cast("decimal(28,8)") / F.lit(60).cast("decimal(2,0)")


def minutes_interval(minutes: Column | str) -> Column:
    """A day-time interval of fractional minutes (microsecond precision)."""
    secs = (_col(minutes) * 60).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def text_timestamp(text: Column | str) -> Column:
    """Free text read as a timestamp_ntz: trimmed, blank or unreadable as NULL.

    Accepts ``yyyy-MM-dd HH:mm[:ss]`` with a space or ``T`` separator.
    """
    t = F.trim(_col(text))
    return F.when(t != "", t.try_cast("timestamp_ntz"))


def text_timestamp_strict(text: Column | str) -> Column:
    """Like :func:`text_timestamp`, but text that is not a timestamp raises."""
    t = F.trim(_col(text))
    return F.when(t != "", t.cast("timestamp_ntz"))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal, independent of the session and process time zones."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), _col(ts))


def _floor_div(x: Column, d: int) -> Column:
    """Exact integer division of a non-negative bigint by a positive integer."""
    return F.call_function("div", x, F.lit(d))


def round_units(micros: Column | str, unit_micros: int, scale: int) -> Column:
    """A microsecond count in units of ``unit_micros``, rounded half away from zero.

    Done in integer arithmetic, so a value at or near half-way is never
    pushed the wrong way by an intermediate rounding.  Returns
    ``decimal(18, scale)``.
    """
    u = _col(micros)
    unit = 10**scale
    units = _floor_div(F.abs(u) * F.lit(2 * unit) + F.lit(unit_micros), 2 * unit_micros) * F.signum(u).cast("bigint")
    return (units.cast("decimal(18,0)") * F.lit(1 / unit).cast(f"decimal({scale + 1},{scale})")).cast(
        f"decimal(18,{scale})"
    )


def round_hours(micros: Column | str, scale: int = 2) -> Column:
    """Hours from microseconds, rounded half away from zero, as ``decimal(18, scale)``."""
    return round_units(micros, MICROS_PER_HOUR, scale)


def round_minutes(micros: Column | str, scale: int = 1) -> Column:
    """Minutes from microseconds, rounded half away from zero, as ``decimal(18, scale)``."""
    return round_units(micros, MICROS_PER_MINUTE, scale)


def hours_to_micros(hours: Column | str) -> Column:
    """Exact microseconds of a decimal number of hours (at most 6 decimals)."""
    return (_col(hours) * F.lit(MICROS_PER_HOUR)).cast("bigint")


def minutes_to_micros(minutes: Column | str) -> Column:
    """Exact microseconds of a decimal number of minutes (at most 4 decimals)."""
    return (_col(minutes) * F.lit(MICROS_PER_MINUTE)).cast("bigint")
