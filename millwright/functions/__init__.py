"""Column helpers shared by the reports; all built-in Spark expressions."""

from millwright.functions.text import (
    blank_to_null,
    json_map,
    json_text,
    localized,
    strip_code_prefix,
    strip_number_prefix,
    trim_spaces,
)
from millwright.functions.time import (
    day_at,
    elapsed_micros,
    epoch_micros,
    ntz,
    round_hours,
    text_timestamp_strict,
    first_of_month,
    hours_from_micros,
    hours_from_minutes,
    minutes_interval,
    text_timestamp,
)

__all__ = [
    "blank_to_null",
    "json_map",
    "json_text",
    "localized",
    "strip_code_prefix",
    "strip_number_prefix",
    "trim_spaces",
    "day_at",
    "epoch_micros",
    "ntz",
    "round_hours",
    "text_timestamp_strict",
    "elapsed_micros",
    "first_of_month",
    "hours_from_micros",
    "hours_from_minutes",
    "minutes_interval",
    "text_timestamp",
]
