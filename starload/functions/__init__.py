"""Column expressions shared by every job. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from starload.functions.labels import blank_to_null, fold_case, label_equals, surrogate_key
from starload.functions.keys import key_match
from starload.functions.times import (
    hour_bucket,
    hour_of_prefix,
    hour_of_text,
    hour_prefix,
    month_text,
    trip_time,
    trip_time_of_text,
    week_start,
)
from starload.functions.checks import valid_point

__all__ = [
    "blank_to_null",
    "fold_case",
    "label_equals",
    "surrogate_key",
    "key_match",
    "hour_bucket",
    "hour_of_text",
    "hour_of_prefix",
    "hour_prefix",
    "month_text",
    "trip_time",
    "trip_time_of_text",
    "week_start",
    "valid_point",
]
