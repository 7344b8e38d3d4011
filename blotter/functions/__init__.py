"""Column expressions shared by every job; all are built-in Spark functions."""

from blotter.functions.dates import (
    calendar_date,
    cursor_text,
    feed_filter_text,
    seconds_between,
    weekday_sunday0,
    whole_seconds,
)
from blotter.functions.numbers import exact_pct, nan_to_null
from blotter.functions.parse import (
    parse_coordinate,
    parse_feed_timestamp,
    text_to_flag,
    true_flag,
    valid_flag_text,
)
from blotter.functions.text import normalize_text

__all__ = [
    "calendar_date",
    "cursor_text",
    "exact_pct",
    "feed_filter_text",
    "nan_to_null",
    "normalize_text",
    "parse_coordinate",
    "parse_feed_timestamp",
    "seconds_between",
    "text_to_flag",
    "true_flag",
    "valid_flag_text",
    "weekday_sunday0",
    "whole_seconds",
]
