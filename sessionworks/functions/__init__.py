"""Column helpers; see :mod:`sessionworks.functions.columns`."""

from sessionworks.functions.columns import (
    calendar_month_offset,
    hour_start,
    is_false,
    is_json,
    is_not_false,
    is_not_true,
    is_true,
    json_text,
    like_pattern,
    micros_between,
    month_index,
    month_start,
    month_text,
    parse_timestamp_ntz,
    percent_half_up,
    seconds_between,
    time_literal,
    utc_to_local,
    week_start,
    weekday_sunday0,
)

__all__ = [
    "calendar_month_offset",
    "hour_start",
    "is_false",
    "is_json",
    "is_not_false",
    "is_not_true",
    "is_true",
    "json_text",
    "like_pattern",
    "micros_between",
    "month_index",
    "month_start",
    "month_text",
    "parse_timestamp_ntz",
    "percent_half_up",
    "seconds_between",
    "time_literal",
    "utc_to_local",
    "week_start",
    "weekday_sunday0",
]
