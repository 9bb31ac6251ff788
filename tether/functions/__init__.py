"""Column expressions: dates, activity flags, duration labels, JSON rows, text folding."""

from tether.functions.dates import (
    activity_flag,
    calendar_date,
    cutoff_date,
    format_date,
    parse_ymd,
    require,
)
from tether.functions.durations import duration_label
from tether.functions.jsonrows import camel_case, rows_to_json

__all__ = [
    "activity_flag",
    "calendar_date",
    "camel_case",
    "cutoff_date",
    "duration_label",
    "format_date",
    "parse_ymd",
    "require",
    "rows_to_json",
]
