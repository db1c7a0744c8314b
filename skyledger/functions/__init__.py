"""Column expressions shared by the analyses; all are built-in Spark functions."""

from skyledger.functions.calendar import (
    DAYPART_ORDER,
    MONTH_NAMES,
    duration_category,
    expected_season,
    hour_category,
    is_weekend,
    month_name,
    time_of_day,
)
from skyledger.functions.numeric import log_duration, round_half_even, to_minutes
from skyledger.functions.once import computed_once
from skyledger.functions.text import STOP_WORDS, clean_text, title_case, tokenize

__all__ = [
    "DAYPART_ORDER",
    "MONTH_NAMES",
    "STOP_WORDS",
    "clean_text",
    "computed_once",
    "duration_category",
    "expected_season",
    "hour_category",
    "is_weekend",
    "log_duration",
    "month_name",
    "round_half_even",
    "time_of_day",
    "title_case",
    "to_minutes",
    "tokenize",
]
