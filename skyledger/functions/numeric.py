"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: str | Column) -> Column:
    """Round a double to a whole number, halves to even (2.5 -> 2, 3.5 -> 4), as a long."""
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(c, 0).cast("long")


def to_minutes(seconds: str | Column) -> Column:
    """Seconds to minutes as a double."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return c.cast("double") / F.lit(60.0)


def log_duration(seconds: str | Column) -> Column:
    """ln(1 + seconds)."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.log1p(c.cast("double"))
