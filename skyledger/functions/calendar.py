"""Calendar buckets: month names, two part-of-day schemes, duration bins, weekends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January to December.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Report order of the calendar report's parts of the day.
DAYPART_ORDER = ["Morning", "Afternoon", "Evening", "Night"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month: str | Column) -> Column:
    """1..12 to the full English name; any other number (0, 13) or null gives null."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when((m >= 1) & (m <= 12), F.element_at(names, m.cast("int")))


def time_of_day(hour: str | Column) -> Column:
    """Calendar-report part of the day: 5-11 Morning, 12-16 Afternoon, 17-21 Evening,
    anything else (0-4, 22, 23, 24 or null) Night."""
    h = _col(hour)
    return (
        F.when(h.between(5, 11), "Morning")
        .when(h.between(12, 16), "Afternoon")
        .when(h.between(17, 21), "Evening")
        .otherwise("Night")
    )


def daypart_rank(part: str | Column) -> Column:
    """Position of a part of the day in report order (Morning first)."""
    return F.array_position(F.array(*[F.lit(p) for p in DAYPART_ORDER]), _col(part))


def hour_category(hour: str | Column) -> Column:
    """Rule-mining hour bins: 0-5 night, 6-11 morning, 12-17 afternoon, 18-23 evening,
    null for any other value."""
    h = _col(hour)
    return (
        F.when(h.between(0, 5), "night")
        .when(h.between(6, 11), "morning")
        .when(h.between(12, 17), "afternoon")
        .when(h.between(18, 23), "evening")
    )


def duration_category(seconds: str | Column) -> Column:
    """Duration bins closed on the right: (0,60] '<1min', (60,300] '1-5min',
    (300,900] '5-15min', (900,3600] '15min-1hr', (3600,86400] '>1hr', else null."""
    s = _col(seconds)
    return (
        F.when((s > 0) & (s <= 60), "<1min")
        .when((s > 60) & (s <= 300), "1-5min")
        .when((s > 300) & (s <= 900), "5-15min")
        .when((s > 900) & (s <= 3600), "15min-1hr")
        .when((s > 3600) & (s <= 86400), ">1hr")
    )


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday or Sunday, false on other days, null for a null timestamp."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def expected_season(ts: str | Column) -> Column:
    """Meteorological season of a timestamp's month: Winter is December to February."""
    m = F.month(_col(ts))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.between(3, 5), "Spring")
        .when(m.between(6, 8), "Summer")
        .when(m.between(9, 11), "Autumn")
    )
