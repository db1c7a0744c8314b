"""Durations read from a witness's own words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import computed_once

#: A number or a range of two, and a unit: ``5 minutes``, ``about 10 min``, ``10 to 15 secs``.
STATED_DURATION = (
    r"^(?:(?:about|around|approx\.?|approximately) )?([0-9]{1,6})(?: ?(?:-|to) ?([0-9]{1,6}))? ?"
    r"(sec(?:ond)?s?|min(?:ute)?s?|hours?|hrs?|days?)\.?\z"
)

#: Seconds of a unit, by its first letter.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def stated_seconds(wording: str | Column) -> Column:
    """The ``least`` and ``most`` seconds that ``wording`` names, which are equal for a single number.

    Null for other wordings (``all night``), and for zero, which says only that nobody took the time."""
    c = F.lower(F.trim(F.col(wording) if isinstance(wording, str) else wording))
    parts = F.struct(*[F.regexp_extract(c, STATED_DURATION, i).alias(name) for i, name in enumerate(("first", "second", "unit"), 1)])

    def seconds(part: Column) -> Column:
        unit = F.lit(None).cast("long")
        for letter, n in UNIT_SECONDS.items():
            unit = F.when(F.left(part["unit"], F.lit(1)) == letter, F.lit(n).cast("long")).otherwise(unit)
        # Casts of empty texts are slow, as each raises an error inside.
        first, second = (F.nullif(part[name], F.lit("")).cast("long") for name in ("first", "second"))
        a = first * unit
        # A range may be written either way round.
        b = F.coalesce(second * unit, a)
        return F.when(F.greatest(a, b) > 0, F.struct(F.least(a, b).alias("least"), F.greatest(a, b).alias("most")))

    return computed_once(parts, seconds)
