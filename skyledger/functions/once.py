"""Values that an expression uses several times, computed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once a row however often ``use`` names it.

    A plain expression is copied to each place that names it, and these copies multiply."""
    return F.transform(F.array(value), use)[0]
