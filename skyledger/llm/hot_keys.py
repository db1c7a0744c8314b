"""Joins in which a few keys may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are broadcast are fewer than this: each has more than its part of all rows.
HOT_KEYS = 1000


def join_counted(rows: DataFrame, keys: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined to ``keys``, which has one row for each ``key`` and, as ``n``, about how
    many rows have it; these add up to ``total`` at most.

    Rows of the most common keys are joined where they are, so no task gets all of one key;
    only the others are shuffled.  ``keys`` is read twice and should be stored."""
    hot = F.col("n") > total / HOT_KEYS
    common = F.broadcast(keys.where(hot))
    rest = rows.join(common, key, "left_anti").join(keys.where(~hot), key)
    return rows.join(common, key).unionByName(rest).drop("n")
