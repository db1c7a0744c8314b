"""The star schema: dimensions, facts and rejected rows built from the staging feed.

A staging row is *loaded* when none of its 13 dimension columns is null; it then
becomes one fact, repeats and revisions included.  Other rows are *rejected* and
kept whole as a side output.  Dimensions hold every distinct tuple, nulls
included, so a rejected row's tuples still appear there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import is_weekend
from skyledger.operators.joins import DEFAULT_BROADCAST_ROWS, join_checked
from skyledger.operators.keys import assign_keys
from skyledger.schema import (
    DIMENSION_COLUMNS,
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
    SHAPE_COLUMNS,
    TIME_COLUMNS,
    row_ids,
)


def all_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def loaded_rows(staging: DataFrame) -> DataFrame:
    """Staging rows with no null among the 13 dimension columns (the rows that get a
    fact).  The not-null filters reach the Parquet scan."""
    return staging.where(all_present(DIMENSION_COLUMNS))


def rejected_rows(staging: DataFrame) -> DataFrame:
    """Staging rows with a null in at least one dimension column, unchanged."""
    return staging.where(~all_present(DIMENSION_COLUMNS))


def build_dimension(
    staging: DataFrame, cols: Sequence[str], key: str, start: int = 1
) -> DataFrame:
    """One row per distinct tuple of ``cols`` (nulls equal to nulls) with a key
    numbered from ``start``.  Partial aggregation collapses hot tuples before the
    shuffle."""
    distinct = staging.select(*cols).distinct()
    return assign_keys(distinct, key, list(cols), start=start, copies=False)


def dim_time(staging: DataFrame) -> DataFrame:
    """Time dimension with a weekend flag (null for a null timestamp)."""
    return build_dimension(staging, TIME_COLUMNS, "time_id").withColumn(
        "is_weekend", is_weekend("date_time")
    )


def dim_location(staging: DataFrame) -> DataFrame:
    return build_dimension(staging, LOCATION_COLUMNS, "location_id")


def dim_shape(staging: DataFrame) -> DataFrame:
    return build_dimension(staging, SHAPE_COLUMNS, "ufo_id")


def build_fact(
    staging: DataFrame,
    time_dim: DataFrame,
    location_dim: DataFrame,
    shape_dim: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Swap each loaded row's natural keys for the surrogate keys of its dimensions
    and number the facts.

    Each dimension is broadcast when its row count is within ``broadcast_rows``;
    the time dimension grows with the feed and is usually joined by shuffle.
    """
    facts = assign_keys(loaded_rows(staging), "sighting_id", row_ids(staging))
    facts = join_checked(
        facts, shape_dim.select("ufo_id", *SHAPE_COLUMNS), SHAPE_COLUMNS, max_rows=broadcast_rows
    )
    facts = join_checked(
        facts,
        location_dim.select("location_id", *LOCATION_COLUMNS),
        LOCATION_COLUMNS,
        max_rows=broadcast_rows,
    )
    facts = join_checked(
        facts, time_dim.select("time_id", *TIME_COLUMNS), TIME_COLUMNS, max_rows=broadcast_rows
    )
    return facts.select("sighting_id", "time_id", "location_id", "ufo_id", *MEASURE_COLUMNS)


def star_view(
    fact: DataFrame, time_dim: DataFrame, location_dim: DataFrame, shape_dim: DataFrame
) -> DataFrame:
    """Join the facts back to their dimensions: the loaded rows' 16 report columns
    plus the keys and the weekend flag."""
    return (
        fact.join(time_dim, "time_id")
        .join(location_dim, "location_id")
        .join(shape_dim, "ufo_id")
    )


# Reference SQL (DuckDB dialect, over a view named ``sightings``) stating what the
# load computes; tests compare the DataFrame results with it.
LOADED_ROWS_SQL = "SELECT * FROM sightings WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in DIMENSION_COLUMNS
)
FACT_REJECTS_SQL = "SELECT * FROM sightings WHERE " + " OR ".join(f"{c} IS NULL" for c in DIMENSION_COLUMNS)
