"""How many different places reported in any period, from small daily summaries.

A place that reports on many days counts once, so daily numbers of places can't be added.
Each day keeps a HyperLogLog sketch of its places instead; the sketches of a period merge
into one.  The feed is read once, to write the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch as a power of two: estimates are off by 0.6 % on average, and a sketch of
#: few places takes a few bytes for each.
SKETCH_POWER = 14


def daily_summaries(loaded: DataFrame) -> DataFrame:
    """country_code, day, sightings and a sketch of the places, for days with sightings."""
    # Adding 0.0 makes a negative zero positive, as both are the same place.
    place = F.xxhash64(F.col("latitude") + 0.0, F.col("longitude") + 0.0)
    return loaded.groupBy("country_code", F.to_date("date_time").alias("day")).agg(
        F.count("*").alias("sightings"), F.hll_sketch_agg(place, F.lit(SKETCH_POWER)).alias("places")
    )


def _merged() -> list[F.Column]:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("places", F.lit(True)))
    return [F.coalesce(F.sum("sightings"), F.lit(0)).alias("sightings_count"), F.coalesce(estimate, F.lit(0)).alias("active_places")]


def places_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Sightings and places of each country over the days from ``first_day`` to ``last_day``."""
    return daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).groupBy("country_code").agg(*_merged())


def yearly_places(daily: DataFrame, months: int = 12) -> DataFrame:
    """Sightings and places of each country over the ``months`` months up to each month, from
    its first to its last month with sightings."""
    month = F.trunc("day", "month")
    monthly = daily.groupBy("country_code", month.alias("own_month")).agg(F.sum("sightings").alias("sightings"), F.hll_union_agg("places", F.lit(True)).alias("places"))
    spans = monthly.groupBy("country_code").agg(F.min("own_month").alias("first"), F.max("own_month").alias("last"))
    one_month = F.expr("INTERVAL 1 MONTH")
    calendar = spans.select("country_code", F.explode(F.sequence("first", "last", one_month)).alias("month"))
    # Each month passes its summary on to the periods that it is in.
    periods = F.sequence("own_month", F.add_months("own_month", months - 1), one_month)
    passed = monthly.select("country_code", F.explode(periods).alias("month"), "sightings", "places")
    return calendar.join(passed, ["country_code", "month"], "left").groupBy("country_code", "month").agg(*_merged())
