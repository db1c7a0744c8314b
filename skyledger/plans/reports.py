"""Regional, duration and calendar reports over the loaded rows.

Every report takes the loaded rows (see ``plans.star.loaded_rows``); the same
functions work on the star joined back together (``plans.star.star_view``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    DAYPART_ORDER,
    MONTH_NAMES,
    daypart_rank,
    is_weekend,
    month_name,
    time_of_day,
)
from skyledger.functions.numeric import round_half_even, to_minutes
from skyledger.functions.text import title_case
from skyledger.operators.joins import join_checked
from skyledger.operators.ranking import top_k_per_group, with_share
from skyledger.plans.star import LOADED_ROWS_SQL
from skyledger.schema import SECONDS


def country_rows(loaded: DataFrame, country_code: str = "USA") -> DataFrame:
    """Loaded rows of one country code (exact match)."""
    return loaded.where(F.col("country_code") == F.lit(country_code))


def region_stats(loaded: DataFrame, country_code: str = "USA") -> DataFrame:
    """Per region of a country: number of loaded sightings, mean and exact median
    duration (0.0 when a region has no duration), largest first.

    The exact median keeps a value -> count map per group; partial aggregation
    merges it across partitions, so a hot region costs its distinct durations,
    not its rows.
    """
    stats = (
        country_rows(loaded, country_code)
        .groupBy(F.col("region").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("sightings_count"),
            F.avg(SECONDS).alias("avg_encounter_seconds"),
            F.median(SECONDS).alias("median_encounter_seconds"),
        )
        .na.fill(0.0, ["avg_encounter_seconds", "median_encounter_seconds"])
    )
    return stats.orderBy(F.desc("sightings_count"), F.asc("state"))


def region_map_data(loaded: DataFrame, region_codes: DataFrame, country_code: str = "USA") -> DataFrame:
    """The regional report for a map (``region_map``), from loaded rows."""
    return region_map(region_stats(loaded, country_code), region_codes, country_code)


def region_map(
    stats: DataFrame, region_codes: DataFrame, country_code: str = "USA"
) -> DataFrame:
    """The regional report (``region_stats``) for a map: title-cased names and the lookup's
    code for the region whose lower-cased name matches; variants of one name stay separate
    rows."""
    codes = (
        region_codes.where(F.col("country_code") == F.lit(country_code))
        .groupBy(F.lower("region").alias("_key"))
        .agg(F.min("region_code").alias("state_code"))
    )
    stats = stats.withColumn("_key", F.lower("state"))
    return (
        join_checked(stats, codes, "_key", "left")
        .select(
            title_case("state").alias("state"),
            "state_code",
            "sightings_count",
            "avg_encounter_seconds",
            "median_encounter_seconds",
        )
        .orderBy(F.desc("sightings_count"), F.asc("state"))
    )


def approx_region_stats(
    loaded: DataFrame, country_code: str = "USA", accuracy: int = 10000
) -> DataFrame:
    """The regional report with an approximate median, a value of the data whose rank
    is within n / ``accuracy`` of the middle; memory per group is bounded."""
    return (
        country_rows(loaded, country_code)
        .groupBy(F.col("region").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("sightings_count"),
            F.avg(SECONDS).alias("avg_encounter_seconds"),
            F.percentile_approx(SECONDS, 0.5, accuracy).cast("double").alias(
                "approx_median_seconds"
            ),
        )
        .na.fill(0.0, ["avg_encounter_seconds", "approx_median_seconds"])
        .orderBy(F.desc("sightings_count"), F.asc("state"))
    )


def duration_by_shape(loaded: DataFrame, more_than: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` shapes with the longest median encounter among shapes with more than
    ``more_than`` rows of positive duration; median and mean rounded half to even."""
    timed = loaded.where(F.col(SECONDS) > 0)
    stats = (
        timed.groupBy("ufo_shape")
        .agg(
            F.median(SECONDS).alias("_median"),
            F.count(F.lit(1)).alias("sightings_count"),
            F.avg(SECONDS).alias("_avg"),
        )
        .where(F.col("sightings_count") > more_than)
        .select(
            "ufo_shape",
            round_half_even("_median").alias("median_seconds"),
            "sightings_count",
            round_half_even("_avg").alias("avg_seconds"),
        )
    )
    return (
        stats.orderBy(F.desc("median_seconds"), F.asc("ufo_shape"))
        .limit(k)
        .withColumn("median_minutes", to_minutes("median_seconds"))
        .withColumn("avg_minutes", to_minutes("avg_seconds"))
    )


def sightings_rollup(loaded: DataFrame) -> DataFrame:
    """Loaded sightings with mean and exact median duration (0.0 without any) by country,
    region and year, with subtotals: a column that a level doesn't use is null.

    Rows are counted per duration first; the levels are formed from these counts, so that
    only they are multiplied by the number of levels."""
    keys = ["country_code", "region", "year"]
    counts = loaded.groupBy(*keys, SECONDS).agg(F.count(F.lit(1)).alias("n"))
    levels = [places + years for places in ([], keys[:1], keys[:2]) for years in ([], keys[2:])]
    timed = F.when(F.col(SECONDS).isNotNull(), F.col("n"))
    return (
        counts.groupingSets(levels, *keys)
        .agg(
            F.sum("n").alias("sightings_count"),
            (F.sum(F.col(SECONDS).cast("double") * F.col("n")) / F.sum(timed)).alias("avg_encounter_seconds"),
            F.percentile(SECONDS, 0.5, F.col("n")).alias("median_encounter_seconds"),
        )
        .select(*keys, "sightings_count", "avg_encounter_seconds", "median_encounter_seconds")
        .na.fill(0.0, ["avg_encounter_seconds", "median_encounter_seconds"])
    )


def month_daypart_counts(loaded: DataFrame) -> DataFrame:
    """Loaded sightings by supplied month number and part of the day, for the
    combinations that occur; months outside 1..12 show a null name."""
    counts = loaded.groupBy(
        F.col("month").alias("_month"), time_of_day("hour").alias("time_of_day")
    ).agg(F.count(F.lit(1)).alias("sightings_count"))
    return counts.orderBy("_month", daypart_rank("time_of_day")).select(
        month_name("_month").alias("month"), "time_of_day", "sightings_count"
    )


def month_daypart_matrix(counts: DataFrame) -> DataFrame:
    """Twelve rows, January to December, of counts per part of the day, zero-filled,
    from the long table of ``month_daypart_counts`` (or any table with
    ``month`` names, ``time_of_day`` and ``sightings_count``)."""
    spark = counts.sparkSession
    months = spark.range(1, 13).select(
        F.col("id").cast("int").alias("_month"), month_name(F.col("id")).alias("month")
    )
    wide = (
        counts.where(F.col("month").isNotNull())
        .groupBy("month")
        .pivot("time_of_day", DAYPART_ORDER)
        .agg(F.sum("sightings_count"))
    )
    # The month domain is a fixed twelve-row table.
    return (
        months.join(F.broadcast(wide), "month", "left")
        .na.fill(0, DAYPART_ORDER)
        .orderBy("_month")
        .select("month", *[F.col(p).cast("long").alias(p) for p in DAYPART_ORDER])
    )


def monthly_counts(loaded: DataFrame, country_code: str = "USA") -> DataFrame:
    """Loaded sightings per supplied (year, month) and the share from one country."""
    return (
        loaded.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("sightings_count"),
            F.avg((F.col("country_code") == F.lit(country_code)).cast("double")).alias(
                "us_share"
            ),
        )
        .orderBy("year", "month")
    )


def yearly_shape_counts(loaded: DataFrame) -> DataFrame:
    """Loaded sightings per supplied year and exact shape, with the share of the year."""
    counts = loaded.groupBy("year", "ufo_shape").agg(
        F.count(F.lit(1)).alias("sightings_count")
    )
    return with_share(counts, ["year"], "sightings_count").orderBy("year", "ufo_shape")


def shape_share_by_region(loaded: DataFrame, country_code: str = "USA") -> DataFrame:
    """Per region of a country, how its loaded sightings split across shapes."""
    counts = (
        country_rows(loaded, country_code)
        .groupBy(F.col("region").alias("state"), "ufo_shape")
        .agg(F.count(F.lit(1)).alias("sightings_count"))
    )
    return with_share(counts, ["state"], "sightings_count").orderBy("state", "ufo_shape")


def grid_density(loaded: DataFrame, cell_degrees: int = 1) -> DataFrame:
    """Loaded sightings per latitude and longitude cell of ``cell_degrees``: count,
    distinct place names and mean duration, the data behind a density map.

    A cell is named by the floor of its south-west corner.  Counting is partial
    before the shuffle, so the cell of the busiest place costs one row per input
    partition; the distinct count is Spark's two-level exact distinct."""

    def cell(c: str) -> Column:
        return (F.floor(F.col(c) / F.lit(cell_degrees)) * F.lit(cell_degrees)).cast("int")

    return (
        loaded.groupBy(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
        .agg(
            F.count(F.lit(1)).alias("sightings_count"),
            F.count_distinct("locale").alias("distinct_locales"),
            F.avg(SECONDS).alias("avg_encounter_seconds"),
        )
        .orderBy(F.desc("sightings_count"), "lat_cell", "lon_cell")
    )


def season_daypart_shape_counts(loaded: DataFrame) -> DataFrame:
    """Loaded sightings per supplied season, part of the day and shape, with the
    shape's share of its season and part of the day (seasons as written, so
    'summer' and 'Summer' stay apart)."""
    counts = loaded.groupBy("season", time_of_day("hour").alias("time_of_day"), "ufo_shape").agg(
        F.count(F.lit(1)).alias("sightings_count")
    )
    return with_share(counts, ["season", "time_of_day"], "sightings_count").orderBy(
        "season", daypart_rank("time_of_day"), F.desc("sightings_count"), "ufo_shape"
    )


PLACE_COLUMNS = ["country_code", "region", "locale", "latitude", "longitude"]


def unusual_days(clean: DataFrame, days: int = 364, above: float = 2.5) -> DataFrame:
    """Days on which a region had far more reports than the mean of the ``days`` days before.

    The difference of the square roots, doubled, is about normal with deviation 1 for counts
    that vary by chance alone.  Days without reports count as 0 in the mean, but can't be
    unusual themselves, so no rows are made for them.  Days with less past aren't judged."""
    region = ["country_code", "region"]
    counts = clean.dropna(subset=["date_time", *region]).groupBy(*region, F.to_date("date_time").alias("sighting_date"))
    counts = counts.agg(F.count(F.lit(1)).alias("reports")).withColumn("_day", F.unix_date("sighting_date"))
    # A region has one row a day at most, so its window stays small.
    series = Window.partitionBy(*region).orderBy("_day")
    before = F.coalesce(F.sum("reports").over(series.rangeBetween(-days, -1)), F.lit(0))
    judged = counts.withColumns({"_first": F.min("_day").over(series), "expected_reports": before / days}).where(F.col("_day") - F.col("_first") >= days)
    surprise = 2 * (F.sqrt("reports") - F.sqrt("expected_reports"))
    return judged.select(*region, "sighting_date", "reports", "expected_reports", surprise.alias("surprise")).where(F.col("surprise") > above)


def locale_hotspots(loaded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` places with the most loaded sightings in each country.  Counting
    first collapses the hot place to one row before ranking."""
    counts = loaded.groupBy(*PLACE_COLUMNS).agg(F.count(F.lit(1)).alias("sightings_count"))
    ranked = top_k_per_group(
        counts,
        ["country_code"],
        [F.desc("sightings_count"), *[F.asc(c) for c in PLACE_COLUMNS[1:]]],
        k,
    )
    return ranked.select(
        "country_code", "rank", "region", "locale", "latitude", "longitude", "sightings_count"
    ).orderBy("country_code", "rank")


def weekend_share_by_region(loaded: DataFrame, country_code: str = "USA") -> DataFrame:
    """Per region of a country: loaded sightings and the share on a weekend."""
    return (
        country_rows(loaded, country_code)
        .groupBy(F.col("region").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("sightings_count"),
            F.avg(is_weekend("date_time").cast("double")).alias("weekend_ratio"),
        )
        .orderBy(F.desc("sightings_count"), F.asc("state"))
    )


def reporting_lag_by_year(loaded: DataFrame, late_days: int = 365) -> DataFrame:
    """Per supplied year: sightings, exact median days from sighting to write-up and
    the share written up more than ``late_days`` days later."""
    lag = F.datediff(F.col("date_documented"), F.to_date("date_time"))
    return (
        loaded.withColumn("_lag", lag)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("sightings_count"),
            F.median("_lag").alias("median_lag_days"),
            F.avg((F.col("_lag") > late_days).cast("double")).alias("late_share"),
        )
        .orderBy("year")
    )


def approx_distinct_locales(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country code: exact loaded rows and a HyperLogLog++ estimate of its
    distinct place names (relative standard deviation ``rsd``)."""
    return (
        loaded.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("locale", rsd).cast("long").alias("approx_distinct_locales"),
        )
        .orderBy("country_code")
    )



# Reference SQL (DuckDB dialect, over views ``sightings`` and ``region_codes``)
# stating what each report returns; tests compare the DataFrame results with it.
_LOADED = f"WITH loaded AS ({LOADED_ROWS_SQL})"
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"
_TIME_OF_DAY = (
    "CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon' "
    "WHEN hour BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END"
)
_WEEKEND = "dayofweek(date_time) IN (0, 6)"

REGION_STATS_SQL = f"""{_LOADED}
SELECT region AS state, count(*) AS sightings_count,
       coalesce(avg(length_of_encounter_seconds), 0.0)::DOUBLE AS avg_encounter_seconds,
       coalesce(median(length_of_encounter_seconds), 0.0)::DOUBLE AS median_encounter_seconds
FROM loaded WHERE country_code = 'USA' GROUP BY region"""

REGION_MAP_DATA_SQL = f"""WITH stats AS ({REGION_STATS_SQL}),
codes AS (SELECT lower(region) AS k, min(region_code) AS state_code
          FROM region_codes WHERE country_code = 'USA' GROUP BY 1)
SELECT array_to_string(list_transform(string_split(state, ''), lambda c, i:
         CASE WHEN i = 1 OR NOT regexp_matches(string_split(state, '')[i - 1], '\\p{{L}}')
              THEN upper(c) ELSE lower(c) END), '') AS state,
       codes.state_code, sightings_count, avg_encounter_seconds, median_encounter_seconds
FROM stats LEFT JOIN codes ON lower(stats.state) = codes.k"""

DURATION_BY_SHAPE_SQL = f"""{_LOADED},
g AS (SELECT ufo_shape, median(length_of_encounter_seconds) AS med, count(*) AS n,
             avg(length_of_encounter_seconds) AS av
      FROM loaded WHERE length_of_encounter_seconds > 0 GROUP BY ufo_shape HAVING count(*) > 30),
r AS (SELECT ufo_shape, CAST(round_even(med, 0) AS BIGINT) AS median_seconds, n AS sightings_count,
             CAST(round_even(av, 0) AS BIGINT) AS avg_seconds FROM g)
SELECT ufo_shape, median_seconds, sightings_count, avg_seconds,
       CAST(median_seconds AS DOUBLE) / 60 AS median_minutes, CAST(avg_seconds AS DOUBLE) / 60 AS avg_minutes
FROM r ORDER BY median_seconds DESC, ufo_shape LIMIT 10"""

MONTH_DAYPART_COUNTS_SQL = f"""{_LOADED}
SELECT CASE WHEN month BETWEEN 1 AND 12 THEN {_MONTHS}[month] END AS month,
       {_TIME_OF_DAY} AS time_of_day, count(*) AS sightings_count
FROM loaded GROUP BY loaded.month, {_TIME_OF_DAY}"""

MONTH_DAYPART_MATRIX_SQL = f"""{_LOADED},
c AS (SELECT month AS m, {_TIME_OF_DAY} AS tod, count(*) AS n FROM loaded GROUP BY ALL),
months AS (SELECT CAST(range AS INTEGER) AS m FROM range(1, 13))
SELECT {_MONTHS}[months.m] AS month,
       CAST(coalesce(sum(n) FILTER (WHERE tod = 'Morning'), 0) AS BIGINT) AS "Morning",
       CAST(coalesce(sum(n) FILTER (WHERE tod = 'Afternoon'), 0) AS BIGINT) AS "Afternoon",
       CAST(coalesce(sum(n) FILTER (WHERE tod = 'Evening'), 0) AS BIGINT) AS "Evening",
       CAST(coalesce(sum(n) FILTER (WHERE tod = 'Night'), 0) AS BIGINT) AS "Night"
FROM months LEFT JOIN c ON c.m = months.m GROUP BY months.m"""

MONTHLY_COUNTS_SQL = f"""{_LOADED}
SELECT year, month, count(*) AS sightings_count,
       avg(CASE WHEN country_code = 'USA' THEN 1 ELSE 0 END)::DOUBLE AS us_share
FROM loaded GROUP BY year, month"""

YEARLY_SHAPE_COUNTS_SQL = f"""{_LOADED},
c AS (SELECT year, ufo_shape, count(*) AS sightings_count FROM loaded GROUP BY ALL)
SELECT year, ufo_shape, sightings_count,
       sightings_count / sum(sightings_count) OVER (PARTITION BY year) AS share FROM c"""

SHAPE_SHARE_BY_REGION_SQL = f"""{_LOADED},
c AS (SELECT region AS state, ufo_shape, count(*) AS sightings_count
      FROM loaded WHERE country_code = 'USA' GROUP BY ALL)
SELECT state, ufo_shape, sightings_count,
       sightings_count / sum(sightings_count) OVER (PARTITION BY state) AS share FROM c"""

LOCALE_HOTSPOTS_SQL = f"""{_LOADED},
c AS (SELECT country_code, region, locale, latitude, longitude, count(*) AS sightings_count
      FROM loaded GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY sightings_count DESC,
                                   region, locale, latitude, longitude) AS rk FROM c)
SELECT country_code, CAST(rk AS INTEGER) AS rank, region, locale, latitude, longitude, sightings_count
FROM r WHERE rk <= 10"""

WEEKEND_SHARE_BY_REGION_SQL = f"""{_LOADED}
SELECT region AS state, count(*) AS sightings_count,
       avg(CASE WHEN {_WEEKEND} THEN 1 ELSE 0 END)::DOUBLE AS weekend_ratio
FROM loaded WHERE country_code = 'USA' GROUP BY region"""

REPORTING_LAG_BY_YEAR_SQL = f"""{_LOADED},
l AS (SELECT year, datediff('day', CAST(date_time AS DATE), date_documented) AS lag FROM loaded)
SELECT year, count(*) AS sightings_count, median(lag)::DOUBLE AS median_lag_days,
       avg(CASE WHEN lag > 365 THEN 1 ELSE 0 END)::DOUBLE AS late_share
FROM l GROUP BY year"""

RUNNING_STATE_COUNTS_SQL = f"""{_LOADED}
SELECT region AS state, count(*) AS sightings_count,
       coalesce(avg(length_of_encounter_seconds), 0.0)::DOUBLE AS avg_encounter_seconds
FROM loaded WHERE country_code = 'USA' GROUP BY region"""

GRID_DENSITY_SQL = f"""{_LOADED}
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS sightings_count, count(DISTINCT locale) AS distinct_locales,
       avg(length_of_encounter_seconds) AS avg_encounter_seconds
FROM loaded GROUP BY ALL"""

SEASON_DAYPART_SHAPE_COUNTS_SQL = f"""{_LOADED},
c AS (SELECT season, {_TIME_OF_DAY} AS time_of_day, ufo_shape, count(*) AS sightings_count
      FROM loaded GROUP BY ALL)
SELECT season, time_of_day, ufo_shape, sightings_count,
       sightings_count / sum(sightings_count) OVER (PARTITION BY season, time_of_day) AS share FROM c"""

SIGHTINGS_ROLLUP_SQL = f"""SELECT country_code, region, year, count(*) AS sightings_count,
  coalesce(avg(length_of_encounter_seconds), 0) AS avg_encounter_seconds,
  coalesce(median(length_of_encounter_seconds), 0) AS median_encounter_seconds
FROM ({LOADED_ROWS_SQL})
GROUP BY GROUPING SETS ((), (year), (country_code), (country_code, year), (country_code, region), (country_code, region, year))"""
