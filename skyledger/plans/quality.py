"""Data-quality checks and clean-ups of the staging feed.

The feed repeats deliveries, revises reports under the same report number and
carries out-of-range or inconsistent values.  These operators find and repair
that without sending any group of rows to a single task: every grouping key
here is a report or a delivery, which holds a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import expected_season
from skyledger.functions.text import strip_white_space
from skyledger.operators.joins import join_checked
from skyledger.schema import STAGING_COLUMNS


def primary_key_check(staging: DataFrame, key: str = "report_id") -> DataFrame:
    """Report numbers that occur in more than one row: all rows (``occurrences``) and
    distinct deliveries (``deliveries``, distinct ``received_at``)."""
    per_delivery = staging.groupBy(key, "received_at").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_delivery.groupBy(key)
        .agg(
            F.sum("_n").cast("long").alias("occurrences"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .where(F.col("occurrences") > 1)
    )


def region_code_check(staging: DataFrame, region_codes: DataFrame) -> DataFrame:
    """(country_code, region) pairs of the feed with no lookup row of the same
    country and exactly the same region text, with their number of rows.  Pairs
    are counted before the anti join, so the lookup meets each pair once."""
    pairs = (
        staging.where(F.col("country_code").isNotNull() & F.col("region").isNotNull())
        .groupBy("country_code", "region")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return join_checked(pairs, region_codes.select("country_code", "region"), ["country_code", "region"], "left_anti")


def shape_name_variants(staging: DataFrame) -> DataFrame:
    """Reported shapes that differ only in letter case or surrounding white space: the
    shared ``shape_name``, each spelling, and its rows.  Shapes with one spelling are
    left out.  Spellings are counted before they are compared, so a common shape is one
    row per task in the shuffle."""
    name = F.lower(strip_white_space("ufo_shape"))
    spellings = staging.where("ufo_shape IS NOT NULL").groupBy("ufo_shape").agg(F.count("*").alias("occurrences"))
    spellings = spellings.select(name.alias("shape_name"), "ufo_shape", "occurrences")
    shared = spellings.groupBy("shape_name").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return spellings.join(shared, "shape_name").orderBy("shape_name", "ufo_shape")


def region_name_variants(staging: DataFrame) -> DataFrame:
    """Region spellings of the feed that differ only in letter case or surrounding
    blanks: per country, the shared normal form, each spelling with its rows, and
    how many spellings the form has.  Only forms with two or more spellings.

    Spellings are counted first, so the hot region of the feed is one row per
    input partition before the shuffle; the form totals are a second small
    aggregation joined back, never a window over a hot group."""
    spellings = (
        staging.where(F.col("country_code").isNotNull() & F.col("region").isNotNull())
        .groupBy("country_code", F.lower(F.trim("region")).alias("region_key"), "region")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    forms = (
        spellings.groupBy("country_code", "region_key")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
    )
    return spellings.join(forms, ["country_code", "region_key"]).orderBy(
        "country_code", "region_key", F.desc("rows"), "region"
    )


def repeated_deliveries(staging: DataFrame) -> DataFrame:
    """Deliveries that arrived more than once, and their copies.  Rows with the same report
    number and arrival time are copies, so the other columns aren't read."""
    return (
        staging.groupBy("report_id", "received_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("report_id", "received_at", "copies")
    )


def staging_dedup(staging: DataFrame) -> DataFrame:
    """The distinct rows of the feed: exact repeats once, every revision kept."""
    return staging.dropDuplicates(STAGING_COLUMNS)


def latest_per_report(staging: DataFrame, key: str = "report_id") -> DataFrame:
    """One row per report: the delivery with the greatest ``received_at``, all columns
    as delivered (a later delivery wins even where its fields are null).  Copies of
    one delivery are identical, so which copy survives does not matter."""
    others = [c for c in staging.columns if c not in (key, "received_at")]
    packed = F.struct(F.col("received_at"), *[F.col(c) for c in others])
    return (
        staging.groupBy(key)
        .agg(F.max_by(packed, F.col("received_at")).alias("_row"))
        .select(key, "_row.*")
        .select(*staging.columns)
    )


def clean_feed(staging: DataFrame, region_codes: DataFrame) -> DataFrame:
    """The latest delivery of each report, with one spelling per shape and region and the
    calendar fields of its sighting time.

    Shapes are stripped and lower-cased.  A region becomes the lookup's spelling that equals
    it but for case and outer white space, whatever the country; others are only stripped.
    Calendar fields stay as supplied where there is no sighting time."""
    def name(c: str) -> F.Column:
        return F.lower(strip_white_space(c))

    spellings = region_codes.groupBy(name("region").alias("_name")).agg(F.min("region").alias("_region"))
    latest = latest_per_report(staging)
    at = F.col("date_time")
    calendar = {"year": F.year(at), "month": F.month(at), "hour": F.hour(at), "season": expected_season(at)}
    return (
        join_checked(latest.withColumn("_name", name("region")), spellings, "_name", "left")
        .withColumns({c: F.when(at.isNotNull(), value).otherwise(F.col(c)) for c, value in calendar.items()})
        .withColumns({"ufo_shape": name("ufo_shape"), "region": F.coalesce("_region", strip_white_space("region"))})
        .select(*staging.columns)
    )


def misspelt_locales(clean: DataFrame, edits: int = 2, min_length: int = 6, times: int = 10) -> DataFrame:
    """Place names at most ``edits`` edits from a name of the same region that is at least
    ``times`` as common, with that name; both have ``min_length`` characters or more.

    The common name is cut into one piece more than there may be edits.  So the misspelt one
    has a piece unchanged, moved by as many places at most, and the names meet in an equijoin
    on pieces instead of every name with every other.  Names are counted before, so a busy
    place is one row."""
    region, name = ["country_code", "region"], F.lower(strip_white_space("locale"))
    names = clean.dropna(subset=[*region, "locale"]).groupBy(*region, name.alias("locale")).agg(F.count("*").alias("occurrences"))
    names = names.where(F.length("locale") >= min_length).checkpoint()

    def numbers(first: int, last: int) -> F.Column:
        return F.explode(F.array(*map(F.lit, range(first, last + 1))))

    start, end = (F.floor(F.col("_length") * (F.col("_part") + i) / (edits + 1)).cast("int") for i in (0, 1))
    common = names.where(F.col("occurrences") >= times).withColumn("_length", F.length("locale")).withColumn("_part", numbers(0, edits))
    common = common.select(*region, "_length", "_part", F.substring("locale", start + 1, end - start).alias("_piece"), *[F.col(c).alias(f"suggested_{c}") for c in ("locale", "occurrences")])
    pieces = names.withColumn("_longer", numbers(-edits, edits)).withColumn("_part", numbers(0, edits)).withColumn("_moved", numbers(-edits, edits))
    pieces = pieces.withColumn("_length", F.length("locale") + F.col("_longer")).where((start + F.col("_moved") >= 0) & (end + F.col("_moved") <= F.length("locale")))
    pieces = pieces.select(*names.columns, "_length", "_part", F.substring("locale", start + F.col("_moved") + 1, end - start).alias("_piece"))

    met = pieces.join(common, [*region, "_length", "_part", "_piece"]).where(F.col("suggested_occurrences") >= times * F.col("occurrences"))
    pairs = met.select(*names.columns, "suggested_locale", "suggested_occurrences").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("locale", "suggested_locale", edits)).where("distance > 0")
    best = F.min(F.struct("distance", (-F.col("suggested_occurrences")).alias("n"), "suggested_locale")).alias("best")
    found = pairs.groupBy(*names.columns).agg(best)
    return found.select(*names.columns, "best.suggested_locale", (-F.col("best.n")).alias("suggested_occurrences"), "best.distance")


def calendar_consistency(staging: DataFrame) -> DataFrame:
    """Rows with a sighting time whose supplied year, month, hour or season disagree
    with it (a null supplied value disagrees); one row per field."""
    ts = F.col("date_time")
    rows = staging.where(ts.isNotNull())

    def mismatch(supplied: str, expected) -> F.Column:
        c = F.col(supplied)
        return F.sum((c.isNull() | (c != expected)).cast("long"))

    counts = rows.agg(
        mismatch("year", F.year(ts)).alias("year"),
        mismatch("month", F.month(ts)).alias("month"),
        mismatch("hour", F.hour(ts)).alias("hour"),
        mismatch("season", expected_season(ts)).alias("season"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit(0)).alias("mismatched_rows"))
                    for f in ("year", "month", "hour", "season")
                ]
            )
        ).alias("r")
    ).select("r.field", F.col("r.mismatched_rows").cast("long").alias("mismatched_rows"))


def range_rules() -> list[tuple[str, F.Column]]:
    """The range rules in report order, each true when broken; a null breaks none."""
    return [
        ("month", ~F.col("month").between(1, 12)),
        ("hour", ~F.col("hour").between(0, 23)),
        ("latitude", ~F.col("latitude").between(-90.0, 90.0)),
        ("longitude", ~F.col("longitude").between(-180.0, 180.0)),
        ("duration", F.col("length_of_encounter_seconds") < 0),
        ("documented_early", F.col("date_documented") < F.to_date("date_time")),
    ]


def with_range_reasons(staging: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken range rules, in rule order."""
    flags = [F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in range_rules()]
    return staging.withColumn("reasons", F.array_compact(F.array(*flags)))


def range_check(staging: DataFrame) -> DataFrame:
    """Rows that break at least one range rule, with their broken rules."""
    return (
        with_range_reasons(staging)
        .where(F.size("reasons") > 0)
        .select("report_id", "received_at", "reasons")
    )


def split_by_range(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every rule, quarantined rows with their reasons)."""
    checked = with_range_reasons(staging)
    passed = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return passed, quarantined


def null_profile(staging: DataFrame) -> DataFrame:
    """For each column, its null count and the table's row count, in one pass."""
    cols = staging.columns
    counts = staging.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = reduce(
        lambda acc, x: acc + [x],
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("null_count"),
                F.col("_total").cast("long").alias("total_rows"),
            )
            for i, c in enumerate(cols)
        ],
        [],
    )
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


# Reference SQL (DuckDB dialect, over views ``sightings`` and ``region_codes``)
# stating what each check returns; tests compare the DataFrame results with it.
PRIMARY_KEY_CHECK_SQL = """SELECT report_id, count(*) AS occurrences, count(DISTINCT received_at) AS deliveries
FROM sightings GROUP BY report_id HAVING count(*) > 1"""

REGION_CODE_CHECK_SQL = """SELECT s.country_code, s.region, count(*) AS occurrences
FROM sightings s
WHERE s.country_code IS NOT NULL AND s.region IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_codes r WHERE r.country_code = s.country_code AND r.region = s.region)
GROUP BY s.country_code, s.region"""

REPEATED_DELIVERIES_SQL = f"""SELECT report_id, received_at, count(*) AS copies FROM sightings
GROUP BY {", ".join(STAGING_COLUMNS)} HAVING count(*) > 1"""

STAGING_DEDUP_SQL = "SELECT DISTINCT * FROM sightings"

LATEST_PER_REPORT_SQL = """SELECT * FROM sightings
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) = 1"""

CALENDAR_CONSISTENCY_SQL = """WITH s AS (SELECT * FROM sightings WHERE date_time IS NOT NULL)
SELECT 'year' AS field, count(*) FILTER (WHERE year IS NULL OR year <> year(date_time)) AS mismatched_rows FROM s
UNION ALL
SELECT 'month', count(*) FILTER (WHERE month IS NULL OR month <> month(date_time)) FROM s
UNION ALL
SELECT 'hour', count(*) FILTER (WHERE hour IS NULL OR hour <> hour(date_time)) FROM s
UNION ALL
SELECT 'season', count(*) FILTER (WHERE season IS NULL OR season <> CASE
    WHEN month(date_time) IN (12, 1, 2) THEN 'Winter' WHEN month(date_time) BETWEEN 3 AND 5 THEN 'Spring'
    WHEN month(date_time) BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Autumn' END) FROM s"""

RANGE_CHECK_SQL = """WITH r AS (
  SELECT report_id, received_at, list_filter([
      CASE WHEN NOT (month BETWEEN 1 AND 12) THEN 'month' END,
      CASE WHEN NOT (hour BETWEEN 0 AND 23) THEN 'hour' END,
      CASE WHEN NOT (latitude BETWEEN -90 AND 90) THEN 'latitude' END,
      CASE WHEN NOT (longitude BETWEEN -180 AND 180) THEN 'longitude' END,
      CASE WHEN length_of_encounter_seconds < 0 THEN 'duration' END,
      CASE WHEN date_documented < CAST(date_time AS DATE) THEN 'documented_early' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM sightings)
SELECT * FROM r WHERE len(reasons) > 0"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS total_rows FROM sightings"
    for c in STAGING_COLUMNS
)

REGION_NAME_VARIANTS_SQL = """WITH s AS (
  SELECT country_code, lower(trim(region, ' ')) AS region_key, region, count(*) AS rows
  FROM sightings WHERE country_code IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
f AS (SELECT country_code, region_key, count(*) AS spellings FROM s GROUP BY ALL HAVING count(*) > 1)
SELECT country_code, region_key, region, rows, spellings FROM s JOIN f USING (country_code, region_key)"""
