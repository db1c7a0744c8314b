"""How many reports each year of sightings will have once the late ones are in.

Reports keep arriving for decades, so recent years look poorer than they are.  From the years
that have had time for it one can tell by how much a year grows in each year after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_report_projection(staging: DataFrame) -> DataFrame:
    """Per year of sightings: the reports known, those expected in the end, and their ratio.

    A report counts once, in the year of its latest delivery's sighting time, and is as late
    as its first delivery.  Reports without a year, or with one after the last delivery, are
    left out.

    Growth ``d`` years after a year is the reports that came ``d`` years late, over those that
    came earlier, in all years that are at least ``d`` years old.  No report is later than its
    year is old, so the latter are the reports at least ``d`` years old less those at least
    ``d`` years late: two running totals over one row per calendar year."""
    year = F.year(F.max_by("date_time", "received_at"))
    reports = staging.groupBy("report_id").agg(year.alias("year"), F.year(F.min("received_at")).alias("first"), F.year(F.max("received_at")).alias("last"))
    counts = reports.groupBy("year", "first").agg(F.count("*").alias("n"), F.max("last").alias("last"))
    # From here on the rows are pairs of calendar years, and then single ones.
    counts = counts.withColumn("now", F.max("last").over(Window.partitionBy())).where("year <= now")
    aged = F.struct((F.col("now") - F.col("year")).alias("years"), F.col("n").alias("old"), F.lit(0).cast("long").alias("late"))
    delayed = F.struct(F.greatest(F.col("first") - F.col("year"), F.lit(0)).alias("years"), F.lit(0).cast("long").alias("old"), F.col("n").alias("late"))
    by_years = counts.select("now", F.explode(F.array(aged, delayed)).alias("r")).groupBy("now", "r.years")
    totals = by_years.agg(F.sum("r.old").alias("old"), F.sum("r.late").alias("late"))
    from_oldest = Window.orderBy(F.desc("years"))
    before = F.sum(F.col("old") - F.col("late")).over(from_oldest)
    growth = F.when((F.col("years") > 0) & (before > 0), (before + F.col("late")) / before).otherwise(1.0)
    older = from_oldest.rowsBetween(Window.unboundedPreceding, -1)
    to_come = F.coalesce(F.product("growth").over(older), F.lit(1.0))
    expected = totals.withColumn("growth", growth).withColumn("expected_reports", F.col("old") * to_come).where("old > 0")
    return expected.select(
        (F.col("now") - F.col("years")).alias("year"),
        F.col("old").alias("known_reports"),
        "expected_reports",
        (F.col("old") / F.col("expected_reports")).alias("completeness"),
    )


# Reference SQL (DuckDB dialect, over a view named ``sightings``): growth from the number of
# reports of each year that were in after each delay.
LATE_REPORT_PROJECTION_SQL = """WITH latest AS (SELECT report_id, year(date_time) AS y FROM sightings
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) = 1),
arrived AS (SELECT report_id, year(min(received_at)) AS first FROM sightings GROUP BY report_id),
l AS (SELECT max(year(received_at)) AS l FROM sightings),
r AS (SELECT y, l, greatest(first - y, 0) AS delay FROM latest JOIN arrived USING (report_id), l WHERE y <= l),
d AS (SELECT unnest(range(1, max(l - y) + 1)) AS d FROM r),
g AS (SELECT d, coalesce(count(*) FILTER (WHERE delay <= d) / nullif(count(*) FILTER (WHERE delay <= d - 1), 0), 1) AS g
  FROM d JOIN r ON y <= l - d GROUP BY d),
k AS (SELECT y, l, count(*) AS n FROM r GROUP BY y, l),
e AS (SELECT y, n, n * coalesce(product(g), 1) AS expected FROM k LEFT JOIN g ON d > l - y GROUP BY y, n)
SELECT CAST(y AS INTEGER) AS year, n AS known_reports, expected AS expected_reports, n / expected AS completeness FROM e"""
