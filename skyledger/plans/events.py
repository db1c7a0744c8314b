"""Events that several witnesses reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.quality import latest_per_report


def joint_sightings(staging: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Events of two or more reports from exactly the same spot, each at most
    ``gap_minutes`` after the one before.  Only the latest delivery of a report counts.

    Reports of the same spot and time are merged before the events are formed, so a busy
    spot costs at most one row per time, however many reports it has."""
    spot = ["latitude", "longitude"]
    reports = latest_per_report(staging.select("report_id", "received_at", "date_time", *spot, "ufo_shape"))
    times = (
        reports.dropna(subset=["date_time", *spot])
        .groupBy(*spot, "date_time")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("ufo_shape").alias("seen"))
    )
    # A session ends before its gap is over; a microsecond more lets the exact gap join.
    session = F.session_window("date_time", f"{gap_minutes} minutes 1 microsecond")
    events = times.groupBy(*spot, session).agg(
        F.min("date_time").alias("started_at"),
        F.max("date_time").alias("ended_at"),
        F.sum("n").alias("reports"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("shapes"),
    )
    return events.where("reports > 1").select(*spot, "started_at", "ended_at", "reports", "shapes")


# Reference SQL (DuckDB dialect, over a view named ``sightings``).
JOINT_SIGHTINGS_SQL = """WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS k
           FROM sightings) WHERE k = 1 AND date_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
f AS (SELECT *, CASE WHEN date_time - lag(date_time) OVER (PARTITION BY latitude, longitude ORDER BY date_time)
                     <= INTERVAL 60 MINUTES THEN 0 ELSE 1 END AS first FROM r),
e AS (SELECT *, sum(first) OVER (PARTITION BY latitude, longitude ORDER BY date_time, report_id
                                 ROWS UNBOUNDED PRECEDING) AS event
      FROM (SELECT * REPLACE (CASE WHEN date_time = lag(date_time) OVER (PARTITION BY latitude, longitude
                                   ORDER BY date_time, report_id) THEN 0 ELSE first END AS first) FROM f))
SELECT latitude, longitude, min(date_time) AS started_at, max(date_time) AS ended_at, count(*) AS reports,
  coalesce(list_sort(list(DISTINCT ufo_shape) FILTER (WHERE ufo_shape IS NOT NULL)), []) AS shapes
FROM e GROUP BY latitude, longitude, event HAVING count(*) > 1"""
