"""Streaming jobs over a feed split into several arriving files, with restarts."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import quality, reports, star, text
from skyledger.sources.tables import read_sightings
from skyledger.streaming import feed


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """The sf0.001 feed written as four files, in arrival order, plus the batch table."""
    staging = read_sightings(spark, f"{data_root}/sf0.001")
    folder = str(tmp_path_factory.mktemp("feed"))
    quarter = F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "report_id"))
    # Deliberately write the later half first, so arrival order differs from time order.
    tagged = staging.withColumn("_part", quarter)
    for part in (3, 4, 1, 2):
        tagged.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
    return staging, folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_and_restart(spark, arrivals, scratch):
    staging, folder = arrivals
    src = f"{folder}/*"
    first = feed.ingest(spark, src, scratch, max_files_per_trigger=1)
    _same(first, staging)
    again = feed.ingest(spark, src, scratch, max_files_per_trigger=1)
    assert again.count() == staging.count()


def test_dedup_upsert_and_running_tables(spark, arrivals, scratch):
    staging, folder = arrivals
    src = f"{folder}/*"
    _same(feed.dedup(spark, src, f"{scratch}/d", 1), quality.staging_dedup(staging))
    up = feed.report_upsert(spark, src, f"{scratch}/u", 1)
    _same(up, quality.latest_per_report(staging))
    _same(feed.report_upsert(spark, src, f"{scratch}/u", 1), up)
    loaded = star.loaded_rows(staging)
    _same(feed.month_daypart_counts(spark, src, f"{scratch}/m", 1), reports.month_daypart_counts(loaded))
    batch_states = reports.region_stats(loaded).select("state", "sightings_count", "avg_encounter_seconds")
    _same(feed.state_counts(spark, src, f"{scratch}/s", max_files_per_trigger=1), batch_states)
    _same(feed.word_counts(spark, src, f"{scratch}/w", 1), text.word_counts(text.text_rows(loaded)))
    lag = feed.arrival_lag(spark, src, f"{scratch}/l", max_files_per_trigger=1)
    assert lag.agg(F.sum("deliveries")).first()[0] == staging.count()


def test_watermark_closes_days_and_drops_late_rows(spark, arrivals, scratch):
    staging, folder = arrivals
    daily = feed.daily_counts_watermark(spark, f"{folder}/*", scratch, lateness="30 days", max_files_per_trigger=1)
    exact = {r[0]: r[1] for r in staging.where("date_time IS NOT NULL").groupBy(F.to_date("date_time")).count().collect()}
    got = {r["day"]: r["sightings_count"] for r in daily.collect()}
    assert got and all(0 < c <= exact[d] for d, c in got.items())
    assert sum(got.values()) < sum(exact.values())
