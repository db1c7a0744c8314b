"""Data-quality checks, deduplication and the current-state table."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.plans import quality
from skyledger.plans.upserts import UpsertTable

from conftest import rows_df

D1 = dt.datetime(2020, 1, 1)
D2 = dt.datetime(2021, 1, 1)


def feed(spark):
    return rows_df(
        spark,
        [
            {"report_id": 1, "received_at": D1, "ufo_shape": "light"},
            {"report_id": 1, "received_at": D1, "ufo_shape": "light"},
            {"report_id": 1, "received_at": D2, "ufo_shape": None, "region": "Texas "},
            {"report_id": 2, "received_at": D1, "month": 13, "hour": 24, "latitude": 95.0},
            {"report_id": 3, "received_at": D1, "length_of_encounter_seconds": -1, "date_documented": dt.date(2023, 12, 31)},
        ],
    )


def test_repeats_revisions_and_primary_key(spark):
    df = feed(spark)
    assert [tuple(r) for r in quality.primary_key_check(df).collect()] == [(1, 3, 2)]
    assert [(r[0], r[2]) for r in quality.repeated_deliveries(df).collect()] == [(1, 2)]
    assert quality.staging_dedup(df).count() == 4


def test_latest_delivery_wins_even_with_nulls_and_in_any_batch_order(spark, scratch):
    df = feed(spark)
    latest = {r["report_id"]: r for r in quality.latest_per_report(df).collect()}
    assert latest[1]["received_at"] == D2 and latest[1]["ufo_shape"] is None
    table = UpsertTable(spark, scratch)
    # The newer delivery arrives first; the older one must not replace it.
    assert table.merge(df.where(F.col("received_at") == D2), 1)
    assert table.merge(df.where(F.col("received_at") == D1), 2)
    assert not table.merge(df.where(F.col("received_at") == D1), 2)
    got = table.read()
    assert got.count() == 3
    assert got.where("report_id = 1").first()["received_at"] == D2
    table.compact()
    assert table.read().exceptAll(got).count() == 0
    # A batch with a lower version than the compacted ones still counts.
    assert table.merge(rows_df(spark, [{"report_id": 77}]), 0)
    assert table.read().count() == 4
    table.compact()
    assert table.read().count() == 4


def test_range_rules_in_order_and_nulls_break_nothing(spark):
    df = feed(spark).unionByName(rows_df(spark, [{"report_id": 9, "month": None, "hour": None, "latitude": None}]))
    got = {r["report_id"]: r["reasons"] for r in quality.range_check(df).collect()}
    assert got == {2: ["month", "hour", "latitude"], 3: ["duration", "documented_early"]}
    passed, quarantined = quality.split_by_range(df)
    assert passed.count() + quarantined.count() == df.count()


def test_calendar_consistency_and_null_profile(spark):
    df = rows_df(
        spark,
        [
            {"date_time": dt.datetime(2020, 7, 1, 23), "year": 2020, "month": 7, "hour": 23, "season": "summer"},
            {"date_time": dt.datetime(2020, 7, 1, 23), "year": 2021, "month": None, "hour": 24, "season": "Summer"},
            {"date_time": None, "year": None},
        ],
    )
    got = dict(quality.calendar_consistency(df).collect())
    assert got == {"year": 1, "month": 1, "hour": 1, "season": 1}
    nulls = {r["column_name"]: (r["null_count"], r["total_rows"]) for r in quality.null_profile(df).collect()}
    assert nulls["date_time"] == (1, 3) and nulls["year"] == (1, 3) and nulls["report_id"] == (0, 3)
    assert len(nulls) == 18


def test_region_spellings_that_differ_in_case_or_blanks(spark):
    staging = rows_df(
        spark,
        [
            {"region": "New York"},
            {"region": "New York"},
            {"region": "new york"},
            {"region": "New York "},
            {"region": "Ohio"},
            {"region": "ohio", "country_code": "CAN"},  # same text, other country: no variant
            {"region": None},
            {"region": "Texas"},
        ],
    )
    got = [tuple(r) for r in quality.region_name_variants(staging).collect()]
    assert got == [
        ("USA", "new york", "New York", 2, 3),
        ("USA", "new york", "New York ", 1, 3),
        ("USA", "new york", "new york", 1, 3),
    ]


def test_shape_spellings_that_share_a_name(spark):
    shapes = ["light", "Light", " light", "light", "disk", "DISK\u00a0", "Orb ", "", " \t", None]
    got = [tuple(r) for r in quality.shape_name_variants(rows_df(spark, [{"ufo_shape": s} for s in shapes])).collect()]
    assert got == [
        ("", "", 1),
        ("", " \t", 1),
        ("disk", "DISK\u00a0", 1),
        ("disk", "disk", 1),
        ("light", " light", 1),
        ("light", "Light", 1),
        ("light", "light", 2),
    ]
