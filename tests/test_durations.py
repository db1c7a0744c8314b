"""Durations read from words, and the repairs made with them."""

import datetime as dt

import pytest

from skyledger.functions.wording import stated_seconds
from skyledger.plans import durations

from conftest import rows_df

# Made-up wordings with the least and most seconds that they name.
WORDINGS = {
    "5 minutes": (300, 300),
    " About 10 MIN ": (600, 600),
    "10-15 sec": (10, 15),
    "15 to 10 secs.": (10, 15),
    "1 hour": (3600, 3600),
    "approx. 2 hrs": (7200, 7200),
    "3 days": (259200, 259200),
    "0-5 minutes": (0, 300),
    "999999 days": (86399913600, 86399913600),
    "0 seconds": None,
    "-1 seconds": None,
    "all night": None,
    "5": None,
    "5 minutes or more": None,
    "5 minutes\n": None,
    "1234567 minutes": None,
    "": None,
    None: None,
}


def test_wordings(spark):
    df = spark.createDataFrame([(w,) for w in WORDINGS], "w string").select("w", stated_seconds("w").alias("s"))
    assert {r["w"]: r["s"] and tuple(r["s"]) for r in df.collect()} == WORDINGS


# Seconds as supplied, the wording, the problem found and the seconds after repair.
CASES = [
    (None, "10-15 minutes", "missing", 750),
    (None, "all night", None, None),
    (-1, "10 sec", "negative", 10),
    (-1, "unknown", None, -1),
    (0, "10 sec", "contradicted", 10),
    (0, "0 seconds", None, 0),
    (90, "1 minutes", None, 90),
    (120, "1 minutes", None, 120),
    (121, "1 minutes", "contradicted", 60),
    (150, "5-10 minutes", None, 150),
    (149, "5-10 minutes", "contradicted", 450),
    (97836000, "27176 hours", None, 97836000),
    (300, None, None, 300),
]


@pytest.fixture()
def reports(spark):
    return rows_df(spark, [{"length_of_encounter_seconds": s, "encounter_duration": w} for s, w, _, _ in CASES])


def test_only_durations_at_odds_with_the_words_are_reported(reports):
    found = {r["report_id"]: (r["problem"], r["repaired_seconds"]) for r in durations.duration_repairs(reports.unionAll(reports)).collect()}
    assert found == {i: (p, s) for i, (_, _, p, s) in enumerate(CASES, 1) if p}


def test_repaired_rows_keep_all_else(reports):
    out = durations.repair_durations(reports)
    assert out.schema == reports.schema
    assert {r["report_id"]: r["length_of_encounter_seconds"] for r in out.collect()} == {i: c[3] for i, c in enumerate(CASES, 1)}
    assert durations.duration_repairs(out).count() == 0
    rest = [c for c in reports.columns if c != "length_of_encounter_seconds"]
    assert out.select(rest).exceptAll(reports.select(rest)).count() == 0


def test_the_latest_delivery_counts(spark):
    rows = [
        {"report_id": 1, "received_at": dt.datetime(2024, 1, 1), "length_of_encounter_seconds": None, "encounter_duration": "1 minutes"},
        {"report_id": 1, "received_at": dt.datetime(2024, 2, 1), "length_of_encounter_seconds": 60, "encounter_duration": "1 minutes"},
    ]
    assert durations.duration_repairs(rows_df(spark, rows)).count() == 0
    assert durations.duration_repairs(rows_df(spark, [])).count() == 0


def test_each_wording_is_matched_few_times(reports):
    plan = durations.duration_repairs(reports)._jdf.queryExecution().optimizedPlan().toString()
    # Three groups for the filter, and three for each column of the few repaired reports.
    assert plan.count("regexp_extract(") <= 9
