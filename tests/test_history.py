"""Report versions against replaying the feed up to a moment."""

import datetime as dt
import random

from skyledger.plans import history, quality
from skyledger.schema import REPORT_COLUMNS

from conftest import rows_df


def _deliveries(n: int = 120) -> list[dict]:
    draw = random.Random(6)
    start = dt.datetime(1999, 12, 1)
    return [
        {
            "report_id": draw.randrange(12),
            "received_at": start + dt.timedelta(days=i * 3),
            "ufo_shape": draw.choice(["disk", "Disk", None]),
            "description": draw.choice(["", None]),
        }
        for i in range(n)
    ]


def test_the_state_at_any_moment_equals_a_replay(spark, scratch):
    rows = _deliveries()
    feed = rows_df(spark, rows + rows[10:30])
    table = history.ReportHistory(spark, scratch)
    later = rows_df(spark, rows[60:])
    assert table.merge(later, 1) and table.merge(rows_df(spark, rows[:60]), 2)  # older deliveries after newer ones
    versions = table.publish()
    expected = sorted(map(str, history.report_versions(feed).collect()))
    assert sorted(map(str, versions.collect())) == expected
    for day in (0, 33, 180, 400):
        moment = dt.datetime(1999, 12, 1) + dt.timedelta(days=day)
        replay = quality.latest_per_report(feed.where(f"received_at <= '{moment}'")).select("report_id", *REPORT_COLUMNS)
        now = history.as_of(versions, str(moment)).select("report_id", *REPORT_COLUMNS)
        assert sorted(map(str, now.collect())) == sorted(map(str, replay.collect()))
    assert not table.merge(later, 1) and table.merge(later, 3)
    assert sorted(map(str, table.publish().collect())) == expected


def test_values_that_change_back_make_three_versions(spark):
    rows = [{"report_id": 1, "received_at": dt.datetime(2020, 1, i + 1), "region": r} for i, r in enumerate(["a", "a", None, None, "a", "a "])]
    found = history.report_versions(rows_df(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["region"]) for r in found] == [
        (1, 1, 3, "a"),
        (2, 3, 5, None),
        (3, 5, 6, "a"),
        (4, 6, None, "a "),
    ]


def test_loading_again_takes_up_new_deliveries(spark, scratch):
    rows = _deliveries()
    for some in (rows[:50], rows[:50], rows):
        found = history.load_history(spark, rows_df(spark, some), scratch)
        assert sorted(map(str, found.collect())) == sorted(map(str, history.report_versions(rows_df(spark, some)).collect()))
