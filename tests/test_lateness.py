"""Expected reports of each year, on a feed small enough to work out by hand."""

import datetime as dt

from skyledger.plans import lateness

from conftest import rows_df


def _reports(year: int | None, arrived: int, n: int, first_id: int):
    at = year and dt.datetime(year, 6, 1)
    return [{"report_id": first_id + i, "date_time": at, "received_at": dt.datetime(arrived, 7, 1)} for i in range(n)]


def test_young_years_grow_as_older_ones_did(spark):
    rows = _reports(2000, 2000, 4, 0) + _reports(2000, 2001, 2, 10) + _reports(2000, 2002, 3, 20)
    rows += _reports(2001, 2001, 4, 30) + _reports(2001, 2002, 2, 40) + _reports(2002, 2002, 6, 50)
    # No year, a year to come, and a sighting reported before it happened.
    rows += _reports(None, 2002, 5, 60) + _reports(2003, 2002, 5, 70) + _reports(2001, 2000, 2, 80)
    # A year after: 10 + 4 of 4 + 6 before; two years after: 9 of 6.
    found = {r["year"]: r for r in lateness.late_report_projection(rows_df(spark, rows + rows[:7])).collect()}
    assert {y: r["known_reports"] for y, r in found.items()} == {2000: 9, 2001: 8, 2002: 6}
    expected = {2000: 9.0, 2001: 8 * 9 / 6, 2002: 6 * (14 / 10) * (9 / 6)}
    assert all(abs(r["expected_reports"] - expected[y]) < 1e-9 for y, r in found.items())
    assert all(abs(r["completeness"] * expected[y] - r["known_reports"]) < 1e-9 for y, r in found.items())


def test_the_latest_delivery_gives_the_year_and_the_first_one_the_delay(spark):
    rows = [
        {"report_id": 1, "date_time": dt.datetime(1990, 1, 1), "received_at": dt.datetime(2000, 1, 1)},
        {"report_id": 1, "date_time": dt.datetime(2000, 1, 1), "received_at": dt.datetime(2005, 1, 1)},
        {"report_id": 2, "received_at": dt.datetime(1999, 1, 1)},
        {"report_id": 2, "date_time": None, "received_at": dt.datetime(2001, 1, 1)},
    ]
    assert [tuple(r) for r in lateness.late_report_projection(rows_df(spark, rows)).collect()] == [(2000, 1, 1.0, 1.0)]
    assert lateness.late_report_projection(rows_df(spark, [])).count() == 0
