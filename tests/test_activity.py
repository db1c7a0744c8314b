"""Distinct places over any period, unusual days and misspelt names, on small feeds."""

import datetime as dt
import math

from skyledger.plans import activity, quality, reports

from conftest import rows_df


def test_places_of_a_period_come_from_daily_summaries(spark):
    # Place i reports on days i, i + 7, i + 14 and so on, and again in a later year.
    days = [dt.datetime(2020, 1, 1) + dt.timedelta(days=d) for d in range(0, 60)]
    rows = [{"date_time": day, "latitude": float(i % 7), "longitude": 1.0} for i, day in enumerate(days)]
    rows += [{"date_time": dt.datetime(2022, 5, 31, 23, 59), "latitude": 99.0}, {"date_time": days[0], "country_code": "CAN", "latitude": -0.0}]
    daily = activity.daily_summaries(rows_df(spark, rows)).checkpoint()
    assert daily.count() == 62
    for first, last, sightings, places in (("2020-01-01", "2020-01-03", 3, 3), ("2020-01-05", "2020-02-20", 47, 7)):
        found = activity.places_between(daily, first, last).where("country_code = 'USA'").collect()
        assert [tuple(r)[1:] for r in found] == [(sightings, places)]
    found = {(r["country_code"], str(r["month"])[:7]): (r["sightings_count"], r["active_places"]) for r in activity.yearly_places(daily).collect()}
    assert len(found) == 29 + 1
    assert found["USA", "2020-01"] == (31, 7) and found["USA", "2020-12"] == (60, 7) and found["USA", "2021-01"] == (29, 7)
    assert found["USA", "2021-02"] == (0, 0) and found["USA", "2022-05"] == (1, 1) and found["CAN", "2020-01"] == (1, 1)


def test_bursts_stand_out_and_quiet_series_do_not(spark):
    start = dt.datetime(2020, 1, 1, 22)
    rows = [{"region": "Ohio", "date_time": start + dt.timedelta(days=d)} for d in range(0, 800, 2)]
    rows += [{"region": "Ohio", "date_time": start + dt.timedelta(days=d)} for d in [100] * 9 + [500] * 8]  # day 100 has too little past
    rows += [{"region": "Iowa", "date_time": start + dt.timedelta(days=d)} for d in (0, 700)] + [{"region": None}, {"date_time": None}]
    found = reports.unusual_days(rows_df(spark, rows)).collect()
    assert [(r["region"], r["sighting_date"], r["reports"]) for r in found] == [("Ohio", (start + dt.timedelta(days=500)).date(), 9)]
    assert found[0]["expected_reports"] == 182 / 364
    assert math.isclose(found[0]["surprise"], 2 * (3 - math.sqrt(0.5)))


def test_misspelt_names_are_found_near_common_ones(spark):
    names = {"Cedar Hollow": 40, " cedar hollow\t": 10, "Ceder Hollow": 2, "Cedar Hallow": 5, "Cdar Holow": 1, "Cedr Hlow": 1, "Cedar Hollow!": 6, "Elmton": 1, "Elmtn": 60, "Elmtown": 10}
    rows = [{"locale": name} for name, n in names.items() for _ in range(n)] + [{"locale": "Ceder Hollow", "region": "Ohio"}, {"locale": None}]
    found = {tuple(r)[2:] for r in quality.misspelt_locales(rows_df(spark, rows)).collect()}
    assert found == {
        ("ceder hollow", 2, "cedar hollow", 50, 1),
        ("cedar hallow", 5, "cedar hollow", 50, 1),
        ("cdar holow", 1, "cedar hollow", 50, 2),
        ("elmton", 1, "elmtown", 10, 1),
    }
