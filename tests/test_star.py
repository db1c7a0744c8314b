"""Star load: dimensions, facts, rejects, surrogate keys and key checks."""

import datetime as dt
from skyledger.plans import star
from skyledger.schema import REPORT_COLUMNS, STAGING_COLUMNS

from conftest import rows_df

T1 = dict(date_time=dt.datetime(2024, 1, 6, 21, 0), date_documented=dt.date(2024, 1, 7), year=2024, month=1, hour=21, season="Winter")
T2 = dict(date_time=dt.datetime(2024, 2, 1, 5, 0), date_documented=dt.date(2024, 2, 2), year=2024, month=2, hour=5, season="Winter")
T3 = dict(date_time=dt.datetime(2024, 7, 4, 23, 0), date_documented=dt.date(2024, 7, 9), year=2024, month=7, hour=23, season="Summer")
A = dict(country_code="USA", country="United States", region="Washington", locale="Cedar Hollow", latitude=47.18325, longitude=-122.61947)
B = dict(A, region=None)


def star_rows(spark):
    return rows_df(
        spark,
        [
            {**T1, **A, "ufo_shape": "disk", "length_of_encounter_seconds": 60, "report_id": 1},
            {**T1, **A, "ufo_shape": "disk", "length_of_encounter_seconds": 60, "report_id": 1},
            {**T2, **A, "ufo_shape": None, "length_of_encounter_seconds": 30},
            {**T2, **B, "ufo_shape": "light", "length_of_encounter_seconds": 10},
            {**T3, **A, "ufo_shape": "light", "length_of_encounter_seconds": None},
        ],
    )


def test_star_load_keeps_null_tuples_in_dimensions_and_rejects_their_rows(spark):
    staging = star_rows(spark)
    dt_, dl, ds = star.dim_time(staging), star.dim_location(staging), star.dim_shape(staging)
    assert dt_.count() == 3 and dl.count() == 2 and ds.count() == 3
    fact = star.build_fact(staging, dt_, dl, ds)
    assert fact.count() == 3
    assert sorted(r[0] for r in fact.select("sighting_id").collect()) == [1, 2, 3]
    assert star.rejected_rows(staging).count() == 2
    # Keys are consecutive from 1.
    for df, key in ((dt_, "time_id"), (dl, "location_id"), (ds, "ufo_id")):
        assert sorted(r[0] for r in df.select(key).collect()) == list(range(1, df.count() + 1))
    weekend = {r["hour"]: r["is_weekend"] for r in dt_.collect()}
    assert weekend == {21: True, 5: False, 23: False}


def test_joining_facts_back_restores_the_loaded_rows(spark):
    staging = star_rows(spark)
    dims = star.dim_time(staging), star.dim_location(staging), star.dim_shape(staging)
    back = star.star_view(star.build_fact(staging, *dims), *dims).select(*REPORT_COLUMNS)
    loaded = star.loaded_rows(staging).select(*REPORT_COLUMNS)
    assert back.exceptAll(loaded).count() == 0 and loaded.exceptAll(back).count() == 0
    assert back.count() + star.rejected_rows(staging).count() == staging.count()

def test_dimensions_treat_nulls_as_equal_and_text_exactly(spark):
    staging = rows_df(spark, [{"ufo_shape": s} for s in ["light", "Light", " light", None, None, "unknown", "Unknown"]])
    assert star.dim_shape(staging).count() == 6
    assert set(STAGING_COLUMNS) == set(staging.columns)
