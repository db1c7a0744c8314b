"""Regional, duration and calendar reports on hand-built rows, checked by hand and
against the reference SQL."""

from skyledger.plans import reports, star

from conftest import duck_rows, region_codes_df, rows_df


def test_region_stats_and_map_data(spark):
    rows = [
        *({"region": "California", "length_of_encounter_seconds": s} for s in (0, 10, 50, None)),
        *({"region": "new york", "length_of_encounter_seconds": s} for s in (1, 2)),
        {"region": "District of Columbia", "length_of_encounter_seconds": None},
        {"region": "Puerto Rico", "length_of_encounter_seconds": 5},
        {"country_code": "CAN", "region": "Ontario", "length_of_encounter_seconds": 5},
    ]
    staging = rows_df(spark, rows)
    loaded = star.loaded_rows(staging)
    got = [tuple(r) for r in reports.region_stats(loaded).collect()]
    assert got == [
        ("California", 4, 20.0, 10.0),
        ("new york", 2, 1.5, 1.5),
        ("District of Columbia", 1, 0.0, 0.0),
        ("Puerto Rico", 1, 5.0, 5.0),
    ]
    codes = region_codes_df(spark, [("California", "CA", "USA"), ("New York", "NY", "USA"), ("District of Columbia", "DC", "USA"), ("Ontario", "ON", "CAN")])
    mapped = {r["state"]: r["state_code"] for r in reports.region_map_data(loaded, codes).collect()}
    assert mapped == {"California": "CA", "New York": "NY", "District Of Columbia": "DC", "Puerto Rico": None}
    oracle = duck_rows(reports.REGION_MAP_DATA_SQL, sightings=staging, region_codes=codes)
    assert sorted(oracle) == sorted(tuple(r) for r in reports.region_map_data(loaded, codes).collect())


def test_duration_report_rounds_half_to_even_and_keeps_large_groups(spark):
    rows = (
        [{"ufo_shape": "unknown", "length_of_encounter_seconds": 60}] * 31
        + [{"ufo_shape": "b", "length_of_encounter_seconds": 3}] * 16
        + [{"ufo_shape": "b", "length_of_encounter_seconds": 4}] * 16
        + [{"ufo_shape": "a", "length_of_encounter_seconds": 2}] * 16
        + [{"ufo_shape": "a", "length_of_encounter_seconds": 3}] * 16
        + [{"ufo_shape": "c", "length_of_encounter_seconds": 100}] * 30
        + [{"ufo_shape": "c", "length_of_encounter_seconds": 0}, {"ufo_shape": "c", "length_of_encounter_seconds": None}]
    )
    staging = rows_df(spark, rows)
    got = [tuple(r)[:4] for r in reports.duration_by_shape(star.loaded_rows(staging)).collect()]
    assert got == [("unknown", 60, 31, 60), ("b", 4, 32, 4), ("a", 2, 32, 2)]
    oracle = duck_rows(reports.DURATION_BY_SHAPE_SQL, sightings=staging)
    assert [tuple(r)[:4] for r in oracle] == got


def test_calendar_counts_and_matrix(spark):
    staging = rows_df(spark, [{"month": 1, "hour": 5}, {"month": 13, "hour": 5}])
    loaded = star.loaded_rows(staging)
    long = reports.month_daypart_counts(loaded).collect()
    assert [tuple(r) for r in long] == [("January", "Morning", 1), (None, "Morning", 1)]
    matrix = reports.month_daypart_matrix(reports.month_daypart_counts(loaded)).collect()
    assert len(matrix) == 12 and matrix[0]["month"] == "January"
    assert tuple(matrix[0])[1:] == (1, 0, 0, 0)
    assert sum(sum(tuple(r)[1:]) for r in matrix) == 1


def test_shares_and_hotspots(spark):
    rows = [{"region": "Washington", "locale": "Cedar Hollow", "ufo_shape": "light"}] * 5 + [
        {"region": "Washington", "locale": "Elm", "latitude": 47.0, "ufo_shape": "disk"},
        {"region": "washington", "locale": "Elm", "ufo_shape": "disk"},
    ]
    loaded = star.loaded_rows(rows_df(spark, rows))
    shares = {(r["state"], r["ufo_shape"]): r["share"] for r in reports.shape_share_by_region(loaded).collect()}
    assert shares == {("Washington", "light"): 5 / 6, ("Washington", "disk"): 1 / 6, ("washington", "disk"): 1.0}
    hot = reports.locale_hotspots(loaded, k=2).collect()
    assert [(r["rank"], r["locale"], r["sightings_count"]) for r in hot] == [(1, "Cedar Hollow", 5), (2, "Elm", 1)]


def test_grid_cells_floor_negative_coordinates(spark):
    loaded = star.loaded_rows(
        rows_df(
            spark,
            [
                {"latitude": 47.9, "longitude": -122.1, "locale": "A", "length_of_encounter_seconds": 10},
                {"latitude": 47.0, "longitude": -122.9, "locale": "B", "length_of_encounter_seconds": 30},
                {"latitude": 47.5, "longitude": -122.5, "locale": "B", "length_of_encounter_seconds": None},
                {"latitude": -0.5, "longitude": 0.0, "locale": "C"},
                {"latitude": None, "longitude": 1.0},  # not loaded
            ],
        )
    )
    got = [tuple(r) for r in reports.grid_density(loaded).collect()]
    assert got == [(47, -123, 3, 2, 20.0), (-1, 0, 1, 1, 60.0)]


def test_season_daypart_shares_keep_season_spellings_apart(spark):
    loaded = star.loaded_rows(
        rows_df(
            spark,
            [
                {"season": "Summer", "hour": 20, "ufo_shape": "fireball"},
                {"season": "Summer", "hour": 21, "ufo_shape": "fireball"},
                {"season": "Summer", "hour": 19, "ufo_shape": "light"},
                {"season": "summer", "hour": 20, "ufo_shape": "light"},
                {"season": "Summer", "hour": 8, "ufo_shape": "disk"},
            ],
        )
    )
    got = [tuple(r) for r in reports.season_daypart_shape_counts(loaded).collect()]
    assert got == [
        ("Summer", "Morning", "disk", 1, 1.0),
        ("Summer", "Evening", "fireball", 2, 2 / 3),
        ("Summer", "Evening", "light", 1, 1 / 3),
        ("summer", "Evening", "light", 1, 1.0),
    ]


def test_approximate_medians_and_place_counts_stay_close(spark):
    rows = [{"region": r, "length_of_encounter_seconds": i * i, "locale": f"{r} {i % places}"} for r, places in (("Ohio", 300), ("Utah", 7)) for i in range(999)]
    rows += [{"region": "Iowa", "length_of_encounter_seconds": None, "locale": "Ohio 1"}, {"country_code": "CAN", "locale": "Ohio 1"}]
    df = rows_df(spark, rows)
    found = {r["state"]: (r["sightings_count"], r["approx_median_seconds"]) for r in reports.approx_region_stats(df).collect()}
    assert found["Iowa"] == (1, 0.0)
    for state in ("Ohio", "Utah"):
        assert found[state][0] == 999 and 497**2 <= found[state][1] <= 501**2
    places = {r["country_code"]: (r["rows"], r["approx_distinct_locales"]) for r in reports.approx_distinct_locales(df).collect()}
    assert places["CAN"] == (1, 1) and places["USA"][0] == 1_999 and abs(places["USA"][1] - 307) <= 15
