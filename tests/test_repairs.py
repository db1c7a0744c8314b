"""Rejected sightings made complete, against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from skyledger.plans import incremental, repairs
from skyledger.schema import DIMENSION_COLUMNS, LOCATION_COLUMNS, STAGING_COLUMNS
from skyledger.sources.folders import current_tables

from conftest import rows_df

SEASONS = ["Winter", "Spring", "Summer", "Autumn"]


def _feed(spark, n: int = 400):
    """Few places with common names, and nulls in any column."""
    draw = random.Random(4)
    rows = []
    for _ in range(n):
        row = {
            "country_code": draw.choice(["USA", "CAN"]),
            "region": draw.choice(["Ohio", "Utah"]),
            "locale": draw.choice(["Elm", "elm", "Oak"]),
            "latitude": draw.choice([1.5, 2.5]),
            "longitude": draw.choice([-3.0, 4.0]),
        }
        for c in draw.sample(DIMENSION_COLUMNS, draw.choice([0, 0, 1, 2, 4])):
            row[c] = None
        rows.append(row)
    return rows_df(spark, rows + rows[:40])


def _expected(rows):
    """Each recovered row, by trying every known place."""
    loaded = [r for r in rows if all(r[c] is not None for c in DIMENSION_COLUMNS)]
    places = Counter(tuple(r[c] for c in LOCATION_COLUMNS) for r in loaded)
    for r in rows:
        new, at = r.asDict(), r["date_time"]
        if all(new[c] is not None for c in DIMENSION_COLUMNS):
            continue
        values = {"ufo_shape": "unknown"}
        if at is not None:
            values |= {"year": at.year, "month": at.month, "hour": at.hour, "season": SEASONS[at.month % 12 // 3]}
        known = {c for c in LOCATION_COLUMNS if new[c] is not None}
        fits = [(-n, p) for p, n in places.items() if all(new[c] in (None, v) for c, v in zip(LOCATION_COLUMNS, p))]
        if fits and ({"latitude", "longitude"} <= known or {"region", "locale"} <= known):
            values |= dict(zip(LOCATION_COLUMNS, min(fits)[1]))
        filled = [c for c in DIMENSION_COLUMNS if new[c] is None and c in values]
        new |= {c: values[c] for c in filled}
        if all(new[c] is not None for c in DIMENSION_COLUMNS):
            yield tuple(new[c] for c in STAGING_COLUMNS) + (filled,)


def test_recovered_rows_equal_trying_every_place(spark, scratch):
    staging = _feed(spark)
    found = repairs.recover_rejects(spark, staging, scratch)
    expected = sorted(map(str, _expected(staging.collect())))
    assert sorted(str(tuple(r)) for r in found.collect()) == expected and len(expected) > 50


def test_the_star_grows_once_and_keeps_its_keys(spark, scratch):
    staging = _feed(spark)
    before = incremental.IncrementalWarehouse(spark, f"{scratch}/plain")
    before.load_batch(staging, 1)
    recovered = repairs.recover_rejects(spark, staging, scratch).count()
    star = incremental.IncrementalWarehouse(spark, f"{scratch}/warehouse")
    counts = dict(star.table_counts().collect())
    for name in ("dim_time", "dim_location", "dim_shape"):
        assert before.read(name).exceptAll(star.read(name)).count() == 0
    # The unknown shape is new to the star.
    assert {r["ufo_shape"] for r in star.read("dim_shape").collect()} == {"light", "unknown", None}
    assert counts["fact_sightings"] == before.read("fact_sightings").count() + recovered
    rest = spark.read.parquet(f"{current_tables(spark, f'{scratch}/repairs')}/still_rejected")
    rejects = before.read("load_rejects")
    assert recovered + rest.count() == rejects.count() and rest.exceptAll(rejects).count() == 0

    assert repairs.recover_rejects(spark, staging, scratch).count() == recovered
    assert dict(star.table_counts().collect()) == counts


def test_a_feed_without_rejects_and_an_empty_one(spark, scratch):
    assert repairs.recover_rejects(spark, rows_df(spark, [{}, {}]), f"{scratch}/full").count() == 0
    assert repairs.recover_rejects(spark, rows_df(spark, []), f"{scratch}/empty").count() == 0


def test_rejected_rows_are_found_in_the_feed_only_if_the_load_has_not_just_stored_them(spark, scratch, monkeypatch):
    _feed(spark).write.parquet(f"{scratch}/feed")
    staging, searched, find = spark.read.parquet(f"{scratch}/feed"), [], repairs.star.rejected_rows
    monkeypatch.setattr(repairs.star, "rejected_rows", lambda df: searched.append(df.inputFiles()) or find(df))
    first = repairs.recover_rejects(spark, staging, f"{scratch}/out").collect()
    again = repairs.recover_rejects(spark, staging, f"{scratch}/out").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert all("/warehouse/load_rejects/" in f for f in searched[0]) and all("/feed/" in f for f in searched[1])


def test_places_are_compared_only_where_an_incomplete_one_asks_for_them(spark):
    places = rows_df(spark, [{"locale": "Elm"}, {"locale": "Oak"}, {"locale": "Oak"}])
    wanted = rows_df(spark, [{"locale": None}]).select(F.struct(*LOCATION_COLUMNS).alias("_at"))
    found = repairs.known_places(places, wanted)
    assert [(r["_at"]["locale"], r["_place"]["locale"]) for r in found.collect()] == [(None, "Oak")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Aggregate") and "Join LeftSemi" in plan
