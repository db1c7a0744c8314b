"""Baskets, frequent itemsets and association rules."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.operators import itemsets as fim
from skyledger.plans import mining, star

from conftest import duck_rows, rows_df


def baskets_of(spark, groups):
    rows = [(i, items) for i, items in enumerate(b for n, items in groups for b in [items] * n)]
    return spark.createDataFrame(rows, "id long, items array<string>")


def test_itemsets_and_rules_with_several_items_on_the_right(spark):
    b = baskets_of(spark, [(7, ["a", "b", "c"]), (3, ["a"]), (10, ["d"])])
    found = fim.frequent_itemsets(b, 0.03)
    assert found.count() == 8
    rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): r for r in fim.association_rules(found, 0.7).collect()}
    assert len(rules) == 12
    ab = rules[(("a",), ("b",))]
    assert (ab["support"], ab["confidence"], ab["lift"]) == (0.35, 0.7, pytest.approx(2.0))
    abc = rules[(("a",), ("b", "c"))]
    assert abc["confidence"] == 0.7
    b_ac = rules[(("b",), ("a", "c"))]
    assert b_ac["confidence"] == 1.0 and b_ac["lift"] == pytest.approx(20 / 7)
    # Mirrored rules have exactly equal lift.
    assert rules[(("b",), ("c",))]["lift"] == rules[(("c",), ("b",))]["lift"]


def test_thresholds_are_exact_and_empty_rules_keep_their_schema(spark):
    b = baskets_of(spark, [(7, ["a"]), (93, ["b"])])
    found = fim.frequent_itemsets(b, 0.07)
    assert sorted(r["itemsets"][0] for r in found.collect()) == ["a", "b"]
    rules = fim.association_rules(found, 0.7)
    assert rules.count() == 0
    assert rules.columns == ["antecedents", "consequents", "support", "confidence", "lift"]


def test_fpgrowth_gives_the_same_itemsets(spark):
    b = baskets_of(spark, [(7, ["a", "b", "c"]), (3, ["a"]), (10, ["d"]), (1, ["a", "d"])])
    a = {tuple(r["itemsets"]): r["count"] for r in fim.frequent_itemsets(b, 0.05).collect()}
    f = {tuple(r["itemsets"]): r["count"] for r in fim.frequent_itemsets(b, 0.05, enumerated=0).collect()}
    assert a == f


def test_every_subset_of_a_frequent_itemset_is_frequent(spark):
    b = baskets_of(spark, [(5, ["a", "b", "c", "d"]), (4, ["a", "c"]), (3, ["b", "d", "e"]), (2, [])])
    found = {frozenset(r["itemsets"]) for r in fim.frequent_itemsets(b, 0.2).collect()}
    for s in found:
        for x in s:
            if len(s) > 1:
                assert s - {x} in found


def test_grouped_mining_matches_mining_each_group_alone(spark):
    rows = [("x", ["a", "b"])] * 6 + [("x", ["a"])] * 2 + [("y", ["b", "c"])] * 3 + [("y", ["c"])] * 5
    b = spark.createDataFrame(rows, "g string, items array<string>")
    grouped = fim.association_rules(fim.frequent_itemsets(b, 0.3, by=["g"]), 0.6, by=["g"])
    for g in ("x", "y"):
        alone = fim.association_rules(fim.frequent_itemsets(b.where(F.col("g") == g), 0.3), 0.6)
        mine = grouped.where(F.col("g") == g).drop("g")
        assert mine.exceptAll(alone).count() == 0 and alone.exceptAll(mine).count() == 0


def test_mining_rows_baskets_and_reference_sql(spark):
    staging = rows_df(
        spark,
        [
            {"ufo_shape": "fireball", "hour": 21, "season": "Summer", "length_of_encounter_seconds": 200},
            {"ufo_shape": "fireball", "hour": 24, "season": "Summer", "length_of_encounter_seconds": 60},
            {"ufo_shape": "unknown", "length_of_encounter_seconds": 60},
            {"ufo_shape": "Unknown", "length_of_encounter_seconds": 86400},
            {"ufo_shape": "Unknown", "length_of_encounter_seconds": 86399},
        ],
    )
    rows = mining.mining_rows(star.loaded_rows(staging))
    assert rows.count() == 3
    b = {r["report_id"]: r["items"] for r in mining.baskets(mining.binned_features(rows)).collect()}
    assert b[1] == ["duration_category_1-5min", "hour_category_evening", "season_Summer", "ufo_shape_fireball"]
    assert b[2] == ["duration_category_<1min", "season_Summer", "ufo_shape_fireball"]
    oracle = duck_rows(mining.BASKETS_SQL, sightings=staging)
    assert sorted((r[0], tuple(r[2])) for r in oracle) == sorted((k, tuple(v)) for k, v in b.items())
    assert Fraction("0.03") == Fraction(3, 100)


def _quantile_ok(values, q, got):
    """Brute force: ``got`` sits at a 1-based position within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.ceil(target - 0.01 * n)), min(n, math.floor(target + 0.01 * n))
    return got in values[lo - 1 : hi]


def test_duration_quantiles_match_a_brute_force_ranking(spark):
    import random

    rnd = random.Random(7)
    groups = {
        "light": [rnd.randint(1, 5000) for _ in range(30000)],  # one hot group
        "disk": [60, 60, 60, 600],  # ties
        "orb": [5],  # a single row
        "Light": [2, 1],  # case variants are their own group
        "cigar": list(range(100, 0, -1)),
    }
    rows = [(shape, v) for shape, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "ufo_shape string, length_of_encounter_seconds long").repartition(7)
    got = {r["ufo_shape"]: r for r in mining.approx_duration_quantiles(df).collect()}
    assert set(got) == set(groups)
    for shape, vs in groups.items():
        assert got[shape]["rows"] == len(vs)
        for name, q in mining.DURATION_QUANTILES.items():
            assert _quantile_ok(vs, q, got[shape][name]), (shape, name, got[shape][name])
    # Small groups are exact.
    assert (got["cigar"]["p10"], got["cigar"]["p50"], got["cigar"]["p90"]) == (10, 50, 90)
    assert got["orb"]["p10"] == got["orb"]["p90"] == 5


def test_duration_quantiles_over_the_mining_rows(spark, data_root):
    from skyledger.sources.tables import read_sightings

    rows = mining.mining_rows(star.loaded_rows(read_sightings(spark, f"{data_root}/sf0.001")))
    got = mining.approx_duration_quantiles(rows).collect()
    by_shape = {}
    for r in rows.select("ufo_shape", "length_of_encounter_seconds").collect():
        by_shape.setdefault(r[0], []).append(r[1])
    assert {r["ufo_shape"] for r in got} == set(by_shape)
    for r in got:
        vs = by_shape[r["ufo_shape"]]
        assert r["rows"] == len(vs)
        assert all(_quantile_ok(vs, q, r[name]) for name, q in mining.DURATION_QUANTILES.items())


def test_constant_features_scale_to_exactly_zero(spark):
    rows = rows_df(spark, [{"latitude": 47.18325, "longitude": float(i)} for i in range(50)]).repartition(3)
    assert {r[mining.SCALED[0]] for r in mining.scaled_features(rows).collect()} == {0.0}


def test_wide_baskets_are_mined_within_each_group(spark):
    wide = [f"w{i:02d}" for i in range(18)]
    rows = [("a", ["x", "y", "x"])] * 9 + [("a", [])] + [("b", ["y", "z"])] * 3 + [("b", ["z"])] * 2 + [("c", None)]
    df = spark.createDataFrame(rows, "g string, items array<string>")
    def found(**limits):
        return sorted(tuple(r) for r in fim.frequent_itemsets(df, 0.6, by=["g"], **limits).collect())
    assert found() == found(enumerated=0) and len(found()) == 6
    with_wide = spark.createDataFrame([(wide,)] + [(["w00", "w01"],)] * 9, "items array<string>")
    assert sorted(r["count"] for r in fim.frequent_itemsets(with_wide, 0.5).collect()) == [10, 10, 10]
