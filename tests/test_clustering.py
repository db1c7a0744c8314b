"""K-means, cluster profiles and map tables on well separated clusters."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import kmeans as km
from skyledger.plans import clustering, mining

from conftest import rows_df

CENTRES = [(36, -120, 10), (27, -82, 60), (52, -2, 300), (-33, 151, 1800), (0, 30, 7200)]


def clustered_rows(spark):
    rows = []
    for lat, lon, secs in CENTRES:
        for dlat, dlon in ((0.5, 0.5), (0.5, -0.5), (-0.5, 0.5), (-0.5, -0.5)):
            rows.append({"latitude": lat + dlat, "longitude": lon + dlon, "length_of_encounter_seconds": secs})
    # One cluster gets tied shapes, hours 23 and 1, no season and one weekend day.
    special = [
        {"ufo_shape": "disk", "hour": 23, "season": None, "date_time": dt.datetime(2024, 1, 6, 23)},
        {"ufo_shape": "disk", "hour": 1, "season": None, "date_time": dt.datetime(2024, 1, 8, 1)},
        {"ufo_shape": "cone", "hour": 23, "season": None, "date_time": dt.datetime(2024, 1, 9, 23)},
        {"ufo_shape": "cone", "hour": 1, "season": None, "date_time": dt.datetime(2024, 1, 10, 1)},
    ]
    for r, extra in zip(rows[:4], special):
        r.update(extra)
    df = rows_df(spark, rows)
    return mining.mining_rows(df)


def test_fit_finds_the_separated_clusters_and_keeps_the_laws(spark):
    rows = clustered_rows(spark)
    run = clustering.ClusteringRun(rows, k=5, n_init=3, seed=1)
    model = run.model()
    assert sorted(model.sizes.tolist()) == [4, 4, 4, 4, 4] and model.converged
    stats = run.stats
    # Twenty points, each 0.5 degrees off its centre on both axes.
    expected = 5 / stats["latitude"][1] ** 2 + 5 / stats["longitude"][1] ** 2
    assert model.inertia == pytest.approx(expected, rel=1e-6)
    x = np.array([[r[c] for c in mining.SCALED] for r in run.clustered_input.collect()])
    d = ((x[:, None, :] - model.centres[None, :, :]) ** 2).sum(-1)
    a = d.argmin(1)
    for j in range(5):
        assert np.allclose(x[a == j].mean(0), model.centres[j], rtol=1e-6, atol=1e-9)
    # Clusters are numbered by their centres' coordinates.
    assert list(model.centres[:, 0]) == sorted(model.centres[:, 0])


def test_profile_ties_and_missing_season(spark):
    rows = clustered_rows(spark)
    run = clustering.ClusteringRun(rows, k=5, n_init=2, seed=3)
    profile = {r["count"]: r for r in run.profile().collect()}
    special = [r for r in run.profile().collect() if r["most_common_season"] == "N/A"]
    assert len(special) == 1
    p = special[0]
    assert p["most_common_shape"] == "cone" and p["avg_hour"] == 12.0 and p["weekend_ratio"] == 0.25
    assert set(profile) == {4}
    centres = run.centers().collect()
    assert len(centres) == 5


def test_elbow_reports_each_k_and_decreases_on_separated_data(spark):
    run = clustering.ClusteringRun(clustered_rows(spark), n_init=2, seed=5)
    elbow = [r["inertia"] for r in run.elbow(range(2, 6)).orderBy("k").collect()]
    assert len(elbow) == 4 and elbow[0] > elbow[-1]


def test_assignment_ties_go_to_the_lowest_index(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, 2.0, 0.0, 0.0)], "report_id long, z_latitude double, z_longitude double, z_log_duration double")
    df = df.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    got = dict(clustering.cluster_assignment(df, [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [3.0, 0.0, 0.0]]).select("report_id", "cluster").collect())
    assert got == {1: 0, 2: 0}


def test_sample_is_exact_repeatable_and_covers_small_inputs(spark):
    rows = clustered_rows(spark)
    a = clustering.map_sample(rows, n=1000, seed=42)
    assert a.count() == 20
    s1 = [tuple(r) for r in clustering.map_sample(rows, n=7, seed=42).collect()]
    s2 = [tuple(r) for r in clustering.map_sample(rows.repartition(3), n=7, seed=42).collect()]
    assert len(s1) == 7 and sorted(s1) == sorted(s2)
    layers = clustering.map_layers(clustering.ClusteringRun(rows, n_init=1).profile(), a)
    assert layers.count() == 25


def test_k_larger_than_rows_is_refused(spark):
    rows = clustered_rows(spark).limit(3)
    with pytest.raises(ValueError):
        km.fit_many(mining.scaled_features(rows), mining.SCALED, [(5, 1)])


def test_first_rows_are_exact_on_skewed_and_extreme_numbers(spark):
    from skyledger.operators.ranking import first_rows

    numbers = [-(2**63), 2**63 - 1, *([5] * 50), *range(100)]
    df = spark.createDataFrame(list(enumerate(numbers)), "i long, n long").repartition(4)
    want = sorted((n, i) for i, n in enumerate(numbers))
    for k in (1, 7, 40, 500):
        for bins in (1, 3, 1 << 16):
            assert [(r["n"], r["i"]) for r in first_rows(df, "n", ["i"], k, bins).collect()] == want[:k]


def test_stability_equals_counting_pairs(spark):
    rows = mining.scaled_features(clustered_rows(spark))
    found = clustering.cluster_stability(rows, k=3, n_init=4, seed=2).collect()
    assert len(found) == 4 * 3 * 3
    x = np.array([[r[c] for c in mining.SCALED] for r in rows.collect()])
    centres = {(r["start"], r["cluster"]): [r["z_latitude"], r["z_longitude"], r["z_log_duration"]] for r in found}
    label = {s: ((x[:, None] - np.array([centres[s, j] for j in range(3)])) ** 2).sum(-1).argmin(1) for s in range(4)}
    for r in found:
        own = np.flatnonzero(label[r["start"]] == r["cluster"])
        pairs = [(a, b) for a in own for b in own if a < b]
        together = [label[r["other_start"]][a] == label[r["other_start"]][b] for a, b in pairs]
        assert r["size"] == len(own) > 0
        assert r["together_share"] == pytest.approx(np.mean(together) if pairs else 1.0)


def test_centres_in_degrees_and_shapes_of_each_cluster(spark):
    run = clustering.ClusteringRun(clustered_rows(spark), k=5, n_init=3, seed=1)
    found = run.centers().collect()
    expected = sorted((lat, lon, np.log1p(secs)) for lat, lon, secs in CENTRES)
    assert [(r["latitude"], r["longitude"], r["log_duration"]) for r in found] == [pytest.approx(c) for c in expected]
    mix = [(r["ufo_shape"], r["sightings_count"], r["share"]) for r in run.shape_mix().collect()]
    assert sorted(mix) == [("cone", 2, 0.5), ("disk", 2, 0.5), *[("light", 4, 1.0)] * 4]


def test_close_rows_are_assigned_in_blocks_with_the_sums_of_single_rows():
    import pandas as pd

    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(20_001, 3)), np.ones((500, 3))])
    cols = ["a", "b", "c"]
    ordered = pd.concat(km._neighbours_together(cols)(iter([pd.DataFrame(x[:7_000], columns=cols), pd.DataFrame(x[7_000:], columns=cols)])))
    assert np.array_equal(np.sort(ordered.to_numpy(), axis=0), np.sort(x, axis=0))

    centres = x[:7]
    nearest = ((x[:, None] - centres) ** 2).sum(-1)
    sums = next(km._lloyd_step(cols, {1: centres})(iter([ordered])))
    for j, r in sums.iterrows():
        own = nearest.argmin(1) == j
        assert r["count"] == own.sum()
        assert [r["s0"], r["s1"], r["s2"], r["sse"]] == pytest.approx([*x[own].sum(0), nearest[own, j].sum()])

    *_, nested_blocks, assigned = km._task_helpers()
    blocks = [n for _, _, n, *_ in assigned(nested_blocks(ordered.to_numpy().T), centres)]
    assert sum(n.sum() for n in blocks) == len(x) and sum(map(len, blocks)) < len(x) / 2


@pytest.mark.parametrize("merging_passes", [10, 0])
def test_models_settle_in_few_passes_and_keep_the_laws(spark, monkeypatch, merging_passes):
    import pandas as pd

    passes, step, cols = [], km._lloyd_step, ["a", "b", "c"]
    monkeypatch.setattr(km, "_lloyd_step", lambda *args: passes.append(1) or step(*args))
    monkeypatch.setattr(km, "LOOSE_ROWS", 12_000)
    monkeypatch.setattr(km, "MERGING_PASSES", merging_passes)
    x = np.random.default_rng(8).normal(size=(30_000, 3))
    models = km.fit_many(spark.createDataFrame(pd.DataFrame(x, columns=cols)), cols, [(3, 1), (5, 2), (8, 3)])
    for m in models:
        dist = ((x[:, None] - m.centres) ** 2).sum(-1)
        own = dist.argmin(1)
        assert m.converged and m.sizes.tolist() == np.bincount(own).tolist()
        assert np.allclose([x[own == j].mean(0) for j in range(m.k)], m.centres, atol=1e-9)
        assert m.sse == pytest.approx([dist[own == j, j].sum() for j in range(m.k)])
    if merging_passes:
        # One pass for each iteration would be more than forty.
        assert len(passes) <= 25


def test_rows_kept_for_a_drift_keep_their_centre_within_it():
    rng = np.random.default_rng(5)
    x, drift = rng.normal(size=(3, 5_000)), 0.05
    centres = x[:, :6].T
    *_, nested_blocks, assigned = km._task_helpers()
    *kept, (_, loose, *_) = assigned(nested_blocks(x), centres, drift)
    found = np.full(x.shape[1], -1)
    for size, blocks, _, _, nearest, _ in kept:
        for i, a in zip(blocks, nearest):
            found[i * size : (i + 1) * size] = a
    assert sorted(loose) == np.flatnonzero(found < 0).tolist() and len(loose) < 2_500
    for _ in range(20):
        way = rng.normal(size=centres.shape)
        moved = centres + drift * way / np.linalg.norm(way, axis=1)[:, None]
        nearest = ((x.T[:, None] - moved) ** 2).sum(-1).argmin(1)
        assert (nearest == found)[found >= 0].all()


def test_merged_rows_say_whether_they_equal_the_rows():
    x = np.repeat(np.random.default_rng(6).normal(size=(3, 40)), 5, axis=1)
    for most, exact in ((200, True), (40, True), (39, False)):
        (n, *mean, spread), same = km._merged_rows(np.arange(200), x, most)
        assert same == exact and len(n) <= most and n.sum() == 200
        assert (n * mean).sum(axis=1) == pytest.approx(x.sum(axis=1))
        assert (spread.max() == 0) == exact
