"""Clustering of the mining rows and the map tables built from it.

Features are standardised latitude, longitude and ln(1 + seconds) (see
``plans.mining.with_scaled``); distances are plain Euclidean in those numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numeric import to_minutes
from skyledger.operators import kmeans as km
from skyledger.operators.ranking import first_rows, with_share
from skyledger.plans.mining import FEATURES, SCALED, feature_stats, with_scaled
from skyledger.schema import SECONDS, row_ids


def fit_specs(ks: Sequence[int], n_init: int, seed: int) -> list[tuple[int, int]]:
    """(k, seed) pairs: ``n_init`` starts for every k, seeds derived from ``seed``."""
    return [(k, seed * 1000 + k * 100 + i) for k in ks for i in range(n_init)]


def fit(scaled: DataFrame, ks: Sequence[int], n_init: int = 10, seed: int = 42, max_iter: int = 300) -> dict[int, km.KMeansModel]:
    """Best of ``n_init`` starts for each k, clusters numbered by centre."""
    models = km.fit_many(scaled, SCALED, fit_specs(ks, n_init, seed), max_iter=max_iter)
    return {k: km.ordered(m) for k, m in km.best_of(models).items()}


def full_starts(scaled: DataFrame, k: int, n_init: int, seed: int, max_iter: int = 300) -> list[km.KMeansModel]:
    """``n_init`` solutions without empty clusters, clusters numbered by centre.

    A start that loses a cluster is replaced by a new one; if the rows don't have ``k``
    different positions, that can't help, and it stays."""
    kept: list[km.KMeansModel] = []
    for attempt in range(5):
        specs = [(k, seed * 1000 + k * 100 + i + attempt * n_init * 1000) for i in range(n_init - len(kept))]
        models = km.fit_many(scaled, SCALED, specs, max_iter=max_iter)
        kept += [m for m in models if (m.sizes > 0).all()]
        if len(kept) == n_init:
            break
    else:
        kept += [m for m in models if (m.sizes == 0).any()]
    return [km.ordered(m) for m in kept]


def cluster_stability(scaled: DataFrame, k: int = 5, n_init: int = 10, seed: int = 42) -> DataFrame:
    """For every two of ``n_init`` starts and each cluster of the first: its centre, its size
    and the share of its pairs of rows that the other start also puts together.

    Shares near 1 throughout say that ``k`` clusters are in the data; low ones, that they
    depend on where the search began."""
    starts = full_starts(scaled, k, n_init, seed)
    shared = km.contingency(scaled, SCALED, starts)
    rows = []
    for a, start in enumerate(starts):
        for i in range(k):
            size = int(shared[a, i, a, i])
            for b in range(len(starts)):
                if a != b:
                    together = sum(n * (n - 1) for n in shared[a, i, b])
                    share = together / (size * (size - 1)) if size > 1 else 1.0
                    rows.append((a, i, b, *map(float, start.centres[i]), size, float(share)))
    schema = "start int, cluster int, other_start int, z_latitude double, z_longitude double, z_log_duration double, size bigint, together_share double"
    return scaled.sparkSession.createDataFrame(rows, schema)


def model_table(spark: SparkSession, model: km.KMeansModel) -> DataFrame:
    """One row per cluster: centre in scaled space, size and squared error."""
    rows = [
        (j, *[float(v) for v in model.centres[j]], int(model.sizes[j]), float(model.sse[j]))
        for j in range(model.k)
    ]
    return spark.createDataFrame(
        rows,
        "cluster int, z_latitude double, z_longitude double, z_log_duration double, size bigint, inertia double",
    )


def elbow_table(spark: SparkSession, models: dict[int, km.KMeansModel]) -> DataFrame:
    """k and the inertia of its best model."""
    return spark.createDataFrame(
        [(int(k), models[k].inertia) for k in sorted(models)], "k int, inertia double"
    )


def assign(scaled: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster``: index of the nearest centre, ties to the lowest index."""
    return scaled.withColumn("cluster", km.nearest_centre(SCALED, centres).cast("int"))


def cluster_assignment(scaled: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    return assign(scaled, centres).select(*row_ids(scaled), "cluster")


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: mean position, mean and exact median duration, size, most common
    shape and season (smallest on a tie, 'N/A' for no season), plain mean hour,
    weekend share and the durations in minutes."""
    return (
        clustered.groupBy("cluster")
        .agg(
            F.avg("latitude").alias("avg_latitude"),
            F.avg("longitude").alias("avg_longitude"),
            F.avg(SECONDS).alias("avg_duration_seconds"),
            F.median(SECONDS).alias("median_duration_seconds"),
            F.count(F.lit(1)).alias("count"),
            F.mode("ufo_shape", True).alias("most_common_shape"),
            F.avg("hour").alias("avg_hour"),
            F.coalesce(F.mode("season", True), F.lit("N/A")).alias("most_common_season"),
            F.avg(F.col("is_weekend").cast("double")).alias("weekend_ratio"),
        )
        .withColumn("avg_duration_minutes", to_minutes("avg_duration_seconds"))
        .withColumn("median_duration_minutes", to_minutes("median_duration_seconds"))
        .orderBy("cluster")
    )


def cluster_shape_mix(clustered: DataFrame) -> DataFrame:
    """Per cluster and shape: rows and the share of the cluster."""
    counts = clustered.groupBy("cluster", "ufo_shape").agg(F.count(F.lit(1)).alias("sightings_count"))
    return with_share(counts, ["cluster"], "sightings_count").orderBy("cluster", "ufo_shape")


def cluster_centers(centres: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Centres mapped back to degrees and log duration: z * sd + mean.  The log
    duration is left as a logarithm."""
    cols = []
    for feat, z in zip(FEATURES, SCALED):
        mean, sd = stats[feat]
        cols.append((F.col(z) * F.lit(sd) + F.lit(mean)).alias(feat))
    return centres.select("cluster", *cols).orderBy("cluster")


def map_center(rows: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude."""
    return rows.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def map_sample(rows: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, every row equally likely,
    repeatable for a seed: rows are ordered by a seeded 64-bit hash of the delivery
    and the first ``n`` kept."""
    ids = row_ids(rows)
    drawn = rows.withColumn("_drawn", F.xxhash64(F.lit(seed), *ids))
    return (
        first_rows(drawn, "_drawn", ids, n)
        .select(
            *ids,
            "latitude",
            "longitude",
            "ufo_shape",
            F.round(to_minutes(SECONDS), 1).alias("duration_minutes"),
        )
    )


def map_layers(profile: DataFrame, sample: DataFrame) -> DataFrame:
    """Cluster markers (position, size, usual shape) and sampled sightings in one table."""
    clusters = profile.select(
        F.lit("cluster").alias("layer"),
        F.col("cluster").cast("int").alias("cluster"),
        F.col("avg_latitude").alias("latitude"),
        F.col("avg_longitude").alias("longitude"),
        F.col("most_common_shape").alias("ufo_shape"),
        F.col("count").cast("long").alias("sightings_count"),
        F.lit(None).cast("double").alias("duration_minutes"),
    )
    points = sample.select(
        F.lit("sighting").alias("layer"),
        F.lit(None).cast("int").alias("cluster"),
        "latitude",
        "longitude",
        "ufo_shape",
        F.lit(None).cast("long").alias("sightings_count"),
        "duration_minutes",
    )
    return clusters.unionByName(points)


class ClusteringRun:
    """The clustering steps over one set of mining rows, sharing the scaling
    statistics and the fitted models between the outputs."""

    def __init__(self, rows: DataFrame, k: int = 5, n_init: int = 10, seed: int = 42, max_iter: int = 300):
        self.spark = rows.sparkSession
        self.rows = rows
        self.k, self.n_init, self.seed, self.max_iter = k, n_init, seed, max_iter
        self.stats = feature_stats(rows)
        self.clustered_input = with_scaled(rows, self.stats)
        self._models: dict[int, km.KMeansModel] = {}

    def models(self, ks: Sequence[int]) -> dict[int, km.KMeansModel]:
        missing = [k for k in ks if k not in self._models]
        if missing:
            self._models.update(fit(self.clustered_input, missing, self.n_init, self.seed, self.max_iter))
        return {k: self._models[k] for k in ks}

    def model(self) -> km.KMeansModel:
        return self.models([self.k])[self.k]

    def fit_table(self) -> DataFrame:
        return model_table(self.spark, self.model())

    def elbow(self, ks: Sequence[int] = range(2, 11)) -> DataFrame:
        return elbow_table(self.spark, self.models(list(ks)))

    def centres(self) -> list[list[float]]:
        return np.asarray(self.model().centres).tolist()

    def clustered(self) -> DataFrame:
        return assign(self.clustered_input, self.centres())

    def assignment(self) -> DataFrame:
        return cluster_assignment(self.clustered_input, self.centres())

    def profile(self) -> DataFrame:
        return cluster_profile(self.clustered())

    def shape_mix(self) -> DataFrame:
        return cluster_shape_mix(self.clustered())

    def centers(self) -> DataFrame:
        return cluster_centers(self.fit_table(), self.stats)
