"""Connected components of a graph in memory, or of one that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest of ``ids`` that each reaches over ``linked``, a symmetric matrix."""
    a, b = np.nonzero(linked)
    least = ids
    while True:
        further = least.copy()
        np.minimum.at(further, a, least[b])
        if (further == least).all():
            return least
        least = further


def components(links: DataFrame) -> DataFrame:
    """A row per linked id: ``id`` and ``component``, the smallest id that it reaches.

    ``links`` has two columns of ids.  Every pass joins each id's larger neighbours to
    its smallest neighbour, then each id and its smaller neighbours likewise, which
    turns any component into a star in few passes.  Only one row per id and task is
    shuffled to find the smallest neighbour, so an id may have any number of links."""
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = small.where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        before = now
