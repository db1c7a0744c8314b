"""Near-duplicate vectors through a flat graph of pruned neighbour lists.

Vectors are compared within a label.  Each label is cut into clusters of bounded size
around sampled vectors; every vector is in the clusters of its nearest centres, so
clusters overlap.  Each cluster builds a graph: a vector's neighbours are the nearest
ones that no chosen neighbour already leads to (robust pruning).  The lists of a vector
from all its clusters are united, and searched: from the cluster's medoid greedily
towards the vector, then outwards over all vectors in range.

Links are confirmed in double precision.  A pair that shares several clusters counts in
the first of them only, so links can be counted and joined to components without a list
of pairs.  ``recall`` measures the links found against brute force.

Results for odd input: vectors that are null, empty, zero or hold null or non-finite
components link with nothing, as do those with a null label; vectors of different length
never link; rows with equal ids are vectors of their own to the search, and share a
result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import block_pairs
from skyledger.llm.components import components, least_reached

#: Least cosine of linked vectors.
COSINE = 0.93

#: Vectors to a cluster, about, and clusters that each vector is in.
CLUSTER_VECTORS = 500
OVERLAP = 4

#: Centres per label, at most, and how alike they may be at least; with more vectors, clusters
#: are cut into blocks that are searched two at a time.
CENTRES = 4_096
CENTRE_COSINE = 0.8

#: Neighbours kept per vector in each cluster, and how much nearer a detour must be to drop one.
NEIGHBOURS = 12
PRUNING = 1.2

#: Vectors kept at a time while the search approaches its target.
BEAM = 12


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray, keep: int = NEIGHBOURS, slack: float = PRUNING) -> np.ndarray:
    """For each unit vector the places of up to ``keep`` neighbours, then -1.

    The nearest candidate is chosen again and again; those that are nearer to it than to
    the vector itself by the factor ``slack`` are dropped, as it leads to them."""
    n = len(x)
    cosines = x @ x.T
    np.fill_diagonal(cosines, -np.inf)
    tried = min(n - 1, 6 * keep)
    chosen = np.full((n, keep), -1, dtype=np.int32)
    if not tried:
        return chosen
    near = np.argpartition(-cosines, tried - 1, axis=1)[:, :tried]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, 1), axis=1, kind="stable"), 1)
    away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, near, 1), 0))
    open_, rows = np.ones((n, tried), dtype=bool), np.arange(n)
    for k in range(keep):
        some = open_.any(axis=1)
        first = open_.argmax(axis=1)
        pick = near[rows, first]
        chosen[some, k] = pick[some]
        open_[rows, first] = False
        detour = np.sqrt(np.maximum(2 - 2 * np.einsum("id,ijd->ij", x[pick], x[near]), 0))
        open_ &= ~((slack * detour <= away) & some[:, None])
    return chosen


def _medoids(x: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The place of the most central vector of each part."""
    sums = np.zeros_like(x)
    np.add.at(sums, part, x)
    order = np.lexsort((np.einsum("ij,ij->i", x, sums[part]), part))
    return order[np.append(np.diff(part[order]) != 0, True)]


def search(x: np.ndarray, neighbours: list[np.ndarray], least: float, beam: int = BEAM) -> np.ndarray:
    """Which unit vectors are in range of which, as found over the graph.

    Lists are followed both ways.  All vectors are searched for at once.  A search starts
    at the vector itself and at the medoid of each part of the graph that hangs together by
    links in range, so no dense group hides the others.  It keeps its ``beam`` best vectors
    and opens the best one not yet opened; when none is left, it opens everything in range
    until the range has no unopened vector."""
    n = len(x)
    edges = np.zeros((n, n), dtype=bool)
    for i, own in enumerate(neighbours):
        edges[i, own] = edges[own, i] = True
    a, b = np.nonzero(edges)
    degree = edges.sum(axis=1)
    lists = np.full((n + 1, max(degree.max(initial=0), 1)), n)  # place n stands for no vector
    lists[a, np.arange(len(a)) - np.repeat(np.cumsum(degree) - degree, degree)] = b
    near = np.einsum("ij,ij->i", x[a], x[b]) >= least
    close = np.zeros_like(edges)
    close[a[near], b[near]] = True
    starts = _medoids(x, least_reached(np.arange(n), close))
    seen = np.full((n, n + 1), -np.inf)
    opened = np.zeros((n, n + 1), dtype=bool)
    opened[:, n] = True
    rows = np.arange(n)

    def see(who: np.ndarray, to: np.ndarray) -> None:
        """Compare the vectors ``who`` with those at ``to``."""
        for part in np.array_split(np.arange(len(who)), len(who) // 20_000 + 1):
            seen[who[part], to[part]] = np.einsum("ij,ij->i", x[who[part]], x[to[part]])

    seen[:, starts] = x @ x[starts].T
    seen[rows, rows] = 1
    active = rows
    while len(active):
        own = seen[active]
        limit = np.partition(own, -min(beam, n), axis=1)[:, -min(beam, n)]
        own = np.where(opened[active] | (own < limit[:, None]), -np.inf, own)
        best = own.argmax(axis=1)
        going = ~np.isneginf(own[np.arange(len(active)), best])
        active, best = active[going], best[going]
        opened[active, best] = True
        to = lists[best]
        who = np.repeat(active, to.shape[1]).reshape(to.shape)
        new = np.isneginf(seen[who, to]) & (to < n)
        see(who[new], to[new])
    steps = edges.astype(np.float32)
    while True:
        front = (seen[:, :n] >= least) & ~opened[:, :n]
        if not front.any():
            break
        opened[:, :n] |= front
        see(*np.nonzero((front.astype(np.float32) @ steps > 0) & np.isneginf(seen[:, :n])))
    found = seen[:, :n] >= least
    return found | found.T


def _groups(df: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """id, group and vector of each row; the group is null where the vector links with nothing."""
    v = F.col(f"`{vector}`").cast("array<double>")
    valid = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    group = F.when(valid, F.concat_ws(":", F.col(f"`{label}`").cast("string"), F.size(v).cast("string")))
    group = F.when(F.col(f"`{label}`").isNotNull(), group)
    # Two hashes of 64 bits each tell whether vectors are equal.
    return df.select(F.col(f"`{key}`").cast("long").alias("id"), group.alias("group"), v.alias("vector")).withColumn(
        "equal", F.struct(F.xxhash64("group", "vector").alias("a"), F.xxhash64("vector", "group").alias("b"))
    )


def _apart(centres: np.ndarray) -> np.ndarray:
    """Centres without those close to an earlier one, so that close vectors share theirs.

    Where all vectors have a direction in common, unrelated ones are alike too; then only
    centres well above that are close."""
    some = centres[:1_000]
    unrelated = np.quantile((some @ some.T)[np.triu_indices(len(some), 1)], 0.25) if len(some) > 1 else 0
    limit = max(CENTRE_COSINE, min(COSINE, (unrelated + COSINE) / 2))
    kept: list[int] = []
    for i, c in enumerate(centres):
        if not kept or (centres[kept] @ c).max() < limit:
            kept.append(i)
    return centres[kept]


def _clusters(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the clusters that each is in, nearest centre first.

    A label that fits in one cluster needs no centre."""
    large = vectors.groupBy("group").count().where(F.col("count") > CLUSTER_VECTORS)
    counts = {r["group"]: r["count"] for r in large.collect()}
    if not counts:
        return vectors.withColumn("clusters", F.array(F.lit(0)))
    shares = {g: min(CENTRES / n, OVERLAP / CLUSTER_VECTORS) for g, n in counts.items()}
    limits = F.create_map(*[F.lit(v) for g, share in shares.items() for v in (g, int(share * 1e9))])
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(10**9)) < limits[F.col("group")]).select("id", "group", "vector").collect()
    centres: dict[str, list] = {}
    for r in sorted(drawn, key=lambda r: r["id"]):
        centres.setdefault(r["group"], []).append(r["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast({g: _apart(unit(c)) for g, c in centres.items()})

    @F.pandas_udf("array<int>")
    def nearest(group: pd.Series, vector: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(group), dtype=object)
        for g, own in vector.reset_index(drop=True).groupby(group.to_numpy()):
            if g in shared.value:
                near = np.argsort(-(unit(np.stack(own.to_list())) @ shared.value[g].T), axis=1, kind="stable")[:, :OVERLAP]
                for i, clusters in zip(own.index, near.tolist()):
                    out[i] = clusters
        return out

    return vectors.withColumn("clusters", nearest("group", "vector"))


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """The pruned neighbours of each vector in a shard, as ids."""
    ids = shard["id"].to_numpy()
    chosen = pruned_neighbours(unit(np.stack(shard["vector"].to_list())))
    return pd.DataFrame({"id": ids, "neighbours": [ids[own[own >= 0]] for own in chosen]})


def _search(least: float):
    def links(shard: pd.DataFrame) -> pd.DataFrame:
        """For each vector of a shard its number of links there, and the least id linked."""
        ids = shard["id"].to_numpy()
        order = np.argsort(ids)
        x = unit(np.stack(shard["vector"].to_list()))
        places = []
        for own in shard["neighbours"]:
            at = order[np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)]
            places.append(at[ids[at] == own])
        linked = search(x, places, least)
        np.fill_diagonal(linked, False)
        reached = least_reached(ids, linked)
        # Pairs that meet in several shards count in one: that of the first cluster both are in...
        cluster = int(shard["cluster"].iloc[0])
        a, b = np.nonzero(linked)
        lists = [tuple(sorted(c)) for c in shard["clusters"]]
        kinds = {c: i for i, c in enumerate(dict.fromkeys(lists))}
        kind = np.array([kinds[c] for c in lists])
        first = np.array([[min(set(p) & set(q)) == cluster for q in kinds] for p in kinds])
        counts = first[kind[a], kind[b]]
        # ... and for two of one block, where that block meets the next.
        block, blocks = shard["block"].to_numpy(), int(shard["blocks"].iloc[0])
        other = shard["low"].to_numpy() + shard["high"].to_numpy() - block
        counts &= (block[a] != block[b]) | (other[a] == (block[a] + 1) % blocks)
        n = np.bincount(a[counts], weights=shard["copies"].to_numpy()[b[counts]], minlength=len(ids))
        return pd.DataFrame({"id": ids, "links": n.astype(np.int64), "reached": reached})

    return links


def link_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """A row per row of ``df``: id, n_links and component, the smallest id reached by links."""
    rows = _groups(df, key, vector, label)
    copies = rows.where("group IS NOT NULL").groupBy("equal", "group").agg(
        F.min_by(F.struct("id", "vector"), "id").alias("first"), F.count("*").alias("copies")
    )
    distinct = copies.select("equal", "group", "first.*", "copies").checkpoint()
    members = _clusters(distinct.drop("equal")).withColumn("cluster", F.explode("clusters")).checkpoint()
    shards = block_pairs(members, ["group", "cluster"], CLUSTER_VECTORS)
    shard = ["group", "cluster", "low", "high"]
    lists = shards.select(*shard, "id", "vector").groupBy(*shard).applyInPandas(_build, "id bigint, neighbours array<bigint>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    found = shards.join(united, "id").groupBy(*shard).applyInPandas(_search(cosine), "id bigint, links bigint, reached bigint")
    found = found.groupBy("id", "reached").agg(F.sum("links").alias("links")).checkpoint()
    joined = components(found.where("id <> reached").select("id", "reached")).withColumnRenamed("component", "linked")
    totals = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined, "id", "left")
    results = distinct.select("equal", "id", "copies").join(totals, "id").select(
        "equal", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("linked", "id").alias("component")
    )
    out = rows.select("id", F.when(F.col("group").isNotNull(), F.col("equal")).alias("equal")).join(results, "equal", "left")
    return out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _in_range(queries: Broadcast, cosine: float):
    """Counts the queries of a vector's group that are in range of it."""

    @F.pandas_udf("long")
    def count(group: pd.Series, vectors: pd.Series) -> pd.Series:
        sets = queries.value
        return pd.Series([int((sets[g] @ unit([v])[0] >= cosine).sum()) if g in sets else 0 for g, v in zip(group, vectors)])

    return count


def recall(
    df: DataFrame, found: DataFrame, every: int = 50, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE
) -> float:
    """The share of links that ``found``, a result of ``link_vectors``, has for some vectors.

    Vectors whose id is divisible by ``every`` are compared with all rows, 2,000 at a time."""
    rows = _groups(df, key, vector, label).where("group IS NOT NULL").select("id", "group", "vector")
    queries = rows.where(F.col("id") % every == 0)
    parts = -(-queries.count() // 2_000)
    true = 0
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        sets = {g: unit(np.stack(own.to_list())) for g, own in some["vector"].groupby(some["group"])}
        shared = df.sparkSession.sparkContext.broadcast(sets)

        true += (rows.agg(F.sum(_in_range(shared, cosine)("group", "vector"))).first()[0] or 0) - len(some)
    have = found.join(queries.select("id"), "id", "left_semi").agg(F.sum("n_links")).first()[0] or 0
    return have / true if true else 1.0
