"""K-means with k-means++ starts, many models fitted in the same passes.

An elbow sweep fits ten starts for each of nine values of k.  Fitting them one
after another would read the data once per iteration per model; here every pass
over the cached features serves all models that are still running.  Each task
keeps rows that are close to each other together, assigns whole blocks of them to
every model's centres with NumPy where all their rows have the same nearest one, and
returns per-cluster sums, counts and squared errors, and the few rows near the borders
between clusters; only centres and sums reach the driver.

* Starts are k-means++: each new centre is a row drawn with probability
  proportional to its squared distance from the centres chosen so far.  With the key
  log(u) / weight for a uniform u, the largest key is an exact weighted draw (Efraimidis
  and Spirakis, 2006).  Each task keeps its best row per model and a ``max_by``
  aggregation picks the winner, so the driver receives one row per model, whatever the
  number of tasks.
* Iterations are Lloyd's.  A model stops when its centres are the means of their rows
  up to rounding, so every row is nearest its own centre; or after ``max_iter`` iterations.
* Most rows can't change their centre while the centres move little.  One pass finds their
  sums, and one task per model iterates over the other rows alone, until a centre has moved
  too far.  Where these are too many, close ones are merged at first; the centres found so
  are only a better start, and the result comes from iterations over all rows as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Centres that move less than this between passes moved by rounding only.
ROUNDING = 1e-10

# Rows that a task orders and assigns together, and rows (or blocks) in a block.
CHUNK_ROWS, FAN_OUT = 1 << 19, 8

# About how many rows one task iterates over for a model, and passes over the data after which
# centres go only as far in a pass as no rows need merging.  If some still do after four times
# as many, a pass is one plain iteration.
LOOSE_ROWS, MERGING_PASSES = 1 << 16, 10


@dataclass
class KMeansModel:
    """One fitted model: centres (k x d), per-cluster sizes and squared errors."""

    model_id: int
    k: int
    seed: int
    centres: np.ndarray = field(default=None, repr=False)
    sizes: np.ndarray = field(default=None, repr=False)
    sse: np.ndarray = field(default=None, repr=False)
    iterations: int = 0
    converged: bool = False

    @property
    def inertia(self) -> float:
        return float(self.sse.sum())


def _task_helpers():
    """Helpers used inside tasks.  They are created per step so that the task
    closures carry them by value and executors need only NumPy and pandas.

    Coordinates are held as features x rows: a few long arrays are much faster than many
    short ones."""

    def sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
        # Squared Euclidean distances, centres x rows, by explicit differences.
        total = np.zeros((len(c), x.shape[1]))
        for values, centres in zip(x, c.T):
            for row, v in zip(total, centres):
                diff = values - v
                diff *= diff
                row += diff
        return total

    def nearest(dist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Index of each row's nearest centre (ties to the lowest) and its distance.
        index, least = np.zeros(dist.shape[1], dtype=np.intp), dist[0].copy()
        for j, row in enumerate(dist[1:], 1):
            np.copyto(index, j, where=row < least)
            np.minimum(least, row, out=least)
        return index, least

    def chunks(it, cols):
        # The rows in arrays of exactly CHUNK_ROWS, but for the last.
        held, n = [], 0
        for pdf in it:
            x = pdf[cols].to_numpy(dtype=np.float64).T
            while n + x.shape[1] >= CHUNK_ROWS:
                yield np.concatenate([*held, x[:, : CHUNK_ROWS - n]], axis=1)
                x, held, n = x[:, CHUNK_ROWS - n :], [], 0
            held.append(x)
            n += x.shape[1]
        if n:
            yield np.concatenate(held, axis=1)

    def nested_blocks(x):
        # Blocks of blocks, blocks of rows, and rows: count, mean, radius and the squared
        # distances of their rows from the mean.
        n = x.shape[1]
        levels = [(np.ones(n), x, np.zeros(n), np.zeros(n))]
        while n > FAN_OUT:
            count, mean, radius, spread = levels[-1]
            starts = np.arange(0, n, FAN_OUT)
            total = np.add.reduceat(count, starts)
            centre = np.add.reduceat(mean * count, starts, axis=1) / total
            apart = ((mean - np.repeat(centre, FAN_OUT, axis=1)[:, :n]) ** 2).sum(axis=0)
            radius = np.maximum.reduceat(np.sqrt(apart) + radius, starts)
            levels.append((total, centre, radius, np.add.reduceat(spread + count * apart, starts)))
            n = len(starts)
        return levels[::-1]

    def assigned(levels, c, drift=0.0):
        # Every row once, in blocks as large as have one nearest centre: the number of rows in
        # a full block of the level, the blocks' places, counts, means, nearest centres, and
        # squared distances summed over their rows.  With a drift, the blocks keep their centre
        # while no centre moves further than that, and last come the single rows that may not.
        between = np.sqrt(((c[:, None] - c) ** 2).sum(axis=-1))
        blocks = np.arange(len(levels[0][0]))
        for depth, (count, mean, radius, spread) in enumerate(levels, 1):
            blocks = blocks[blocks < len(count)]
            at = mean.take(blocks, axis=1)
            dist = sq_dist(at, c)
            a, least = nearest(dist)
            below = blocks[:0]
            if depth < len(levels) or drift:
                # Whole if no row of the block can be nearer another centre.
                reach, whole = 2 * radius[blocks], np.ones(len(blocks), dtype=bool)
                for j, (row, to_centre) in enumerate(zip(dist, between)):
                    gap = row - least - reach * to_centre.take(a)
                    if drift:
                        whole &= (gap >= 2 * drift * (np.sqrt(row) + np.sqrt(least) + reach)) | (a == j)
                    else:
                        whole &= gap >= 0
                below, blocks = blocks[~whole], blocks[whole]
                if depth == len(levels):
                    loose = 1, below, count[below], at[:, ~whole], a[~whole], least[~whole]
                at, a, least = at[:, whole], a[whole], least[whole]
            n = count[blocks]
            yield FAN_OUT ** (len(levels) - depth), blocks, n, at, a, spread[blocks] + n * least
            blocks = (below[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        if drift:
            yield loose

    def totals(a, n, mean, errors, k):
        # Per cluster: counts, coordinate sums and squared errors.
        return np.stack([np.bincount(a, weights=v, minlength=k) for v in [n, *(mean * n), errors]], axis=1).astype(float)

    return sq_dist, nearest, chunks, totals, nested_blocks, assigned


def _neighbours_together(cols):
    """Per task: the same rows, ordered so that every aligned run of ``FAN_OUT`` rows, of
    ``FAN_OUT`` such runs, and so on holds rows close to each other (a k-d tree)."""
    _, _, _chunks, *_ = _task_helpers()

    def run(it):
        for x in _chunks(it, cols):
            x = np.ascontiguousarray(x.T)
            todo = [(0, len(x))]
            while todo:
                start, end = todo.pop()
                if end - start > FAN_OUT:
                    part = x[start:end]
                    half = FAN_OUT << ((end - start - 1) // FAN_OUT).bit_length() - 1
                    widest = np.argmax(part.max(axis=0) - part.min(axis=0))
                    x[start:end] = part[np.argpartition(part[:, widest], half)]
                    todo += [(start, start + half), (start + half, end)]
            yield pd.DataFrame(x, columns=cols)

    return run


def _seeding_step(cols, models, chosen, round_no):
    """Per task: for each model, its row with the largest sampling key.

    The largest key of many rows is distributed as one key for their total weight, so a task
    draws one key per chunk, then a block by its weight, and then a row of the block."""
    d = len(cols)
    _sq_dist, _, _chunks, _, _nested_blocks, _assigned = _task_helpers()

    def draw(rng, weights):
        upto = np.cumsum(weights)
        return min(int(np.searchsorted(upto, rng.random() * upto[-1], side="right")), len(upto) - 1)

    def run(it):
        pid = TaskContext.get().partitionId()
        best = {m: (-np.inf, None) for m in models}
        rngs = {m: np.random.default_rng([seed, round_no, pid]) for m, seed in models.items()}
        for x in _chunks(it, cols):
            levels = _nested_blocks(x)
            for m, rng in rngs.items():
                start, size, total = 0, x.shape[1], float(x.shape[1])
                if chosen[m]:
                    found = [(size, blocks, weights) for size, blocks, _, _, _, weights in _assigned(levels, np.asarray(chosen[m]))]
                    weights = np.concatenate([w for *_, w in found])
                    total = float(weights.sum())
                    if total > 0:
                        i = draw(rng, weights)
                        size = np.repeat([size for size, *_ in found], [len(w) for *_, w in found])[i]
                        start = np.concatenate([blocks for _, blocks, _ in found])[i] * size
                rows = x[:, start : start + size]
                w = _sq_dist(rows, np.asarray(chosen[m])).min(axis=0) if chosen[m] else np.ones(size)
                if total > 0 and w.any():
                    # log(u) is negative; dividing by a larger weight brings it closer to 0.
                    key = np.log(max(rng.random(), np.finfo(float).tiny)) / total
                    if key > best[m][0]:
                        best[m] = (float(key), rows[:, draw(rng, w)])
        rows = [[m, key, *row.tolist()] for m, (key, row) in best.items() if row is not None]
        yield pd.DataFrame(rows, columns=["model", "key", *[f"x{i}" for i in range(d)]])

    return run


def _merged_rows(places: np.ndarray, x: np.ndarray, most: int) -> tuple[np.ndarray, bool]:
    """The rows ``x`` as counts, means and squared distances from the means, and whether these
    say the same as the rows.  Of more than ``most`` rows, copies are merged, and if that isn't
    enough, rows whose ``places`` in the order of neighbours are close."""

    def merged(groups, x):
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        n = np.diff(starts, append=len(groups))
        # The mean as a distance from the first row, so that copies keep their exact position.
        first = x[:, starts]
        mean = first + np.add.reduceat(x - np.repeat(first, n, axis=1), starts, axis=1) / n
        apart = ((x - np.repeat(mean, n, axis=1)) ** 2).sum(axis=0)
        return np.stack([n, *mean, np.add.reduceat(apart, starts)])

    if len(places) <= most:
        return np.stack([np.ones(len(places)), *x, np.zeros(len(places))]), True
    order = np.lexsort(x)
    copies = np.cumsum((np.diff(x[:, order], axis=1, prepend=np.nan) != 0).any(axis=0))
    if copies[-1] <= most:
        return merged(copies, x[:, order]), True
    while np.count_nonzero(np.diff(places)) >= most:
        places = places // FAN_OUT
    return merged(places, x), False


def _lloyd_step(cols, current, drifts=None, most=0):
    """Per task: per (model, cluster) counts, coordinate sums and squared errors
    under the current centres.

    With a model's drift, these are of the rows that keep their centre while no centre moves
    further than that.  The line of the first cluster holds the other ones, or what they were
    merged into if a chunk has more than ``most``."""
    d = len(cols)
    drifts = drifts or dict.fromkeys(current, 0.0)
    _, _, _chunks, _totals, _nested_blocks, _assigned = _task_helpers()
    merged_rows = _merged_rows

    def run(it):
        acc = {m: np.zeros((len(c), d + 2)) for m, c in current.items()}
        loose, exact = {m: [np.zeros((d + 2, 0))] for m in current}, dict.fromkeys(current, True)
        for x in _chunks(it, cols):
            levels = _nested_blocks(x)
            for m, c in current.items():
                if np.isinf(drifts[m]):
                    # Any row may change its centre: blocks stand for all of them.
                    count, mean, _, spread = [level for level in levels if len(level[0]) <= max(most, FAN_OUT)][-1]
                    rows, same = np.stack([count, *mean, spread]), len(count) == x.shape[1]
                else:
                    found = list(_assigned(levels, c, drifts[m]))
                    rows, same = merged_rows(found[-1][1], found[-1][3], most) if drifts[m] else (loose[m][0], True)
                    for _, _, n, mean, a, errors in found[:-1] if drifts[m] else found:
                        acc[m] += _totals(a, n, mean, errors, len(c))
                loose[m].append(rows)
                exact[m] &= same
        rows = [
            [m, j, int(sums[0]), *sums[1:].tolist(), exact[m], None if j else np.concatenate(loose[m], axis=1).tobytes()]
            for m, clusters in acc.items()
            for j, sums in enumerate(clusters)
        ]
        yield pd.DataFrame(rows, columns=["model", "cluster", "count", *[f"s{i}" for i in range(d)], "sse", "exact", "loose"])

    return run


def _settling_step(d, current, drifts, max_iter):
    """Per model: Lloyd's iterations over what ``_lloyd_step`` found, until the centres are the
    means of their rows or one has moved further than the drift."""
    _sq_dist, _nearest, _, _totals, *_ = _task_helpers()

    def run(pdf):
        m = int(pdf["model"].iloc[0])
        start, k = current[m], len(current[m])
        fixed = pdf.groupby("cluster")[["count", *[f"s{i}" for i in range(d)], "sse"]].sum().sort_index().to_numpy(dtype=float)
        n, *x, spread = np.concatenate([np.frombuffer(b).reshape(d + 2, -1) for b in pdf["loose"].dropna()], axis=1)
        x, new = np.stack(x), start
        for used in range(1, max_iter + 1):
            c = new
            a, least = _nearest(_sq_dist(x, c))
            sums = fixed + _totals(a, n, x, spread + n * least, k)
            # The fixed rows' squared errors are from the first centres; this brings them to ``c``.
            step = start - c
            sums[:, -1] += 2 * (step * (fixed[:, 1:-1] - fixed[:, :1] * start)).sum(axis=1) + fixed[:, 0] * (step**2).sum(axis=1)
            sums[:, -1] = np.maximum(sums[:, -1], 0)
            new = np.where(sums[:, :1] > 0, sums[:, 1:-1] / np.maximum(sums[:, :1], 1), c)
            settled = bool(np.abs(new - c).max() <= ROUNDING)
            moved = float(np.sqrt(((new - start) ** 2).sum(axis=1)).max())
            if settled or moved > drifts[m]:
                break
        yielded = [m, bool(pdf["exact"].all()), settled, used, moved, c.ravel().tolist(), new.ravel().tolist(), sums.ravel().tolist()]
        return pd.DataFrame([yielded], columns=["model", "exact", "settled", "used", "moved", "centres", "next", "sums"])

    return run


def fit_many(
    points: DataFrame,
    cols: Sequence[str],
    specs: Sequence[tuple[int, int]],
    max_iter: int = 300,
    partitions: int | None = None,
) -> list[KMeansModel]:
    """Fit one k-means model per ``(k, seed)`` in ``specs`` over ``points[cols]``.

    The features are shuffled and cached once, so that each task has a region of its own
    (and a small input uses every core).
    """
    cols = list(cols)
    d = len(cols)
    spark = points.sparkSession
    data = points.select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = partitions or spark.sparkContext.defaultParallelism
    regions = data.repartitionByRange(max(parts, data.rdd.getNumPartitions()), *cols).sortWithinPartitions(*cols[1:], cols[0])
    data = regions.mapInPandas(_neighbours_together(cols), data.schema).persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()
    models = [KMeansModel(i, k, seed) for i, (k, seed) in enumerate(specs)]
    if n == 0:
        data.unpersist()
        raise ValueError("k-means needs at least one row")
    for m in models:
        if m.k > n:
            raise ValueError(f"k = {m.k} is larger than the {n} rows")

    seed_schema = "model int, key double, " + ", ".join(f"x{i} double" for i in range(d))
    point = F.array(*[F.col(f"x{i}") for i in range(d)])
    chosen: dict[int, list] = {m.model_id: [] for m in models}
    for round_no in range(max(m.k for m in models)):
        active = {m.model_id: m.seed for m in models if m.k > round_no}
        step = _seeding_step(cols, active, {i: chosen[i] for i in active}, round_no)
        winners = (
            data.mapInPandas(step, seed_schema)
            .groupBy("model")
            .agg(F.max_by(point, "key").alias("point"))
            .collect()
        )
        picked = {r["model"]: list(r["point"]) for r in winners}
        for mid in active:
            # No winner means every row already coincides with a centre: repeat one.
            chosen[mid].append(picked.get(mid, list(chosen[mid][-1]) if chosen[mid] else None))

    lloyd_schema = (
        "model int, cluster int, count long, "
        + ", ".join(f"s{i} double" for i in range(d))
        + ", sse double, exact boolean, loose binary"
    )
    settled_schema = (
        "model int, exact boolean, settled boolean, used int, moved double, "
        "centres array<double>, next array<double>, sums array<double>"
    )
    # A partition has one chunk or more.
    most = LOOSE_ROWS // max(data.rdd.getNumPartitions(), n // CHUNK_ROWS)
    current = {m.model_id: np.asarray(chosen[m.model_id], dtype=np.float64) for m in models}
    drifts, exact_up_to = dict.fromkeys(current, np.inf), dict.fromkeys(current, np.inf)
    running = {m.model_id: m for m in models}
    passes = 0
    while running:
        passes += 1
        centres, limits = {i: current[i] for i in running}, {i: drifts[i] for i in running}
        stats = (
            data.mapInPandas(_lloyd_step(cols, centres, limits, most), lloyd_schema)
            .repartition(len(running), "model")
            .groupBy("model")
            .applyInPandas(_settling_step(d, centres, limits, max_iter), settled_schema)
            .collect()
        )
        for r in stats:
            mid = r["model"]
            m = running[mid]
            sums = np.reshape(r["sums"], (m.k, d + 2))
            current[mid] = np.reshape(r["next"], (m.k, d))
            if r["exact"]:
                m.iterations += r["used"]
                m.centres, m.sizes, m.sse = np.reshape(r["centres"], (m.k, d)), sums[:, 0].astype(np.int64), sums[:, -1]
                m.converged = r["settled"]
                if m.converged or m.iterations >= max_iter:
                    del running[mid]
                reach = 2 * r["moved"] if drifts[mid] else 0.0
            else:
                exact_up_to[mid] = min(exact_up_to[mid], drifts[mid] / 2)
                reach = 2 * r["moved"]
                if r["moved"] <= drifts[mid]:
                    # What merging got wrong is small against the way that the centres went.
                    reach = min(r["moved"], drifts[mid] / 2, float(np.sqrt(sums[:, -1].sum() / n)) / 32)
                if passes >= 4 * MERGING_PASSES:
                    reach = 0.0
            drifts[mid] = reach if passes < MERGING_PASSES else min(reach, exact_up_to[mid])
    data.unpersist()
    return models


def best_of(models: Sequence[KMeansModel]) -> dict[int, KMeansModel]:
    """Lowest-inertia model for each k; one with empty clusters only if all have some."""
    best: dict[int, KMeansModel] = {}
    for m in sorted(models, key=lambda m: (int((m.sizes == 0).sum()), m.inertia)):
        best.setdefault(m.k, m)
    return best


def contingency(points: DataFrame, cols: Sequence[str], models: Sequence[KMeansModel]) -> np.ndarray:
    """How many rows each two clusters of two models share, as [model, cluster, model, cluster].

    All models label a batch of rows at once, and a task returns one row of counts for each
    cluster, so the result doesn't grow with the data."""
    cols, ks = list(cols), [m.k for m in models]
    centres, offsets = [m.centres for m in models], np.cumsum([0, *ks])
    total = int(offsets[-1])
    sq_dist, nearest, *_ = _task_helpers()

    def count(it):
        shared = np.zeros((total, total), dtype=np.int64)
        for pdf in it:
            x, member = pdf[cols].to_numpy(dtype=np.float64).T, np.zeros((len(pdf), total))
            for c, offset in zip(centres, offsets):
                member[np.arange(len(pdf)), offset + nearest(sq_dist(x, c))[0]] = 1
            shared += (member.T @ member).astype(np.int64)
        yield pd.DataFrame({"cluster": range(total), "shared": shared.tolist()})

    found = points.select(*cols).mapInPandas(count, "cluster int, shared array<bigint>")
    sums = found.select("cluster", F.posexplode("shared").alias("other", "n")).groupBy("cluster", "other").agg(F.sum("n")).collect()
    out = np.zeros((total, total), dtype=object)  # plain integers, as squares of counts may pass 64 bits
    for cluster, other, n in sums:
        out[cluster, other] = n
    return np.array([[[[out[a + i, b + j] for j in range(k)] for b, k in zip(offsets, ks)] for i in range(m)] for a, m in zip(offsets, ks)], dtype=object)


def ordered(model: KMeansModel) -> KMeansModel:
    """The model with clusters renumbered by ascending centre coordinates."""
    order = np.lexsort(model.centres.T[::-1])
    return KMeansModel(
        model.model_id,
        model.k,
        model.seed,
        model.centres[order],
        model.sizes[order],
        model.sse[order],
        model.iterations,
        model.converged,
    )


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> F.Column:
    """Index of the nearest centre (ties to the lowest index), as a JVM expression:
    the minimum of (squared distance, index) pairs."""
    pairs = []
    for j, c in enumerate(centres):
        dist = sum((F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v))) for col, v in zip(cols, c))
        pairs.append(F.struct(dist.alias("d"), F.lit(j).alias("i")))
    return F.array_min(F.array(*pairs)).getField("i")
