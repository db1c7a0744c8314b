"""Near-duplicate documents by a fast similarity sketch, banding and exact verification.

A document is the set of its word shingles.  The sketch has a fixed number of bins: in
each round every shingle is thrown into one bin, and a bin keeps the first round's
smallest value.  A long document fills all bins in a round or two, so its shingles are
hashed about once each, not once per bin; bins that stay empty after as many rounds as
there are bins get a hash of their own, so every bin fills and the share of equal bins
estimates the similarity closely.

Bands of equal bins bring likely pairs together: each document of a band is compared with
the band's first one, and those unlike it with each other.  Groups of likely copies are then
settled on the full sets: documents of a group are compared in blocks of bounded size,
so no task gets a whole group and no list of pairs is made.  Documents with equal sets
count as one from the start.

Results for odd input: a text without words has an empty set and links with nothing;
one with fewer words than a shingle has one shingle; rows with equal keys and texts are
copies of each other; null keys sort first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import block_pairs
from skyledger.llm.components import components, least_reached

BANDS, BAND_BINS = 32, 6
BINS = BANDS * BAND_BINS

#: Documents in a block of a group; two blocks are compared at a time.
BLOCK_DOCUMENTS = 100

#: Documents in a block of a band, whose sketches are compared.
BAND_BLOCK = 500

#: How far the estimate may be below the wanted similarity for a pair to be looked at.
SLACK = 0.2

_LOWER = bytes(range(256)).lower()
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIMES[0]
    x = (x ^ (x >> np.uint64(29))) * _PRIMES[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = _mix(out + hashes[k : k + len(out)])
    return np.unique(out)


def sketch(items: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes that isn't empty: one number per bin."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    at_once = max(1, math.ceil(1_500 / len(items)))
    for first in range(0, BINS, at_once):
        rounds = np.arange(first, min(first + at_once, BINS), dtype=np.uint64)
        thrown = _mix(items + (rounds[:, None] + np.uint64(1)) * _PRIMES[2])
        value = (thrown >> np.uint64(8)) | (rounds[:, None] << np.uint64(56))
        np.minimum.at(bins, (thrown % np.uint64(BINS)).astype(np.int64).ravel(), value.ravel())
        empty = np.flatnonzero(bins == np.iinfo(np.uint64).max)
        if not len(empty):
            return bins
    own = _mix(items + (empty[:, None].astype(np.uint64) + np.uint64(BINS + 1)) * _PRIMES[2])
    bins[empty] = own.min(axis=1)
    return bins


def _described(size: int):
    @F.pandas_udf("n bigint, digest binary, sketch binary, bands array<bigint>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        band = np.arange(BANDS, dtype=np.uint64)
        for texts in batches:
            rows = []
            for text in texts:
                items = shingles(text, size)
                if not len(items):
                    rows.append((0, None, None, None))
                    continue
                bins = sketch(items)
                key = band
                for k in range(BAND_BINS):
                    key = _mix(key + bins[k::BAND_BINS])
                rows.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), bins.astype(np.uint8).tobytes(), key.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "digest", "sketch", "bands"])

    return describe


def _equal_bins(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal bins in two sketches of one byte per bin."""
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(-1, BINS) for s in (a, b))
    return pd.Series((x == y).mean(axis=1))


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``sets`` have at least ``percent`` of their union in common."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    kinds, column = np.unique(np.concatenate(sets), return_inverse=True)
    common, width = np.zeros((len(sets), len(sets)), dtype=np.float64), 20_000
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, len(kinds), width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), min(width, len(kinds) - first)), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return 100 * common >= percent * (n[:, None] + n - common)


def _alike(least: float):
    def alike(block: pd.DataFrame) -> pd.DataFrame:
        """Each document with the smallest id that it reaches over sketches with enough equal bins."""
        ids = block["id"].to_numpy()
        bins = np.frombuffer(b"".join(block["sketch"]), dtype=np.uint8).reshape(-1, BINS)
        links = np.stack([(bins == own).mean(axis=1) >= least for own in bins])
        reached = least_reached(ids, links)
        return pd.DataFrame({"id": ids, "first": reached})[ids != reached]

    return alike


def _settle(size: int, percent: int):
    def settle(_: tuple[Any, ...], block: pd.DataFrame) -> pd.DataFrame:
        links = _linked([np.frombuffer(s, dtype=np.uint64) for s in block["items"]], percent)
        ids = block["id"].to_numpy()
        least = least_reached(ids, links)
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    return settle


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """A row per row of ``df``: id, n_shingles and component, the smallest linked id.

    Two documents link if their common shingles are at least ``percent`` of their union;
    components follow links over any number of steps.  ``key`` holds whole numbers."""
    rows = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    described = rows.select("id", _described(words)("text").alias("d")).select("id", "d.*").checkpoint()
    # Documents with equal sets are one from here on: the first of them.
    distinct = described.where("n > 0").groupBy("digest").agg(F.min_by(F.struct("id", "n", "sketch", "bands"), "id").alias("d"))
    distinct = distinct.select("digest", "d.*").where("id IS NOT NULL").checkpoint()
    banded = distinct.select("id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    likely = banded.join(first, "band").where("id <> first").select("id", "first").distinct()
    sketches = distinct.select("id", "sketch")
    likely = likely.join(sketches, "id").join(sketches.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first")
    least = percent / 100 - SLACK
    likely = likely.select("id", "first", "sketch", F.pandas_udf(_equal_bins, "double")("sketch", "other").alias("alike")).checkpoint()
    # Where a band's first document isn't like all others, those are compared with each other,
    # but for the ones so close to the first that whatever links with them is like it too.
    apart = banded.join(first, "band").join(likely.where(F.col("alike") < 1 - SLACK / 2), ["id", "first"])
    mixed = apart.groupBy("band").agg(F.count("*").alias("n"), F.min("alike").alias("least")).where((F.col("n") > 1) & (F.col("least") < least))
    apart = apart.join(mixed.select("band"), "band", "left_semi").select("band", "id", "sketch")
    blocks = block_pairs(apart, ["band"], BAND_BLOCK).groupBy("band", "low", "high")
    others = blocks.applyInPandas(_alike(least), "id bigint, first bigint").distinct()
    groups = components(likely.where(F.col("alike") >= least).select("id", "first").unionAll(others)).checkpoint()

    @F.pandas_udf("binary")
    def items(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, words).tobytes())

    texts = rows.join(groups, "id").select("id", "component", items("text").alias("items"))
    pairs = block_pairs(texts, ["component"], BLOCK_DOCUMENTS).groupBy("component", "low", "high")
    links = pairs.applyInPandas(_settle(words, percent), "a bigint, b bigint")
    joined = components(links)

    firsts = distinct.select("digest", F.col("id").alias("first")).join(joined.withColumnRenamed("id", "first"), "first", "left")
    firsts = firsts.select("digest", F.coalesce("component", "first").alias("component"))
    out = described.select("id", "n", "digest").join(firsts, "digest", "left")
    return out.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
