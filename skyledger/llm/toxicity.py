"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic texts too, so it can't simply count as clean.  The risk of
a classifier is therefore estimated from the toxic texts and the share of toxic texts
overall (the class prior): what unlabelled text costs as clean, less what the toxic
part of it would.  That difference can't be negative in truth; where overfitting makes
it so, the classifier steps back (non-negative risk estimation).

Features are the presence of words that toxic texts have clearly more often than text
at large.  Presence, not frequency: one insult in a long text
marks it.  Copies of a text count once, or every word of a toxic text that was copied often would look toxic.

Results for odd input: null and empty texts get the score of a text without any such
word; with no toxic text to learn from, all scores are 0.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts learnt from, at most: confirmed toxic ones, and any others.
TOXIC_TEXTS = 4_000
OTHER_TEXTS = 12_000

#: Features tried and used, at most.
CANDIDATES = 30_000
FEATURES = 600

#: How much toxic texts must favour a feature: texts that have it, their share against that
#: of other texts, and the log likelihood ratio.
LEAST_TEXTS = 3
LEAST_LIFT = 3.0
LEAST_EVIDENCE = 5.0

#: Classifiers averaged, each from other draws of the texts.
CLASSIFIERS = 3

_WORD = re.compile(r"[^\W\d_]+")


def features_of(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set(_WORD.findall((text or "").lower()))


def _print(features: list[str]) -> int:
    """A number that copies and most near copies of a text share, and other texts don't."""
    hashes = np.array([zlib.crc32(f.encode()) for f in features] or [0], dtype=np.uint32)
    return hash(tuple(int((hashes ^ np.uint32(mask)).min()) for mask in (0, 0x9E3779B9, 0x5BD1E995, 0xC2B2AE35)))


class ToxicityModel:
    def __init__(self, features: list[str], weights: np.ndarray):
        """``weights``: per classifier, one per feature and the intercept."""
        self.features = {f: i for i, f in enumerate(features)}
        self.weights = weights

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher is likelier toxic."""
        if not len(self.weights):
            return 0.0
        found = [self.features[f] for f in self.features.keys() & features_of(text)]
        margins = self.weights[:, sorted(found)].sum(axis=1) + self.weights[:, -1]
        return float((1 / (1 + np.exp(-np.clip(margins, -30, 30)))).mean())


def fit_classifier(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, penalty: float = 2e-5) -> np.ndarray:
    """Weights and intercept that minimise the non-negative estimate of the logistic risk.

    Rows are texts: the presence of each feature, and last the text's weight; each set's
    weights sum to 1.  ``prior`` is the share of toxic texts among ``other``."""
    xp, wp = np.hstack([toxic[:, :-1], np.ones((len(toxic), 1))]), toxic[:, -1]
    xu, wu = np.hstack([other[:, :-1], np.ones((len(other), 1))]), other[:, -1]
    xp, wp, xu, wu = (a.astype(np.float32) for a in (xp, wp, xu, wu))
    w = np.zeros(xp.shape[1], dtype=np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        mp, mu = np.clip(xp @ w, -30, 30), np.clip(xu @ w, -30, 30)
        clean = wu @ np.logaddexp(0, mu) - prior * (wp @ np.logaddexp(0, mp))
        slope_clean = (wu / (1 + np.exp(-mu))) @ xu - prior * ((wp / (1 + np.exp(-mp))) @ xp)
        slope_toxic = -prior * ((wp / (1 + np.exp(mp))) @ xp)
        slope = slope_toxic + slope_clean if clean >= 0 else -slope_clean
        slope = slope + penalty * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _weighted(rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Equal rows as one, with their share of the weight."""
    kinds, where = np.unique(rows, axis=0, return_inverse=True)
    share = np.bincount(where.ravel(), weights=weight, minlength=len(kinds)) / weight.sum()
    return np.hstack([kinds, share[:, None]])


def _sample(documents: DataFrame, toxic_keys: DataFrame) -> DataFrame:
    """Features of a bounded number of texts: key, toxic, features, print.

    Copies and near copies of a text mostly share its print."""
    order = F.xxhash64("key"), F.col("key")
    chosen = toxic_keys.distinct().orderBy(*order).limit(TOXIC_TEXTS).withColumn("toxic", F.lit(True))
    chosen = chosen.unionAll(documents.select("key").orderBy(*order).limit(OTHER_TEXTS).withColumn("toxic", F.lit(False)))

    @F.pandas_udf("features array<string>, print bigint")
    def described(texts: pd.Series) -> pd.DataFrame:
        found = [sorted(features_of(t)) for t in texts]
        prints = [_print(features) for features in found]
        return pd.DataFrame({"features": found, "print": prints})

    # The chosen keys number TOXIC_TEXTS + OTHER_TEXTS at most.
    texts = documents.join(F.broadcast(chosen), "key").select("key", "toxic", described("text").alias("text"))
    return texts.select("key", "toxic", "text.*").checkpoint()


def _known(names: list[str], spark) -> Callable[[str], Column]:
    """A function that turns a column of features into their places in ``names``."""
    shared = spark.sparkContext.broadcast({f: i for i, f in enumerate(names)})

    @F.pandas_udf("array<int>")
    def present(batch: pd.Series) -> pd.Series:
        return batch.map(lambda found: [shared.value[f] for f in found if f in shared.value])

    return present


def _vocabulary(sample: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """Features that toxic texts have clearly more often than the others."""
    toxic = sample.where("toxic").select(F.explode("features").alias("feature"), "print").distinct().groupBy("feature").count()
    tried = toxic.where(F.col("count") >= LEAST_TEXTS).orderBy(F.desc("count"), "feature").limit(CANDIDATES).collect()
    place = _known([r["feature"] for r in tried], sample.sparkSession)
    others = sample.where("NOT toxic").select(F.explode(place("features")).alias("place")).groupBy("place").count()
    counts = np.zeros(len(tried))
    for r in others.collect():
        counts[r["place"]] = r["count"]
    seen = np.array([r["count"] for r in tried], dtype=float)
    expected = (counts + 0.5) * n_toxic / n_other
    evidence = np.where(seen > LEAST_LIFT * expected, seen * np.log(seen / expected) - (seen - expected), 0)
    best = sorted(range(len(tried)), key=lambda i: (-evidence[i], tried[i]["feature"]))[:FEATURES]
    return [tried[i]["feature"] for i in best if evidence[i] >= LEAST_EVIDENCE]


def train(documents: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Learn from ``documents`` and the rows of ``labels`` that mark some of them.

    The class prior is the share of toxic rows in ``labels``, at the upper end of its
    error: too low a prior makes clean text seem to hold some of the toxic words."""
    none = ToxicityModel([], np.zeros((0, 1)))
    marks = labels.select(F.col(f"`{key}`").alias("key"), (F.col(f"`{toxic}`") == 1).alias("toxic")).where("toxic IS NOT NULL")
    marked = marks.agg(F.count("*").alias("n"), F.count_if("toxic").alias("toxic")).first()
    if not marked["toxic"]:
        return none
    share = marked["toxic"] / marked["n"]
    prior = min(share + 3 * (share * (1 - share) / marked["n"]) ** 0.5, 0.9)
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    sample = _sample(texts, marks.where("toxic").select("key"))
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count_distinct("print").alias("n")).collect()}
    if len(n) < 2:
        return none
    vocabulary = _vocabulary(sample, n[True], n[False])
    found = sample.select("key", "toxic", "print", _known(vocabulary, sample.sparkSession)("features").alias("present")).collect()
    found.sort(key=lambda r: (r["toxic"], r["key"], r["present"]))
    rows = np.zeros((len(found), len(vocabulary)), dtype=np.uint8)
    for row, r in zip(rows, found):
        row[r["present"]] = 1
    is_toxic = np.array([r["toxic"] for r in found])
    copies = Counter((r["toxic"], r["print"]) for r in found)
    once = np.array([1 / copies[r["toxic"], r["print"]] for r in found])
    draw = np.random.default_rng(0)
    weights = []
    for _ in range(CLASSIFIERS):
        drawn = once * (draw.poisson(1, len(found)) + 1e-6)
        weights.append(fit_classifier(*(_weighted(rows[part], drawn[part]) for part in (is_toxic, ~is_toxic)), prior=prior))
    return ToxicityModel(vocabulary, np.array(weights))


def scored(model: ToxicityModel, text: Column, spark) -> Column:
    """The score of each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype(float)

    return score(text)
