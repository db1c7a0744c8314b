"""Language identification in two steps: first the family, then the language in it.

Texts become vectors of hashed byte n-grams.  Between every two families, and between
every two languages of one family, a linear support vector machine is trained; the
class that wins most of its pairs is predicted.  Closely related languages are thus
told apart by machines that saw nothing else.

Training takes a bounded number of texts per language; their vectors are made on the
executors, so the driver holds ``TEXTS_PER_LANGUAGE`` vectors of ``FEATURES`` numbers
for each language.  Prediction covers whole texts.

Results for odd input: a text that is null or has no letter is ``und`` with score 0,
as is every text when no row has a language to learn from; with one language, every
other text gets that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of languages by their code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}

UNDETERMINED = "und"

#: Texts learnt from, about, for each language.
TEXTS_PER_LANGUAGE = 1_000

FEATURES = 4_096
_GRAMS = (1, 2, 3, 4)
_PIECE = 1 << 20


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def vector(text: str) -> np.ndarray:
    """Unit vector of log counts of the text's hashed byte n-grams, in lower case."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), _PIECE):
        piece = data[at : at + _PIECE].astype(np.uint32)
        gram = np.zeros(len(piece), dtype=np.uint32)
        for n in _GRAMS:
            if len(piece) < n:
                break
            gram = gram[: len(piece) - n + 1] * np.uint32(257) + piece[n - 1 :]
            slot = ((gram + np.uint32(n)) * np.uint32(2_654_435_761)) >> np.uint32(20)
            counts += np.bincount(slot, minlength=FEATURES)
    out = np.log1p(counts)
    return (out / max(np.linalg.norm(out), 1e-12)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, passes: int = 40, penalty: float = 1e-4) -> np.ndarray:
    """Weights and intercept of a linear support vector machine for labels -1 and 1.

    Averaged subgradient steps on batches; both classes weigh the same."""
    order = np.random.default_rng(0)
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9)).astype(np.float32)
    w = np.zeros(x.shape[1], dtype=np.float32)
    mean, step = np.zeros_like(w), 0
    for _ in range(passes):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            late = y[rows] * (x[rows] @ w) < 1
            slope = penalty * w - ((share[rows] * y[rows] * late) @ x[rows]) / len(rows)
            w -= np.float32(20 / (1 + 0.01 * step)) * slope.astype(np.float32)
            mean += (w - mean) / step
    return mean


class PairwiseClassifier:
    """One machine for every two classes; the class that wins most pairs is predicted."""

    def __init__(self, x: np.ndarray, classes: np.ndarray):
        self.classes = sorted(set(classes))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            of_a, of_b = classes == self.classes[a], classes == self.classes[b]
            both = of_a | of_b
            machines.append(fit_machine(x[both], np.where(of_a[both], 1, -1).astype(np.float32)))
        self.weights = np.array(machines, dtype=np.float32).reshape(len(self.pairs), x.shape[1] + 1)

    def predict(self, v: np.ndarray) -> tuple[str, float]:
        """The class of a vector, and how clearly it wins its closest pair, from 0 to 1."""
        margins = self.weights[:, :-1] @ v + self.weights[:, -1]
        wins, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            for k, own in ((a, margin), (b, -margin)):
                wins[k] += own > 0
                least[k] = min(least[k], own)
        best = max(range(len(wins)), key=lambda k: (wins[k], least[k]))
        return self.classes[best], float(1 / (1 + np.exp(-3 * np.clip(least[best], -10, 10))))


class LanguageModel:
    """Families first, then the languages within each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(language) for language in languages])
        self.families = PairwiseClassifier(x, families)
        self.within = {f: PairwiseClassifier(x[families == f], languages[families == f]) for f in self.families.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)) or not self.within:
            return UNDETERMINED, 0.0
        v = vector(text)
        family, sure = self.families.predict(v)
        language, surer = self.within[family].predict(v)
        return language, sure * surer


def train(df: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from rows with a language; ``key`` only spreads the choice of texts evenly."""
    rows = df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language"), F.xxhash64(f"`{key}`").alias("order"))
    rows = rows.where("language IS NOT NULL AND text IS NOT NULL")
    shares = {r["language"]: TEXTS_PER_LANGUAGE / r["n"] for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return LanguageModel(np.zeros((0, FEATURES), dtype=np.float32), np.array([], dtype=str))
    limits = F.create_map(*[F.lit(v) for k, share in shares.items() for v in (k, int(min(share, 1) * 1_000_000))])

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: vector(t).tobytes())

    chosen = rows.where(F.pmod("order", F.lit(1_000_000)) < limits[F.col("language")])
    found = chosen.select("order", "language", vectors("text").alias("vector")).collect()
    found.sort(key=lambda r: (r["order"], r["language"]))  # tasks end in any order
    x = np.array([np.frombuffer(r["vector"], dtype=np.float32) for r in found]).reshape(-1, FEATURES)
    return LanguageModel(x, np.array([r["language"] for r in found], dtype=str))


def predicted(model: LanguageModel, text: Column, spark) -> Column:
    """A struct of the language (``lang``) and ``score`` of each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
