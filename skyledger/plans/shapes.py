"""Which shape a description suggests, learnt from how witnesses describe each shape.

A naive Bayes model weighs the content words of a description.  Reports are dealt into
folds by their number, and each fold is judged by the counts of the others, so a report's
own shape, copies and revisions have no say.  Words are counted once for all folds; the
model of a fold is the total without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import tokenize
from skyledger.plans.text import SHAPE, documents, text_rows
from skyledger.schema import row_ids

FOLDS = 5

#: The most common words and shapes are learnt; this bounds the model, which goes to every task.
WORDS, SHAPES = 5_000, 100

#: Added to each count, so that a word not yet seen with a shape doesn't rule the shape out.
SMOOTHING = 0.5


def _fold() -> F.Column:
    return F.pmod(F.xxhash64("report_id"), F.lit(FOLDS)).cast("int").alias("fold")


def learn(texts: DataFrame) -> tuple[list[str], list[str], np.ndarray]:
    """Shapes, words, and weights for ``texts`` (report_id, ufo_shape, description).

    Weights are [fold, word, shape], with the shapes' own in the row behind the last word.
    They are logarithms of shares over the rows outside the fold."""
    shapes = [r[0] for r in documents(texts).orderBy(F.desc("documents"), SHAPE).limit(SHAPES).collect()]
    known = texts.where(F.col(SHAPE).isin(shapes)).select(SHAPE, _fold(), F.array_distinct(tokenize("description")).alias("words"))
    held = known.select(SHAPE, "fold", F.explode("words").alias("word")).groupBy("word", SHAPE, "fold").agg(F.count("*").alias("n"))
    held = held.checkpoint()
    common = held.groupBy("word").agg(F.sum("n").alias("rows")).orderBy(F.desc("rows"), "word").limit(WORDS).select("word")
    counted = held.join(F.broadcast(common), "word").toPandas()
    words = sorted(counted["word"].unique())
    counts = np.zeros((FOLDS, len(words) + 1, len(shapes)))
    place = {s: i for i, s in enumerate(shapes)}
    if words:
        counts[counted["fold"], np.searchsorted(words, counted["word"].to_numpy(dtype=str)), counted[SHAPE].map(place)] = counted["n"]
    for shape, fold, n in known.groupBy(SHAPE, "fold").agg(F.count("*")).collect():
        counts[fold, -1, place[shape]] = n
    others = counts.sum(axis=0) - counts
    rows = others[:, -1:]
    # A shape that only the fold itself has can't be suggested; if that leaves none, all count.
    rows = np.where(rows.sum(axis=2, keepdims=True) > 0, rows, counts[:, -1:])
    with np.errstate(divide="ignore"):
        prior = np.log(rows)
    spread = others[:, :-1].sum(axis=1, keepdims=True) + SMOOTHING * max(len(words), 1)
    # A word that only the fold itself has says nothing.
    seen = others[:, :-1].sum(axis=2, keepdims=True) > 0
    return shapes, words, np.concatenate([np.where(seen, np.log((others[:, :-1] + SMOOTHING) / spread), 0), prior], axis=1)


def suggested_shapes(loaded: DataFrame) -> DataFrame:
    """Each described row with ``predicted_shape``, the shape its description suggests.

    Rows reported as 'unknown' get a suggestion but teach nothing.  A description without
    known words gets the most common shape."""
    rows = text_rows(loaded, excluded_shape=None)
    shapes, words, weights = learn(text_rows(loaded))
    if not shapes:
        return rows.select(*row_ids(rows), SHAPE, F.lit(None).cast("string").alias("predicted_shape"))
    model = loaded.sparkSession.sparkContext.broadcast((shapes, {w: i for i, w in enumerate(words)}, weights))

    @F.pandas_udf("string")
    def suggest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        names, places, weight = model.value
        for folds, found in batches:
            best = []
            for fold, own in zip(folds, found):
                at = [places[w] for w in own if w in places]
                best.append(names[int(weight[fold, [*at, -1]].sum(axis=0).argmax())])
            yield pd.Series(best, dtype=object)

    return rows.select(*row_ids(rows), SHAPE, suggest(_fold(), F.array_distinct(tokenize("description"))).alias("predicted_shape"))
