"""Exact duplicates of texts, with very common texts taken out before the shuffle.

Each text becomes a digest.  A Misra-Gries summary per task finds the digests that may be
frequent: it holds a bounded number of counters and knows by how much each may be too
low.  The summaries add up to a list of at most ``COUNTERS`` candidates, which are counted
exactly.  Those that prove frequent are broadcast with the row that stays, so their copies
are settled where they are read; only the other digests are shuffled, and no group of
those is large.

Results for odd input: a null text counts as empty; where keys are null, the greatest of
the others stays, and a group with null keys only keeps all its rows; rows with equal keys
and texts stay or go together; other columns aren't read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import run_folder

#: Counters of a summary.  A digest is frequent if it has more than two of this many parts of
#: all rows; that also bounds the rows that a group may bring to one task.
COUNTERS = 10_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def reduced(counts: Counter, counters: int) -> tuple[Counter, int]:
    """At most ``counters`` of the counts, each lowered by the number that is returned too."""
    if len(counts) <= counters:
        return counts, 0
    lost = sorted(counts.values(), reverse=True)[counters]
    return Counter({item: n - lost for item, n in counts.items() if n > lost}), lost


def _summaries(counters: int):
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the task's frequent digests, then its rows and how much a count may be too low."""
        counts, rows, low = Counter(), 0, 0
        for batch in batches:
            rows += batch.num_rows
            counts.update(batch.column(0).to_pylist())
            if len(counts) > 4 * counters:
                counts, lost = reduced(counts, counters)
                low += lost
        counts, lost = reduced(counts, counters)
        columns = [pa.array([*counts, None], pa.binary()), pa.array([*counts.values(), rows], pa.int64()), pa.array([0] * len(counts) + [low + lost], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["digest", "n", "low"])

    return summary


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """digest, keep and copies of every digest with more than 2 / ``counters`` of ``rows``.

    ``rows`` has the columns id and digest.  The result has less than ``counters`` / 2 rows."""
    found = rows.select("digest").mapInArrow(_summaries(counters), "digest binary, n long, low long").checkpoint()
    total = found.where("digest IS NULL").agg(F.sum("n"), F.sum("low")).first()
    n, low = total[0] or 0, total[1] or 0
    # A count is too low by n / counters at most, so no more than ``counters`` digests pass.
    candidates = found.where("digest IS NOT NULL").groupBy("digest").agg(F.sum("n").alias("n")).where((F.col("n") + low) * counters > 2 * n)
    exact = rows.join(F.broadcast(candidates.select("digest")), "digest").groupBy("digest").agg(F.max("id").alias("keep"), F.count("*").alias("copies"))
    return exact.where(F.col("copies") * counters > 2 * n).checkpoint()


def exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """A row per row of ``df``: id, keep (the greatest key with an equal text), copies (rows
    with that text) and digest (SHA-256 of the text).  Texts are equal if only A-Z differ in case."""
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), 256))
    folder = run_folder(df.sparkSession, "text_digests")
    df.select(F.col(f"`{key}`").alias("id"), digest.alias("digest")).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    marked = rows.join(F.broadcast(frequent_digests(rows, counters)), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.where("copies IS NULL").withColumns({"keep": F.max("id").over(group), "copies": F.count("*").over(group)})
    return marked.where("copies IS NOT NULL").unionByName(rest).select("id", "keep", "copies", "digest")


def drop_exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay: of equal texts the one with the greatest key."""
    gone = exact_copies(df, key, text).where("id <> keep").select(F.col("id").alias("\0gone"))
    return df.join(gone, F.col(f"`{key}`") == F.col("\0gone"), "left_anti")
