"""Per-group ranking and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Spark places a partial group limit before the shuffle, so a hot group sends at
    most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_share(
    counts: DataFrame, group: Sequence[str], count_col: str, share_col: str = "share"
) -> DataFrame:
    """Add ``share``: a row's count divided by the total count of its group.

    The totals are aggregated separately and joined back, so no group is gathered
    into a single window task.
    """
    totals = counts.groupBy(*group).agg(F.sum(count_col).alias("_total"))
    return (
        counts.join(totals, list(group))
        .withColumn(share_col, F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def first_rows(df: DataFrame, by: str, ties: Sequence[str], n: int, bins: int = 1 << 16) -> DataFrame:
    """The first ``n`` rows in order of the whole number ``by``, then of ``ties``.

    Rows are counted in equal ranges of ``by`` first.  Only the ranges that hold the first
    ``n`` rows are sorted, so the last task gets few rows more, however many there are."""
    low, high = df.agg(F.min(by).cast("decimal(20,0)"), F.max(by).cast("decimal(20,0)")).first()
    if low is not None:
        width = (int(high) - int(low)) // bins + 1
        at = F.expr(f"(CAST({by} AS DECIMAL(20, 0)) - CAST('{low}' AS DECIMAL(20, 0))) div CAST('{width}' AS DECIMAL(20, 0))")
        counts = df.groupBy(at.alias("_bin")).agg(F.count(F.lit(1)).alias("_n"))
        upto = counts.select("_bin", F.sum("_n").over(Window.orderBy("_bin")).alias("_upto"))
        last = upto.where(F.col("_upto") >= n).agg(F.min("_bin")).first()[0]
        if last is not None:
            # A plain comparison, so that the scan can skip what lies beyond.
            df = df.where(F.col(by) <= F.lit(min(int(low) + (last + 1) * width - 1, int(high))))
    return df.orderBy(by, *ties).limit(n)
