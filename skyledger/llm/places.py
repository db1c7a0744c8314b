"""Numbering rows within groups, where one group may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_checked


def placed(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``at``, each row's place within its group from 0 on, and ``n``, the group's size.

    The rows are written to ``folder`` in ranges of group and order, so a large group is
    split over many tasks; a row's place follows from that in its range and from the rows
    that earlier ranges have of its group.  ``group`` holds no nulls; nulls in the order
    come first.  Name enough columns in ``order`` to tell different rows apart."""
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("_range", F.shiftright("_row", 33))
    ranges = stored.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    shifts = ranges.select(group, "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("n"))
    out = join_checked(stored, shifts, [group, "_range"], max_rows=100_000)
    return out.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n")
