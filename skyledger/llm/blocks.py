"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: list[str], size: int, key: str = "id") -> DataFrame:
    """``members`` with columns ``blocks``, ``block``, ``low`` and ``high``.

    A group is cut into ``blocks`` of about ``size`` members, and each member gets a row
    for every pair of blocks that its own is in.  Rows of one group with equal ``low`` and
    ``high`` thus hold two blocks, and any two members of the group meet in at least one
    such set.  A group of one block is a set of its own."""
    blocks = members.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    cut = members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = cut.withColumn("other", other).where("other <> block OR blocks = 1")
    return met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
