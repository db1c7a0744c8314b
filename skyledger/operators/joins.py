"""Joins whose broadcast side is counted first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it has at most
    ``max_rows`` rows; otherwise both sides shuffle on the join keys and adaptive
    execution splits skewed partitions."""
    rows = small.count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on, how)
