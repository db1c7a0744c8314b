"""Reusable table operators built from DataFrame primitives."""

from skyledger.operators.joins import join_checked
from skyledger.operators.ranking import top_k_per_group, with_share

__all__ = ["join_checked", "top_k_per_group", "with_share"]
