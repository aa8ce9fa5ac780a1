"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# The same for a list of single numbers.
BROADCAST_MAX_IDS = 2_000_000


def broadcast_if_small(dim: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when the measured row count is within the bound.

    Beyond the bound the join is left to a shuffle join (and to adaptive
    execution, which may still pick a broadcast from runtime statistics).
    """
    return F.broadcast(dim) if rows <= max_rows else dim


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Count ``dim`` (a small job) and broadcast it only if it fits the bound."""
    return broadcast_if_small(dim, dim.count(), max_rows)
