"""Broadcast only what is proven small.

A dimension table is broadcast after its row count is checked against a bound; past
the bound the join falls back to a shuffle join chosen by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a dimension table to be shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
