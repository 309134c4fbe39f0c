"""Join helpers that only broadcast what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model and lexicon tables up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the join falls back to a shuffle join
    (which adaptive execution may still turn into a broadcast from measured sizes).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
