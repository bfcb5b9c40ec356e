"""Broadcasting only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One row per landed poll: 96 a day, so even a century of polls stays far below this.
MAX_BROADCAST_ROWS = 5_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, so that it may be broadcast."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs first, so the decision rests on the measured size; above
    the bound the join is planned normally (shuffled, adaptive execution may
    still pick a broadcast from runtime statistics).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
