"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even on a
    large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is under ``max_rows``.

    Above the bound the join shuffles on its keys, and adaptive execution
    splits skewed partitions of the larger side.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
