"""Broadcast only frames whose row count is known and bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension row is a key and a short label; a million rows stays far below
# the executor memory a broadcast copy may take.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured ``rows`` is within ``limit``.

    Larger frames are joined by shuffle; adaptive execution may still choose
    a broadcast or split skewed partitions at run time.
    """
    return F.broadcast(df) if rows <= limit else df
