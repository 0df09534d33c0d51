"""Join helpers: broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.  Code lists
# and dimensions hold thousands of rows; anything beyond this goes through a
# shuffle join instead (and AQE may still pick broadcast at run time).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its known row count is within ``max_rows``,
    else ``df`` unchanged (a shuffle join).  ``rows=None`` means unknown."""
    if rows is not None and rows <= max_rows:
        return F.broadcast(df)
    return df


def counted_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a lookup side (stopping as soon as it exceeds ``max_rows``) and
    broadcast it only within that bound."""
    n = df.limit(max_rows + 1).count()
    return broadcast_if_small(df, n, max_rows)
