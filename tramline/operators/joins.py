"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables (routes, stops, calendars, weather hours) far below this row
# count are shipped to every task; anything larger takes a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count runs on the (small, pruned) dimension side only.  Beyond the
    bound the plain frame is returned and the planner picks a shuffle join,
    with adaptive execution free to switch at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Largest estimated size of a side shipped whole to every task.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_if_fits(df: DataFrame, row_bytes: Column,
                      max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if the sum of ``row_bytes`` over its rows is at most ``max_bytes``.

    For sides whose rows vary widely in size, such as rows holding arrays,
    where a row count alone bounds nothing.  ``row_bytes`` estimates one
    row's size from its columns.  The sum runs on this side only and returns
    one number.
    """
    total = df.agg(F.sum(row_bytes)).head()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
