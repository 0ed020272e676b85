"""Join helpers that decide broadcasting from a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (taxonomy, places, zones, organisations, datasets) hold a
# few thousand rows; a side is broadcast only when it is proven below this.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``rows`` is a known upper bound on the side's size (for instance the row
    count of the table it projects or filters); without it the side is
    counted.  Above the bound the join stays a shuffle join that adaptive
    execution may still turn into a broadcast at run time.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
