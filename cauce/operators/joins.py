"""Join helpers that keep broadcasts behind a size check.

A side is broadcast only after counting it against a row bound; above the bound
the plain join is left to Spark, where adaptive execution can still switch to a
broadcast at run time from measured shuffle sizes and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension-like side (rules, rates, calendars, monthly
# figures) is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted on a limit, so a
    large side stops early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size check passes, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
