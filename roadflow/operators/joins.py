"""Joins against lookup tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even
    when the table turns out to be large.
    """
    return small.limit(max_rows + 1).count() <= max_rows


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``right`` (a lookup) to ``left``, broadcasting it only if it is small.

    Beyond ``max_rows`` the join is left to the planner, which shuffles both
    sides on the key (and adaptive execution may still pick a broadcast from
    runtime sizes).
    """
    side = F.broadcast(right) if fits_broadcast(right, max_rows) else right
    return left.join(side, on, how)

