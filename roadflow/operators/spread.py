"""Dealing rows to tasks so that what a task holds doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_IN_TASK = 500_000


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, of which there are at most ``size``, dealt by ``keys`` with about ``ROWS_IN_TASK`` in each partition.

    There are never fewer partitions than the session's shuffles have. Later
    steps that group by ``keys`` and more work inside these partitions.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-size // ROWS_IN_TASK)), *keys)
