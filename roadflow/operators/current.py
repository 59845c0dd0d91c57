"""The current version of each reading.

The raw feed repeats rows (re-deliveries) and sends corrections (a new
reading_id for an existing site and hour, arriving later). The current
reading of a ``(location_id, datetime)`` key is its row with the latest
``loaded_at``, ties going to the larger ``reading_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("location_id", "datetime")
VERSION = ("loaded_at", "reading_id")


def current_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(location_id, datetime)``, both non-NULL: its latest version.

    Ranks the versions of a key by (loaded_at, reading_id) descending and
    keeps rank 1. Spark plans this as a per-task top-1 before the shuffle
    (a partial window group limit) and a final top-1 after it, so a key
    with very many copies is collapsed on the map side instead of landing
    whole in one task. ``columns`` limits the carried columns so the scan
    reads only what the caller needs.
    """
    if columns is None:
        columns = readings.columns
    version = [c for c in VERSION if c in readings.columns]
    needed = list(dict.fromkeys([*KEY, *version, *columns]))
    w = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in version])
    return (readings.select(*needed)
            .where(F.col("location_id").isNotNull() & F.col("datetime").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*columns))


def distinct_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per reading_id.

    Rows sharing a reading_id are exact copies, so a hash ``distinct`` over
    the needed columns (reading_id among them) collapses them; its partial
    step removes copies before the shuffle.
    """
    cols = list(columns)
    if "reading_id" not in cols:
        cols = ["reading_id", *cols]
    return readings.select(*cols).distinct()
