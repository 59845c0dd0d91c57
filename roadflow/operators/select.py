"""Row and column selection helpers for model inputs and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort keys of each report, group key last as tie-break.
REPORT_ORDER = {
    "hourly_traffic": [("hour", "asc")],
    "peak_hours": [("day_of_week", "asc")],
    "legacy_peak_report": [("_dow", "asc")],
    "congestion_heatmap": [("day_of_week", "asc"), ("hour", "asc")],
    "location_stats": [("avg_traffic", "desc"), ("location_id", "asc")],
    "weather_impact": [("avg_traffic", "desc"), ("weather_main", "asc")],
    "series": [("location_id", "asc"), ("datetime", "asc")],
}


def filter_location(df: DataFrame, location_id: str) -> DataFrame:
    """Rows of one site (pushed down to the scan as an equality filter)."""
    return df.where(F.col("location_id") == F.lit(location_id))


def select_features(df: DataFrame, columns: Sequence[str], fill=0) -> DataFrame:
    """Project ``columns`` in order; a column the frame lacks becomes the constant ``fill``.

    NULL values of present columns are left alone.
    """
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in columns])


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset``."""
    return df.na.drop(subset=list(subset))


def report_keys(report: str) -> list[Column]:
    """The usual sort keys of a report (the group key breaks ties); missing values come last in falling order."""
    return [F.desc_nulls_last(c) if d == "desc" else F.asc(c) for c, d in REPORT_ORDER[report]]


def order_report(df: DataFrame, report: str) -> DataFrame:
    """Sort a report for display by its usual keys."""
    return df.orderBy(*report_keys(report))


def reconstruction_error(x: Column, recon: Column) -> Column:
    """Mean squared difference between two equal-length arrays, per row."""
    squares = F.zip_with(x, recon, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v) / F.size(x)
