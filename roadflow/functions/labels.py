"""Categorical labels and normalised keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schema import LANE_CAPACITY

# Absolute volume classes, vehicles per hour: above HIGH is High, above MEDIUM Medium.
VOLUME_CLASS_HIGH = 4500
VOLUME_CLASS_MEDIUM = 2000

# Utilisation ratio thresholds for congestion levels (exclusive lower bounds).
CONGESTION_LEVELS = [(0.90, "Severe"), (0.75, "High"), (0.50, "Medium"), (0.25, "Low")]
CONGESTION_FREE = "Free Flow"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def volume_class(volume, high: int = VOLUME_CLASS_HIGH, medium: int = VOLUME_CLASS_MEDIUM) -> Column:
    v = _c(volume)
    return (F.when(v > high, "High").when(v > medium, "Medium")
             .when(v.isNotNull(), "Low"))


def congestion_level(ratio) -> Column:
    r = _c(ratio)
    expr = None
    for bound, label in CONGESTION_LEVELS:
        expr = F.when(r > bound, label) if expr is None else expr.when(r > bound, label)
    return expr.when(r.isNotNull(), CONGESTION_FREE)


def capacity(lanes, lane_capacity: int = LANE_CAPACITY) -> Column:
    return _c(lanes) * F.lit(lane_capacity)


def weather_class(col) -> Column:
    """Weather class key: trimmed, first letter upper case, the rest lower case."""
    t = F.trim(_c(col))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(t.substr(F.lit(2), F.length(t))))


def desc_key(col) -> Column:
    """Weather description key: trimmed and lower case."""
    return F.lower(F.trim(_c(col)))


def road_key(col) -> Column:
    """Road key: trimmed and upper case."""
    return F.upper(F.trim(_c(col)))


def is_usable_volume(col) -> Column:
    v = _c(col)
    return v.isNotNull() & (v >= 0)


def usable_volume(col) -> Column:
    """The volume when usable (non-NULL, not negative), else NULL."""
    v = _c(col)
    return F.when(v >= 0, v)
