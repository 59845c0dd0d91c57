"""Exact rounding of means.

A mean is computed from an exact sum (integral, or decimal for doubles) and a
count, then rounded half away from zero with integer division. The result does
not depend on floating-point accumulation order, so it is the same whatever the
partitioning, and it equals the decimal answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are summed as decimals with this many places.
DECIMAL_PLACES = 6


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_sum(col) -> Column:
    """Sum of a numeric column as an exact decimal (doubles to 6 places)."""
    return F.sum(_c(col).cast(f"decimal(18,{DECIMAL_PLACES})"))


def round_ratio_half_up(total, count, places: int, total_type: str = "decimal(38,6)") -> Column:
    """``total / count`` rounded half away from zero to ``places``, as a double.

    ``total`` must be exact (integral or decimal, held as ``total_type``) and
    ``count`` a positive integer; NULL when ``count`` is 0 or NULL.
    """
    scale = 10 ** places
    t = _c(total).cast(total_type)
    n = _c(count).cast("decimal(38,0)")
    quotient = F.call_function("div", F.lit(2 * scale) * F.abs(t) + n, F.lit(2) * n)
    signed = F.when(t < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))


def mean_half_up(col, places: int, integral: bool = False) -> Column:
    """Aggregate: exact mean of the non-NULL values of ``col``, rounded half up.

    ``integral`` sums as a long (for integer columns); otherwise values are
    summed as decimals.
    """
    total = F.sum(_c(col).cast("long")) if integral else exact_sum(col)
    return round_ratio_half_up(total, F.count(_c(col)), places)


def round_half_up(col, places: int) -> Column:
    """Round one double half up as a decimal, e.g. 1.005 to 1.01."""
    return F.round(_c(col).cast("decimal(38,10)"), places).cast("double")
