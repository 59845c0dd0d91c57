"""Calendar parts of a ``timestamp_ntz`` column, independent of the session zone.

``hour``, ``weekday``, date casts and interval arithmetic keep a timestamp
without time zone exactly as written. ``date_format``, ``date_trunc`` and
``timestampdiff`` do not under a daylight-saving session zone (the 02:00 hour
of a clock-change day moves), so nothing here uses them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (weekday number 0 to 6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first (month number 1 to 12).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

SECONDS_PER_HOUR = 3600


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of(ts) -> Column:
    return F.hour(_c(ts))


def weekday_of(ts) -> Column:
    """Day of week, 0 = Monday to 6 = Sunday."""
    return F.weekday(_c(ts))


def day_name(day_number) -> Column:
    """English name of weekday number 0-6; '?' for anything else."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    idx = _c(day_number).cast("int") + 1
    return F.coalesce(F.try_element_at(names, idx), F.lit("?"))


def month_name(month_number) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.try_element_at(names, _c(month_number).cast("int"))


def season_of_month(month) -> Column:
    m = _c(month)
    return (F.when(m.isin(12, 1, 2), "Winter")
             .when(m.isin(3, 4, 5), "Spring")
             .when(m.isin(6, 7, 8), "Summer")
             .when(m.isin(9, 10, 11), "Fall"))


def is_weekend(day_number) -> Column:
    return (_c(day_number) >= 5).cast("int")


def is_peak_hour(hour) -> Column:
    h = _c(hour)
    return (h.between(6, 9) | h.between(15, 18)).cast("int")


def is_night(hour) -> Column:
    h = _c(hour)
    return ((h >= 22) | (h <= 5)).cast("int")


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a timestamp without time zone."""
    t = _c(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
            + F.floor(F.second(t)).cast("long"))


def from_epoch_seconds(seconds) -> Column:
    """The timestamp without time zone that lies ``seconds`` after 1970-01-01 00:00."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=_c(seconds))


def truncate_to_hour(ts) -> Column:
    """The hour a timestamp falls in, as ``timestamp_ntz``."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def is_on_hour(ts) -> Column:
    t = _c(ts)
    return (F.minute(t) == 0) & (F.second(t) == 0)


def hours_before(ts, hours: int) -> Column:
    return _c(ts) - F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))


def hour_text(hour) -> Column:
    """Two-digit hour text, '07'."""
    return F.lpad(_c(hour).cast("string"), 2, "0")


def cyclic_hour(hour, period: int = 24) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*hour/period, evaluated in that order."""
    angle = F.lit(2.0) * F.lit(3.141592653589793) * _c(hour).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


TIME_TEXT_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_datetime(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL for other forms or impossible times.

    The format check comes first because a plain cast also accepts bare
    dates and other layouts; the cast then rejects dates such as 02-31.
    """
    t = _c(text)
    return F.when(t.rlike(TIME_TEXT_FORMAT), t.try_cast("timestamp_ntz"))
