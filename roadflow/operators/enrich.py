"""Per-reading enrichment: calendar, flags, site, holiday, weather and load.

Each function adds columns to a readings DataFrame and keeps its rows, so the
functions chain with ``DataFrame.transform``. Lookups (sites, holidays,
weather conditions) are joined with a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.functions.rounding import round_ratio_half_up
from roadflow.operators.joins import lookup_join
from roadflow.schema import ENRICHED_COLUMNS, LANE_CAPACITY

# Base incident probability per hour, and its multipliers.
INCIDENT_BASE_RATE = 0.008
INCIDENT_RUSH_HOURS = [(7, 9), (16, 18)]
INCIDENT_RUSH_FACTOR = 2.0
INCIDENT_BAD_WEATHER = ["snow", "fog", "thunderstorm"]
INCIDENT_WEATHER_FACTOR = 3.0
INCIDENT_LOAD_RATIO = 0.85
INCIDENT_LOAD_FACTOR = 2.0

# Speed model: limit * (1 - SPEED_DROP * min(1, ratio)^2) * weather, at least SPEED_FLOOR.
SPEED_DROP = 0.8
SPEED_FLOOR = 5.0

# Demand bands as shares of capacity (low, high); the first matching rule wins.
# Holidays scale (0.6, 0.9) by the holiday's traffic factor.
HOLIDAY_BAND = (0.6, 0.9)
WEEKEND_BANDS = [((10, 18), (0.35, 0.55)), ((8, 9), (0.20, 0.40)), ((19, 21), (0.20, 0.40))]
WEEKEND_OTHER = (0.04, 0.10)
WEEKDAY_BANDS = [((6, 9), (0.70, 0.95)), ((15, 18), (0.75, 1.00)), ((10, 14), (0.45, 0.65)),
                 ((19, 22), (0.25, 0.45)), ((5, 5), (0.15, 0.30))]
WEEKDAY_OTHER = (0.03, 0.10)
BAND_LOW_MARGIN = 0.92
BAND_HIGH_MARGIN = 1.08

KELVIN_OFFSET = 273.15


def with_calendar(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """hour, day_of_week (0 = Monday), day_name, month, month_name, year, ISO week."""
    t = F.col(ts)
    return (df.withColumn("hour", cal.hour_of(t))
              .withColumn("day_of_week", cal.weekday_of(t))
              .withColumn("day_name", cal.day_name(F.col("day_of_week")))
              .withColumn("month", F.month(t))
              .withColumn("month_name", cal.month_name(F.col("month")))
              .withColumn("year", F.year(t))
              .withColumn("week_of_year", F.weekofyear(t)))


def with_time_flags(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """is_weekend, is_peak_hour (6-9, 15-18), is_night (22-5) and season."""
    t = F.col(ts)
    return (df.withColumn("is_weekend", cal.is_weekend(cal.weekday_of(t)))
              .withColumn("is_peak_hour", cal.is_peak_hour(cal.hour_of(t)))
              .withColumn("is_night", cal.is_night(cal.hour_of(t)))
              .withColumn("season", cal.season_of_month(F.month(t))))


def with_time_labels(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """hour_text '07', hour_label '07:00', day_name and slot 'Monday_07'."""
    t = F.col(ts)
    hh = cal.hour_text(cal.hour_of(t))
    name = cal.day_name(cal.weekday_of(t))
    return (df.withColumn("hour_text", hh)
              .withColumn("hour_label", F.concat(hh, F.lit(":00")))
              .withColumn("day_name", name)
              .withColumn("slot", F.concat(name, F.lit("_"), hh)))


def with_cyclic_hour(df: DataFrame, ts: str = "datetime", period: int = 24) -> DataFrame:
    s, c = cal.cyclic_hour(cal.hour_of(F.col(ts)), period)
    return df.withColumn("hour_sin", s).withColumn("hour_cos", c)


def join_sites(df: DataFrame, sites: DataFrame, lane_capacity: int = LANE_CAPACITY) -> DataFrame:
    """Site name, registry road (site_road), position, lanes, speed limit, capacity.

    Matches location_id exactly; readings without a site keep NULLs.
    """
    s = sites.select(
        "location_id", "location_name", F.col("road").alias("site_road"),
        "latitude", "longitude", "lanes", "speed_limit")
    out = lookup_join(df, s, "location_id", "left")
    return out.withColumn("capacity", labels.capacity(F.col("lanes"), lane_capacity))


def join_holidays(df: DataFrame, holidays: DataFrame, ts: str = "datetime") -> DataFrame:
    """holiday (0/1), holiday_name (text 'None' when no holiday), holiday_factor (1.0)."""
    h = holidays.select(
        F.col("holiday_date").alias("_hdate"),
        F.col("holiday_name").alias("_hname"),
        F.col("traffic_factor").alias("_hfactor"))
    joined = lookup_join(df.withColumn("_hdate", F.col(ts).cast("date")), h, "_hdate", "left")
    return (joined
            .withColumn("holiday", F.col("_hname").isNotNull().cast("int"))
            .withColumn("holiday_name", F.coalesce(F.col("_hname"), F.lit("None")))
            .withColumn("holiday_factor", F.coalesce(F.col("_hfactor"), F.lit(1.0)))
            .drop("_hdate", "_hname", "_hfactor"))


def join_weather(df: DataFrame, conditions: DataFrame, desc: str = "weather_desc") -> DataFrame:
    """Condition class and nominal values for the reading's weather description.

    The description is trimmed and lower-cased before matching. Adds
    condition_main, nominal_rain, nominal_snow, nominal_clouds and
    weather_factor (1.0 when unmatched).
    """
    w = conditions.select(
        F.col("weather_desc").alias("_wkey"),
        F.col("weather_main").alias("condition_main"),
        F.col("rain_1h").alias("nominal_rain"),
        F.col("snow_1h").alias("nominal_snow"),
        F.col("clouds_all").alias("nominal_clouds"),
        F.col("traffic_factor").alias("_wfactor"))
    joined = lookup_join(df.withColumn("_wkey", labels.desc_key(F.col(desc))), w, "_wkey", "left")
    return (joined.withColumn("weather_factor", F.coalesce(F.col("_wfactor"), F.lit(1.0)))
                  .drop("_wkey", "_wfactor"))


def with_kelvin(df: DataFrame, celsius: str = "temp_celsius") -> DataFrame:
    k = F.round(F.col(celsius).cast("decimal(20,10)") + F.lit(KELVIN_OFFSET).cast("decimal(10,2)"), 2)
    return df.withColumn("temp_kelvin", k.cast("double"))


def with_utilisation(df: DataFrame, volume: str = "traffic_volume") -> DataFrame:
    """Clamped volume, utilisation ratio, occupancy estimate, congestion index and level.

    Needs ``capacity``. volume is the reading clamped to [0, capacity]; ratio
    is volume / capacity, NULL when either is NULL or the capacity is 0. The
    rounded columns are computed from the exact fraction, and the level from
    the unrounded ratio.
    """
    v = F.col(volume)
    cap = F.col("capacity")
    clamped = F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0)), cap))
    ok = F.col("volume").isNotNull() & cap.isNotNull() & (cap != 0)
    ratio = F.when(ok, F.col("volume").cast("double") / cap)
    occ_tenths = F.when(ok, F.least(F.lit(1000.0), round_ratio_half_up(F.col("volume") * 1000, cap, 0)))
    return (df.withColumn("volume", clamped)
              .withColumn("ratio", ratio)
              .withColumn("occupancy_est", occ_tenths / F.lit(10.0))
              .withColumn("congestion_index", F.when(ok, round_ratio_half_up(F.col("volume"), cap, 4)))
              .withColumn("congestion_level", labels.congestion_level(
                  F.when(ok, F.col("volume").cast("decimal(12,0)") / cap.cast("decimal(12,0)")))))


def with_volume_class(df: DataFrame, volume: str = "traffic_volume",
                      out: str = "volume_class") -> DataFrame:
    return df.withColumn(out, labels.volume_class(F.col(volume)))


def speed_estimate_expr(volume, lanes, speed_limit, factor, lane_capacity: int = LANE_CAPACITY):
    """max(5, round(limit * (1 - 0.8 * ratio^2) * factor, 1)), ratio = min(1, max(0, v) / cap).

    Evaluated exactly: limit * factor * (cap^2 - 0.8 * v'^2) / cap^2, with
    v' = min(cap, max(0, v)), then rounded half up to one place.
    """
    cap = (lanes * F.lit(lane_capacity)).cast("decimal(12,0)")
    v = F.least(F.greatest(volume, F.lit(0)).cast("decimal(12,0)"), cap)
    drop = F.lit(SPEED_DROP).cast("decimal(3,1)")
    numer = (speed_limit.cast("decimal(6,0)") * factor.cast("decimal(10,6)")
             * (cap * cap - drop * v * v))
    est = F.greatest(F.lit(SPEED_FLOOR), round_ratio_half_up(numer, cap * cap, 1, "decimal(38,8)"))
    ok = volume.isNotNull() & lanes.isNotNull() & (lanes > 0) & speed_limit.isNotNull()
    return F.when(ok, est)


def with_speed_estimate(df: DataFrame) -> DataFrame:
    """speed_estimate and speed_gap (observed minus expected). Needs lanes, speed_limit, weather_factor."""
    est = speed_estimate_expr(F.col("traffic_volume"), F.col("lanes"), F.col("speed_limit"),
                              F.col("weather_factor"))
    return (df.withColumn("speed_estimate", est)
              .withColumn("speed_gap", F.col("avg_speed_kmh") - F.col("speed_estimate")))


def with_incident_risk(df: DataFrame, ts: str = "datetime", lane_capacity: int = LANE_CAPACITY) -> DataFrame:
    """risk: base rate times rush-hour, bad-weather and high-load multipliers. Needs lanes."""
    h = cal.hour_of(F.col(ts))
    rush = None
    for lo, hi in INCIDENT_RUSH_HOURS:
        rush = h.between(lo, hi) if rush is None else rush | h.between(lo, hi)
    bad = F.lower(F.trim(F.col("weather_main"))).isin(*INCIDENT_BAD_WEATHER)
    cap = (F.col("lanes") * F.lit(lane_capacity)).cast("decimal(12,0)")
    ratio = F.when(cap != 0, F.col("traffic_volume").cast("decimal(12,0)") / cap)
    risk = (F.lit(INCIDENT_BASE_RATE)
            * F.when(rush, INCIDENT_RUSH_FACTOR).otherwise(1.0)
            * F.when(F.coalesce(bad, F.lit(False)), INCIDENT_WEATHER_FACTOR).otherwise(1.0)
            * F.when(F.coalesce(ratio > F.lit(INCIDENT_LOAD_RATIO).cast("decimal(4,2)"), F.lit(False)), INCIDENT_LOAD_FACTOR).otherwise(1.0))
    return df.withColumn("risk", risk)


SHARE_TYPE = "decimal(21,10)"


def _band_shares(hour, day, holiday_factor):
    """(low, high) capacity shares by the first matching rule, as exact decimals."""
    def pair(lo, hi):
        return F.struct(F.lit(lo).cast(SHARE_TYPE).alias("low"),
                        F.lit(hi).cast(SHARE_TYPE).alias("high"))

    f = holiday_factor.cast("decimal(10,6)")
    holiday = F.struct(
        (F.lit(HOLIDAY_BAND[0]).cast("decimal(4,2)") * f).cast(SHARE_TYPE).alias("low"),
        (F.lit(HOLIDAY_BAND[1]).cast("decimal(4,2)") * f).cast(SHARE_TYPE).alias("high"))
    weekend = day >= 5
    expr = F.when(holiday_factor.isNotNull(), holiday)
    for (lo, hi), (s_lo, s_hi) in WEEKEND_BANDS:
        expr = expr.when(weekend & hour.between(lo, hi), pair(s_lo, s_hi))
    expr = expr.when(weekend, pair(*WEEKEND_OTHER))
    for (lo, hi), (s_lo, s_hi) in WEEKDAY_BANDS:
        expr = expr.when(hour.between(lo, hi), pair(s_lo, s_hi))
    return expr.otherwise(pair(*WEEKDAY_OTHER))


def with_demand_band(df: DataFrame, ts: str = "datetime", volume: str = "traffic_volume",
                     lane_capacity: int = LANE_CAPACITY) -> DataFrame:
    """band_low, band_high and outside, for the day type, hour and weather.

    Needs lanes, weather_factor and ``_holiday_factor`` (the matched holiday's
    factor, NULL on ordinary days). Arithmetic is decimal, so floors are exact.
    """
    t = F.col(ts)
    shares = _band_shares(cal.hour_of(t), cal.weekday_of(t), F.col("_holiday_factor"))
    cap = (F.col("lanes") * F.lit(lane_capacity)).cast("decimal(10,0)")
    w = F.col("weather_factor").cast("decimal(10,6)")
    lo_margin = F.lit(BAND_LOW_MARGIN).cast("decimal(4,2)")
    hi_margin = F.lit(BAND_HIGH_MARGIN).cast("decimal(4,2)")
    low = F.least(cap, F.floor(F.floor(cap * shares["low"]).cast("decimal(18,0)") * w * lo_margin))
    high = F.least(cap, F.floor(F.floor(cap * shares["high"]).cast("decimal(18,0)") * w * hi_margin))
    v = F.col(volume)
    return (df.withColumn("band_low", low.cast("int"))
              .withColumn("band_high", high.cast("int"))
              .withColumn("outside", F.when(v.isNotNull(), (v < F.col("band_low")) | (v > F.col("band_high")))))


def join_holiday_factor(df: DataFrame, holidays: DataFrame, ts: str = "datetime") -> DataFrame:
    """``_holiday_factor``: the traffic factor of a holiday on the reading's date, else NULL."""
    h = holidays.select(F.col("holiday_date").alias("_hdate"),
                        F.col("traffic_factor").alias("_holiday_factor"))
    return (lookup_join(df.withColumn("_hdate", F.col(ts).cast("date")), h, "_hdate", "left")
            .drop("_hdate"))


def enrich(readings: DataFrame, sites: DataFrame, holidays: DataFrame,
           conditions: DataFrame) -> DataFrame:
    """The 37-column enriched layout of the given readings.

    traffic_volume is the usable volume (NULL when missing or negative)
    capped at the site's capacity; weather_main is the matched condition's
    class, or the reading's own class label when the description is unknown.
    """
    df = (readings
          .transform(join_sites, sites)
          .transform(join_holidays, holidays)
          .transform(join_weather, conditions)
          .transform(with_calendar)
          .transform(with_time_flags)
          .transform(with_kelvin))
    usable = labels.usable_volume(F.col("traffic_volume"))
    df = (df.withColumn("traffic_volume",
                        F.when(F.col("capacity").isNotNull(), F.least(usable, F.col("capacity")))
                         .otherwise(usable))
            .transform(with_utilisation)
            .withColumn("weather_main", F.coalesce(F.col("condition_main"),
                                                   labels.weather_class(F.col("weather_main"))))
            .withColumn("weather_desc", labels.desc_key(F.col("weather_desc"))))
    return df.select(*ENRICHED_COLUMNS)
