"""Per-reading enrichment jobs over the raw readings feed.

Each job keeps one row per reading_id (re-delivered copies collapse) and
adds one group of attributes, so a feed can be checked one rule at a time;
``enrich_readings`` builds the whole 37-column layout over current readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import enrich as E
from roadflow.operators.current import current_readings, distinct_readings
from roadflow.operators.joins import lookup_join
from roadflow.session import new_work_dir
from roadflow.sources.csv import read_readings_csv, write_readings_csv
from roadflow.sources.tables import load_table


def _distinct(spark: SparkSession, base_dir: str, columns, need_datetime: bool = True) -> DataFrame:
    readings = load_table(spark, base_dir, "readings")
    if need_datetime:
        readings = readings.where(F.col("datetime").isNotNull())
    return distinct_readings(readings, columns)


def calendar_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each reading's hour, weekday 0 = Monday, ISO week."""
    df = _distinct(spark, base_dir, ["reading_id", "datetime"]).transform(E.with_calendar)
    return df.select("reading_id", "hour", "day_of_week", "day_name", "month",
                     "month_name", "year", "week_of_year")


def time_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend, peak-hour and night flags and the season of each reading."""
    df = _distinct(spark, base_dir, ["reading_id", "datetime"]).transform(E.with_time_flags)
    return df.select("reading_id", "is_weekend", "is_peak_hour", "is_night", "season")


def time_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels: '07', '07:00', weekday name and 'Monday_07' slot."""
    df = _distinct(spark, base_dir, ["reading_id", "datetime"]).transform(E.with_time_labels)
    return df.select("reading_id", "hour_text", "hour_label", "day_name", "slot")


def cyclic_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day as sine and cosine on the 24-hour circle."""
    df = _distinct(spark, base_dir, ["reading_id", "datetime"]).transform(E.with_cyclic_hour)
    return df.select("reading_id", "hour_sin", "hour_cos")


def site_attributes_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry attributes and capacity of each reading's site (NULL when unknown)."""
    sites = load_table(spark, base_dir, "sites")
    df = _distinct(spark, base_dir, ["reading_id", "location_id"], need_datetime=False)
    df = df.transform(E.join_sites, sites)
    return df.select("reading_id", "location_id", "location_name", "site_road", "latitude",
                     "longitude", "lanes", "speed_limit", "capacity")


def holiday_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holiday flag, name ('None' otherwise) and traffic factor (1.0 otherwise)."""
    holidays = load_table(spark, base_dir, "holidays")
    df = _distinct(spark, base_dir, ["reading_id", "datetime"]).transform(E.join_holidays, holidays)
    return df.select("reading_id", "holiday", "holiday_name", "holiday_factor")


def weather_condition_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather class, nominal values and factor of each reading's condition, and Kelvin."""
    conditions = load_table(spark, base_dir, "weather_conditions")
    df = _distinct(spark, base_dir, ["reading_id", "weather_desc", "temp_celsius"], need_datetime=False)
    df = df.transform(E.join_weather, conditions).transform(E.with_kelvin)
    return df.select("reading_id", "condition_main", "nominal_rain", "nominal_snow",
                     "nominal_clouds", "weather_factor", "temp_kelvin")


def utilisation_congestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capacity, clamped volume, occupancy estimate, congestion index and level."""
    sites = load_table(spark, base_dir, "sites").select("location_id", "lanes")
    df = _distinct(spark, base_dir, ["reading_id", "location_id", "traffic_volume"], need_datetime=False)
    df = (df.transform(lambda d: _with_capacity(d, sites)).transform(E.with_utilisation))
    return df.select("reading_id", "capacity", "volume", "occupancy_est", "congestion_index",
                     "congestion_level")


def _with_capacity(df: DataFrame, sites: DataFrame) -> DataFrame:
    out = lookup_join(df, sites.select("location_id", "lanes"), "location_id", "left")
    return out.withColumn("capacity", F.col("lanes") * F.lit(E.LANE_CAPACITY))


def volume_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low / Medium / High class of each reading's volume."""
    df = _distinct(spark, base_dir, ["reading_id", "traffic_volume"], need_datetime=False)
    return df.transform(E.with_volume_class).select("reading_id", "volume_class")


def speed_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected speed from utilisation, limit and weather, and the observed gap."""
    sites = load_table(spark, base_dir, "sites").select("location_id", "lanes", "speed_limit")
    conditions = load_table(spark, base_dir, "weather_conditions")
    df = _distinct(spark, base_dir, ["reading_id", "location_id", "traffic_volume",
                                     "avg_speed_kmh", "weather_desc"], need_datetime=False)
    df = lookup_join(df, sites, "location_id", "left").transform(E.join_weather, conditions)
    return df.transform(E.with_speed_estimate).select("reading_id", "speed_estimate", "speed_gap")


def incident_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident probability from hour, weather class and load."""
    sites = load_table(spark, base_dir, "sites").select("location_id", "lanes")
    df = _distinct(spark, base_dir, ["reading_id", "location_id", "datetime", "traffic_volume",
                                     "weather_main"])
    df = lookup_join(df, sites, "location_id", "left").transform(E.with_incident_risk)
    return df.select("reading_id", "risk")


def demand_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected volume band for day type, hour and weather, and whether a reading is outside."""
    sites = (load_table(spark, base_dir, "sites").where(F.col("lanes").isNotNull())
             .select("location_id", "lanes"))
    holidays = load_table(spark, base_dir, "holidays")
    conditions = load_table(spark, base_dir, "weather_conditions")
    df = _distinct(spark, base_dir, ["reading_id", "location_id", "datetime", "traffic_volume",
                                     "weather_desc"])
    df = (lookup_join(df, sites, "location_id", "inner")
          .transform(E.join_holiday_factor, holidays)
          .transform(E.join_weather, conditions)
          .transform(E.with_demand_band))
    return df.select("reading_id", "band_low", "band_high", "outside")


def enrich_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings in the full 37-column enriched layout."""
    readings = current_readings(load_table(spark, base_dir, "readings"))
    return E.enrich(readings, load_table(spark, base_dir, "sites"),
                    load_table(spark, base_dir, "holidays"),
                    load_table(spark, base_dir, "weather_conditions"))


def export_readings_csv_to(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the enriched readings as CSV under ``path`` and read them back typed."""
    enriched = enrich_readings(spark, base_dir)
    write_readings_csv(enriched, path)
    return read_readings_csv(spark, path, enriched.schema)


def export_readings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched readings exported as CSV (header, 37 fixed columns) to a fresh folder."""
    return export_readings_csv_to(spark, base_dir, new_work_dir(spark, "readings-csv"))
