"""Report jobs over the current version of each reading.

Each job reads only the columns it needs; the current version of each
``(location_id, datetime)`` is chosen first, then the report aggregates it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import episodes
from roadflow.operators import reports as R
from roadflow.operators.current import current_readings
from roadflow.operators.timeseries import stuck_volume_hours
from roadflow.schema import READINGS_COLUMNS
from roadflow.sources.tables import load_table

STAT_COLUMNS = ["location_id", "datetime", "traffic_volume", "avg_speed_kmh", "occupancy_pct",
                "incident_flag", "weather_main", "road"]


def _current(spark: SparkSession, base_dir: str, columns=STAT_COLUMNS) -> DataFrame:
    return current_readings(load_table(spark, base_dir, "readings"), columns)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of current readings, sites and years; column count; time span."""
    return R.dataset_summary(_current(spark, base_dir, ["location_id", "datetime"]),
                             len(READINGS_COLUMNS))


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day profile of volume, speed and occupancy."""
    return R.hourly_traffic(_current(spark, base_dir))


def location_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site volume, speed, occupancy and incident summary."""
    return R.location_stats(_current(spark, base_dir), load_table(spark, base_dir, "sites"))


def weather_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and speed by weather class."""
    return R.weather_impact(_current(spark, base_dir))


def congestion_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday x hour heatmap of mean volume and occupancy."""
    return R.congestion_heatmap(_current(spark, base_dir))


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest hour of each weekday."""
    return R.peak_hours(_current(spark, base_dir))


def busiest_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest weekday-hour of the week."""
    return R.busiest_slot(R.peak_hours(_current(spark, base_dir)))


def site_peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest hour of each weekday at each site."""
    return R.site_peak_hours(_current(spark, base_dir))


def site_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly volume profile of each site."""
    return R.site_hour_profile(_current(spark, base_dir))


def road_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-road summary with share of all current readings."""
    return R.road_stats(_current(spark, base_dir))


def holiday_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic on each holiday relative to ordinary days."""
    return R.holiday_impact(_current(spark, base_dir), load_table(spark, base_dir, "holidays"))


def season_weather_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and speed by season and weather class."""
    return R.season_weather_impact(_current(spark, base_dir))


def congestion_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each site is in each congestion level."""
    return R.congestion_level_counts(_current(spark, base_dir), load_table(spark, base_dir, "sites"))


def incident_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed incident rate by hour and weather class."""
    return R.incident_rates(_current(spark, base_dir))


def demand_band_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site share of readings outside their expected demand band."""
    cols = ["location_id", "datetime", "traffic_volume", "weather_desc"]
    return R.demand_band_outliers(_current(spark, base_dir, cols),
                                  load_table(spark, base_dir, "sites"),
                                  load_table(spark, base_dir, "holidays"),
                                  load_table(spark, base_dir, "weather_conditions"))


def speed_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site departure of observed from expected speed."""
    cols = ["location_id", "datetime", "traffic_volume", "avg_speed_kmh", "weather_desc"]
    return R.speed_deviation(_current(spark, base_dir, cols), load_table(spark, base_dir, "sites"),
                             load_table(spark, base_dir, "weather_conditions"))


def site_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly volume per site and its change from the previous week."""
    return R.site_weekly_trend(_current(spark, base_dir, ["location_id", "datetime", "traffic_volume"]))


def incident_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed and volume in incident hours against other hours, per road."""
    return R.incident_impact(_current(spark, base_dir))


def stuck_sensor_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings whose non-zero volume repeats the two previous hours exactly."""
    return stuck_volume_hours(_current(spark, base_dir, ["location_id", "datetime", "traffic_volume"]))


def stuck_sensor_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of hours in which a detector repeats one non-zero volume, to schedule repairs."""
    return episodes.stuck_volume_runs(_current(spark, base_dir, ["location_id", "datetime", "traffic_volume"]))


def congestion_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's traffic jams, with their length and worst use of capacity."""
    return episodes.congestion_episodes(_current(spark, base_dir, ["location_id", "datetime", "traffic_volume"]),
                                        load_table(spark, base_dir, "sites"))


def annual_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average daily traffic per site and year, unbiased by missing hours."""
    return R.annual_daily_traffic(_current(spark, base_dir, ["location_id", "datetime", "traffic_volume"]))


def weather_delay_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume in the first hours of a weather class against steady hours."""
    return R.weather_delay_effect(_current(spark, base_dir, ["location_id", "datetime", "traffic_volume",
                                                             "weather_main"]))


def site_report(spark: SparkSession, base_dir: str, location_id: str | None = None) -> DataFrame:
    """Four reports on one site (default: that with the most readings) in reading order."""
    return R.site_report(_current(spark, base_dir), location_id)


def kpi_summary(spark: SparkSession, base_dir: str, comparison: DataFrame | None = None,
                analysis_engine: str = "Apache Spark", run_time: _dt.datetime | None = None) -> DataFrame:
    """Dashboard summary: totals, overall mean, busiest slot, lag-forest scores.

    ``comparison`` is a model comparison result (see ``models.evaluate``);
    without one the model columns are NULL.
    """
    current = _current(spark, base_dir)
    summary = R.dataset_summary(current, len(READINGS_COLUMNS))
    hourly = R.hourly_traffic(current)
    slot = R.busiest_slot(R.peak_hours(current))
    return R.kpi_summary(summary, hourly, slot, comparison, analysis_engine,
                         run_time or _dt.datetime.now())
