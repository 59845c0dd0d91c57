"""Declared schemas of the input tables and of the enriched readings layout."""

from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("road", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("traffic_volume", T.IntegerType()),
    T.StructField("occupancy_pct", T.DoubleType()),
    T.StructField("avg_speed_kmh", T.DoubleType()),
    T.StructField("incident_flag", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_desc", T.StringType()),
    T.StructField("temp_celsius", T.DoubleType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("clouds_all", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

SITES_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("road", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("speed_limit", T.IntegerType()),
    T.StructField("installed_at", T.TimestampNTZType()),
])

LEGACY_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weather", T.StringType()),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("traffic_factor", T.DoubleType()),
])

WEATHER_CONDITIONS_SCHEMA = T.StructType([
    T.StructField("weather_desc", T.StringType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("clouds_all", T.IntegerType()),
    T.StructField("traffic_factor", T.DoubleType()),
])

HOUR_PROFILE_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("base_volume", T.IntegerType()),
])

FORECAST_FACTORS_SCHEMA = T.StructType([
    T.StructField("weather_main", T.StringType()),
    T.StructField("factor", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sites": SITES_SCHEMA,
    "legacy_lines": LEGACY_LINES_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "weather_conditions": WEATHER_CONDITIONS_SCHEMA,
    "hour_profile": HOUR_PROFILE_SCHEMA,
    "forecast_factors": FORECAST_FACTORS_SCHEMA,
}

# The enriched readings layout: 37 columns in this fixed order.
ENRICHED_COLUMNS = [
    "datetime", "location_id", "location_name", "latitude", "longitude",
    "traffic_volume", "capacity", "occupancy_pct", "avg_speed_kmh",
    "congestion_level", "congestion_index", "holiday", "holiday_name",
    "hour", "day_of_week", "day_name", "month", "month_name", "year",
    "week_of_year", "is_weekend", "is_peak_hour", "is_night", "season",
    "weather_main", "weather_desc", "temp_kelvin", "temp_celsius", "rain_1h",
    "snow_1h", "clouds_all", "humidity", "wind_speed", "weather_factor",
    "incident_flag", "lanes", "speed_limit",
]

# Lane capacity in vehicles per hour, used for site capacity.
LANE_CAPACITY = 1800
