"""The readings' whole history: both feeds in one table, and how monthly totals were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import labels
from roadflow.operators.current import current_readings
from roadflow.sources import legacy

COMBINED_COLUMNS = ["location_id", "datetime", "source", "traffic_volume", "weather_desc", "temp_celsius",
                    "rain_1h", "snow_1h", "clouds_all"]


def combined_history(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row for each site and hour of either feed; current readings win over legacy lines.

    ``stations`` are the legacy feed's ``station_rows``; those without a station
    are left out, and of several for one hour the last line counts.
    """
    measured = ["temp_celsius", "rain_1h", "snow_1h"]
    new = readings.withColumns({"source": F.lit("current"), "traffic_volume": F.col("traffic_volume").cast("long")})
    old = stations.where("location_id <> ''").withColumns({
        "source": F.lit("legacy"), "weather_desc": F.nullif("weather_desc", F.lit("")),
        "clouds_all": legacy.whole_number(F.col("clouds_all")),
        **{c: legacy.number(F.col(c)) for c in measured},
        # Older than any reading, and the later line is the newer version.
        "loaded_at": F.lit(None).cast("timestamp_ntz"), "reading_id": F.col("line_id")})
    columns = [*COMBINED_COLUMNS, "loaded_at", "reading_id"]
    return current_readings(new.select(*columns).unionByName(old.select(*columns)), COMBINED_COLUMNS)


def monthly_total_revisions(readings: DataFrame) -> DataFrame:
    """Each site's monthly volume as known at the end of each month in which rows for it arrived.

    Only the last version that a reading has in an arrival month can stand at its
    end, so each such version adds its difference from the one before it.
    """
    rows = (readings.withColumn("arrival_month", F.trunc("loaded_at", "month"))
            .groupBy("location_id", "datetime", "arrival_month")
            .agg(F.max_by("traffic_volume", F.struct("loaded_at", "reading_id")).alias("_volume"))
            .withColumn("_volume", F.coalesce(labels.usable_volume("_volume"), F.lit(0)).cast("long")))
    versions = Window.partitionBy("location_id", "datetime").orderBy("arrival_month")
    before = F.lag("_volume").over(versions)
    known = Window.partitionBy("location_id", "month").orderBy("arrival_month")
    return (rows.withColumns({"_new": before.isNull().cast("long"), "_more": F.col("_volume") - F.coalesce(before, F.lit(0)),
                              "month": F.trunc("datetime", "month")})
            .groupBy("location_id", "month", "arrival_month").agg(F.sum("_new").alias("_new"), F.sum("_more").alias("_more"))
            .select("location_id", "month", "arrival_month", F.sum("_new").over(known).alias("readings"),
                    F.sum("_more").over(known).alias("total_volume"),
                    F.when(F.row_number().over(known) > 1, F.col("_more")).alias("change")))
