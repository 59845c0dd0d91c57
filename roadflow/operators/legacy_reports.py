"""Hourly and weekday-peak reports of the legacy feed, as the old batch jobs printed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions.rounding import round_ratio_half_up


def hourly_average(parsed: DataFrame) -> DataFrame:
    """Per hour of day ('00'-'23'): mean volume to two places and line count."""
    return (parsed.groupBy(cal.hour_text(cal.hour_of("datetime")).alias("hour"))
            .agg(round_ratio_half_up(F.sum("traffic_volume"), F.count(F.lit(1)), 2).alias("avg_volume"),
                 F.count(F.lit(1)).alias("records")))


def weekday_peaks(parsed: DataFrame) -> DataFrame:
    """Per weekday with lines: the hour with the highest two-place mean (earliest on ties)."""
    cells = (parsed.groupBy(cal.weekday_of("datetime").alias("_dow"), cal.hour_of("datetime").alias("_hour"))
             .agg(round_ratio_half_up(F.sum("traffic_volume"), F.count(F.lit(1)), 2).alias("Avg_Traffic")))
    w = Window.partitionBy("_dow").orderBy(F.col("Avg_Traffic").desc(), F.col("_hour").asc())
    top = cells.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.select(cal.day_name(F.col("_dow")).alias("Weekday"),
                      F.concat(cal.hour_text(F.col("_hour")), F.lit(":00")).alias("Peak_Hour"),
                      "Avg_Traffic", "_dow")
