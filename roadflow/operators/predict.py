"""Batch scoring of volume prediction requests from an hourly profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.operators.joins import lookup_join

DEFAULT_HOUR = 8
DEFAULT_DAY = 2
DEFAULT_WEATHER = "Clear"
# Day numbers whose base volume is halved, and the floor of every prediction.
HALVED_DAYS = (6, 7)
WEEKEND_FACTOR = 0.5
MIN_PREDICTION = 50


def predict_requests(requests: DataFrame, profile: DataFrame, factors: DataFrame,
                     halved_days=HALVED_DAYS) -> DataFrame:
    """(request_id, prediction, congestion) for every request.

    Missing hour, day or weather take their defaults. The base volume is the
    profile at hour mod 24 (non-negative remainder), halved and truncated on
    ``halved_days``, then multiplied by the weather factor (exact match, 1.0
    when unknown) and truncated; predictions are at least 50.
    """
    req = (requests
           .withColumn("_hour", F.pmod(F.coalesce(F.col("hour"), F.lit(DEFAULT_HOUR)), F.lit(24)))
           .withColumn("_day", F.coalesce(F.col("day"), F.lit(DEFAULT_DAY)))
           .withColumn("_weather", F.coalesce(F.col("weather"), F.lit(DEFAULT_WEATHER))))
    prof = profile.select(F.col("hour").alias("_hour"), F.col("base_volume").alias("_base"))
    fac = factors.select(F.col("weather_main").alias("_weather"), F.col("factor").alias("_factor"))
    df = lookup_join(lookup_join(req, prof, "_hour", "left"), fac, "_weather", "left")
    base = F.col("_base").cast("double")
    base = F.when(F.col("_day").isin(*halved_days), F.floor(base * F.lit(WEEKEND_FACTOR))).otherwise(base)
    base = F.floor(base.cast("double") * F.coalesce(F.col("_factor"), F.lit(1.0)))
    prediction = F.greatest(F.lit(MIN_PREDICTION).cast("long"), base.cast("long")).cast("int")
    return df.select("request_id", prediction.alias("prediction"),
                     labels.volume_class(prediction).alias("congestion"))


def next_day_forecast(current: DataFrame, hours: int = 24) -> DataFrame:
    """Each site's expected volume in the ``hours`` after its latest reading.

    A forecast is the site's mean at that weekday and hour, drawn towards its mean
    at that hour of any day, and that towards its overall mean, by one reading's
    weight each. So hours with few readings or none have a forecast too.
    """
    volume = labels.usable_volume(F.col("traffic_volume"))
    slots = (current.groupBy("location_id", cal.weekday_of("datetime").alias("_day"), cal.hour_of("datetime").alias("_hour"))
             .agg(F.sum(volume).alias("_sum"), F.count(volume).alias("_n"), F.max("datetime").alias("_last")))
    by_hour = slots.groupBy("location_id", "_hour").agg(F.sum("_sum").alias("_hour_sum"), F.sum("_n").alias("_hour_n"))
    sites = (slots.groupBy("location_id")
             .agg((F.sum("_sum") / F.sum("_n")).alias("_mean"), F.max("_last").alias("_last"))
             .where(F.col("_mean").isNotNull()))
    ahead = (sites.withColumn("hours_ahead", F.explode(F.sequence(F.lit(1), F.lit(hours))))
             .withColumn("datetime", F.col("_last") + F.make_dt_interval(hours=F.col("hours_ahead"))).drop("_last")
             .withColumn("_day", cal.weekday_of("datetime")).withColumn("_hour", cal.hour_of("datetime")))
    zero = F.lit(0)
    hourly = (F.coalesce("_hour_sum", zero) + F.col("_mean")) / (F.coalesce("_hour_n", zero) + 1)
    return (ahead.join(by_hour, ["location_id", "_hour"], "left")
            .join(slots.drop("_last"), ["location_id", "_day", "_hour"], "left")
            .select("location_id", "hours_ahead", "datetime",
                    ((F.coalesce("_sum", zero) + hourly) / (F.coalesce("_n", zero) + 1)).alias("prediction")))
