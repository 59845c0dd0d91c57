"""Volume models made of means over sites, weekdays and hours, drawn towards wider means where readings are few."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.operators.joins import lookup_join
from roadflow.operators.predict import DEFAULT_DAY, DEFAULT_HOUR, DEFAULT_WEATHER, MIN_PREDICTION

#: How many readings a wider mean counts for.
PRIOR_READINGS = 2


def _slots(current: DataFrame) -> DataFrame:
    return (current.where(labels.is_usable_volume("traffic_volume"))
            .withColumns({"_volume": F.col("traffic_volume").cast("long"), "_day": cal.weekday_of("datetime"),
                          "_hour": cal.hour_of("datetime")}))


def learned_request_predictions(requests: DataFrame, train: DataFrame) -> DataFrame:
    """(request_id, prediction, congestion): the volume to expect at a site, learned from the readings ``train``.

    A prediction is the mean at the weekday and hour times the factor by which the
    weather class departs from such means. Missing hour, day or weather take
    their defaults and hours count modulo 24; an unknown day gets the hour's mean
    and an unknown class the factor 1. Predictions are whole and at least 50.
    """
    slots = (_slots(train).groupBy("_day", "_hour", labels.weather_class("weather_main").alias("_weather"))
             .agg(F.sum("_volume").alias("_sum"), F.count("*").alias("_n")))
    mean = F.sum("_sum") / F.sum("_n")
    overall = slots.agg(mean.alias("_overall"))
    by_hour = slots.groupBy("_hour").agg(mean.alias("_hour_mean"))
    by_slot = slots.groupBy("_day", "_hour").agg(mean.alias("_slot_mean"))
    factors = (slots.join(F.broadcast(by_slot), ["_day", "_hour"]).where(F.col("_weather").isNotNull())   # 168 rows
               .groupBy("_weather").agg(F.try_divide(F.sum("_sum"), F.sum(F.col("_n") * F.col("_slot_mean"))).alias("_factor")))
    asked = requests.select(
        "request_id", F.pmod(F.coalesce("hour", F.lit(DEFAULT_HOUR)), F.lit(24)).alias("_hour"),
        F.coalesce("day", F.lit(DEFAULT_DAY)).alias("_day"),
        labels.weather_class(F.coalesce("weather", F.lit(DEFAULT_WEATHER))).alias("_weather"))
    df = (lookup_join(asked, factors, "_weather").join(F.broadcast(by_slot), ["_day", "_hour"], "left")
          .join(F.broadcast(by_hour), "_hour", "left")
          .withColumn("_one", F.lit(1)).join(F.broadcast(overall.withColumn("_one", F.lit(1))), "_one", "left"))
    volume = F.coalesce("_slot_mean", "_hour_mean", "_overall", F.lit(0.0)) * F.coalesce("_factor", F.lit(1.0))
    prediction = F.greatest(F.lit(MIN_PREDICTION), F.round(volume).cast("int"))
    return df.select("request_id", prediction.alias("prediction"), labels.volume_class(prediction).alias("congestion"))


def monthly_backtest(current: DataFrame) -> DataFrame:
    """Scores of each month's usable volumes when predicted from earlier months only, one row a month.

    A prediction is the site's mean at that weekday and hour so far, drawn towards
    its overall mean times the usual share of that weekday and hour at all sites.
    The baseline is the site's mean so far, or that of all sites for a new one.
    The first month has nothing before it and is left out. All models come from
    running sums, so the readings are read and shuffled once, not once a month.
    """
    rows = _slots(current).withColumns({
        "month": F.trunc("datetime", "month"), "_month": F.year("datetime") * 12 + F.month("datetime")}).select(
        "location_id", "month", "_month", "_day", "_hour", "_volume")

    def earlier(*by: str):
        return Window.partitionBy(*by).orderBy("_month").rangeBetween(Window.unboundedPreceding, -1)

    totals = rows.groupBy("_month", "_day", "_hour").agg(F.sum("_volume").alias("_sum"), F.count("*").alias("_n"))
    slots = totals.select("_month", "_day", "_hour", (F.sum("_sum").over(earlier("_day", "_hour"))
                                                      / F.sum("_n").over(earlier("_day", "_hour"))).alias("_slot_mean"))
    months = (totals.groupBy("_month").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))      # a row a month
              .select("_month", F.sum("_n").over(earlier()).alias("train_rows"),
                      (F.sum("_sum").over(earlier()) / F.sum("_n").over(earlier())).alias("_mean"))
              .where(F.col("train_rows") > 0))
    site, cell = earlier("location_id"), earlier("location_id", "_day", "_hour")
    known = rows.withColumns({
        "_site_mean": F.sum("_volume").over(site) / F.count("_volume").over(site).cast("double"),
        "_cell_sum": F.coalesce(F.sum("_volume").over(cell), F.lit(0)), "_cell_n": F.count("_volume").over(cell)})
    # At most 168 rows a month.
    scored = known.join(F.broadcast(months), "_month").join(F.broadcast(slots), ["_month", "_day", "_hour"], "left")
    baseline = F.coalesce("_site_mean", "_mean")
    share = F.coalesce(F.try_divide("_slot_mean", "_mean"), F.lit(1.0))
    prediction = (F.col("_cell_sum") + PRIOR_READINGS * baseline * share) / (F.col("_cell_n") + PRIOR_READINGS)
    error, base_error = F.col("_volume") - prediction, F.col("_volume") - baseline
    return scored.groupBy("month", "train_rows").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(base_error * base_error)).alias("baseline_rmse"))
