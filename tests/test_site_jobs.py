"""Runs, reports and forecasts of single sites."""

import datetime as dt

from pyspark.sql import functions as F

from roadflow.operators import episodes, predict, quality
from roadflow.operators import reports as R
from roadflow.operators.current import current_readings
from roadflow.plans import reports
from roadflow.sources.tables import load_table

START = dt.datetime(2021, 12, 31, 20)


def _hours(spark, volumes, step=1):
    rows = [("A", START + dt.timedelta(hours=i * step), v, START, i) for i, v in enumerate(volumes)]
    return spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, traffic_volume int, "
                                       "loaded_at timestamp_ntz, reading_id long")


def test_stuck_runs_end_at_zero_and_cross_years(spark):
    found = episodes.stuck_volume_runs(_hours(spark, [5, 7, 7, 7, 0, 0, 7, 7, None, 7])).orderBy("run_start").collect()
    assert [(r.run_start, r.hours, r.traffic_volume) for r in found] == [
        (START + dt.timedelta(hours=1), 3, 7), (START + dt.timedelta(hours=6), 2, 7)]


def test_gaps_take_the_mean_of_neighbouring_weeks(spark):
    rows = _hours(spark, [100, None, -1, 160], step=7 * 24).where("traffic_volume IS NOT NULL")
    filled = quality.fill_missing_volumes(rows)
    weekly = filled.where(F.col("source") != "none").orderBy("datetime").collect()
    assert [(r.volume, r.source) for r in weekly] == [
        (100, "observed"), (130, "estimated"), (130, "estimated"), (160, "observed")]
    assert filled.count() == 3 * 7 * 24 + 1


def test_constant_traffic_gives_its_daily_total_whatever_is_missing(spark):
    hours = _hours(spark, [10] * (24 * 60)).where("pmod(reading_id, 29) <> 0")
    found = R.annual_daily_traffic(hours).collect()
    assert [(r.year, r.months, round(r.aadt, 9)) for r in found] == [(2022, 2, 240.0)]


def test_site_report_takes_one_site_in_reading_order(spark, sf_tiny):
    found = reports.site_report(spark, sf_tiny).collect()
    site = found[0].location_id
    own = load_table(spark, sf_tiny, "readings").where(F.col("location_id") == site)
    peaks = R.peak_hours(current_readings(own)).orderBy("day_of_week").collect()
    assert [(r.label, r.hour, r.avg_traffic) for r in found if r.report == "peaks"] == [
        (p.day_name, p.hour, p.avg_traffic) for p in peaks]
    assert set(found) == set(reports.site_report(spark, sf_tiny, site).collect())
    assert {r.label for r in found if r.report == "hourly"} >= {"07:00", "18:00"}
    assert reports.site_report(spark, sf_tiny, "no such site").count() == 0


def test_next_day_forecast_beats_each_sites_mean(spark, sf_small):
    current = current_readings(load_table(spark, sf_small, "readings"), ["location_id", "datetime", "traffic_volume"])
    last = current.groupBy("location_id").agg(F.max("datetime").alias("last"))
    parted = current.join(last, "location_id").withColumn("held", F.expr("datetime > last - INTERVAL 24 HOURS"))
    known = parted.where(~F.col("held")).drop("held", "last")
    forecast = predict.next_day_forecast(known)
    assert forecast.where("prediction IS NULL OR prediction < 0").count() == 0
    assert forecast.count() == 24 * known.where("traffic_volume >= 0").select("location_id").distinct().count()
    means = known.where("traffic_volume >= 0").groupBy("location_id").agg(F.avg("traffic_volume").alias("mean"))
    error = (parted.where("held AND traffic_volume >= 0").join(forecast, ["location_id", "datetime"])
             .join(means, "location_id")
             .agg(F.sum(F.expr("power(traffic_volume - prediction, 2)")).alias("ours"),
                  F.sum(F.expr("power(traffic_volume - mean, 2)")).alias("base")).first())
    assert error.ours < error.base
