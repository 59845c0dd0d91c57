"""Small worked cases for the column functions and row-level operators."""

import datetime as dt

from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.functions.rounding import mean_half_up, round_ratio_half_up
from roadflow.operators import enrich as E
from roadflow.operators import predict as P


def test_calendar_of_a_sunday_in_iso_week_53(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 10),)], "datetime timestamp_ntz")
    row = E.with_calendar(df).first()
    assert (row.day_of_week, row.day_name, row.year, row.week_of_year, row.month_name) == \
        (6, "Sunday", 2021, 53, "January")


def test_clock_change_hour_is_kept_in_a_daylight_saving_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 0),)], "datetime timestamp_ntz")
        row = df.select(cal.hour_of("datetime").alias("h"), cal.truncate_to_hour("datetime").alias("t"),
                        cal.epoch_seconds("datetime").alias("s")).first()
        assert row.h == 2
        assert row.t == dt.datetime(2020, 3, 8, 2, 0)
        assert row.s == int(dt.datetime(2020, 3, 8, 2, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_time_flags(spark):
    hours = [5, 6, 9, 10, 18, 22]
    df = spark.createDataFrame([(dt.datetime(2021, 6, 7, h),) for h in hours], "datetime timestamp_ntz")
    rows = sorted(E.with_time_flags(df).collect(), key=lambda r: r.datetime)
    assert [r.is_peak_hour for r in rows] == [0, 1, 1, 0, 1, 0]
    assert [r.is_night for r in rows] == [1, 0, 0, 0, 0, 1]
    assert {r.season for r in rows} == {"Summer"}


def test_congestion_levels_at_their_bounds(spark):
    vols = [900, 901, 1800, 2700, 3240, 3241]
    df = spark.createDataFrame([(v, 3600) for v in vols] + [(None, 3600), (100, 0)],
                               "traffic_volume int, capacity int")
    rows = E.with_utilisation(df).collect()
    levels = {r.traffic_volume: r.congestion_level for r in rows if r.capacity == 3600}
    assert [levels[v] for v in vols] == ["Free Flow", "Low", "Low", "Medium", "High", "Severe"]
    assert levels[None] is None
    assert [r.congestion_level for r in rows if r.capacity == 0] == [None]


def test_volume_classes(spark):
    df = spark.createDataFrame([(2000,), (2001,), (4500,), (4501,), (None,), (-1,)], "v int")
    got = [r.c for r in df.select(labels.volume_class(F.col("v")).alias("c")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", None, "Low"]


def test_speed_estimate_example(spark):
    df = spark.createDataFrame([(3600, 4, 65, 1.0, 50.0)],
                               "traffic_volume int, lanes int, speed_limit int, weather_factor double, "
                               "avg_speed_kmh double")
    row = E.with_speed_estimate(df).first()
    assert row.speed_estimate == 52.0
    assert row.speed_gap == -2.0


def test_incident_risk_examples(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 4, 8), "Snow", 6480, 4),
                                (dt.datetime(2021, 1, 4, 6), "Clear", 6120, 4),
                                (dt.datetime(2021, 1, 4, 6), None, None, None)],
                               "datetime timestamp_ntz, weather_main string, traffic_volume int, lanes int")
    risks = [round(r.risk, 6) for r in E.with_incident_risk(df).collect()]
    assert risks == [0.096, 0.008, 0.008]


PROFILE = [312, 198, 145, 122, 180, 620, 4100, 5800, 6200, 3800, 2900, 2700, 3100, 2900, 3200, 4800,
           6100, 6400, 5200, 3800, 2600, 1900, 1200, 680]
FACTORS = [("Clear", 1.0), ("Clouds", 0.97), ("Mist", 0.93), ("Rain", 0.88), ("Drizzle", 0.91),
           ("Snow", 0.72), ("Fog", 0.65)]


def test_request_scoring_examples(spark):
    requests = spark.createDataFrame([(1, 8, 2, "Clear"), (2, 8, 6, "Snow"), (3, 3, 6, "Fog"),
                                      (4, -1, 2, "Haze"), (5, None, None, None)],
                                     "request_id long, hour int, day int, weather string")
    profile = spark.createDataFrame(list(enumerate(PROFILE)), "hour int, base_volume int")
    factors = spark.createDataFrame(FACTORS, "weather_main string, factor double")
    got = {r.request_id: (r.prediction, r.congestion)
           for r in P.predict_requests(requests, profile, factors).collect()}
    assert got == {1: (6200, "High"), 2: (2232, "Medium"), 3: (50, "Low"), 4: (680, "Low"),
                   5: (6200, "High")}


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(20004, 10), (15, 10), (-15, 10), (1, 3), (0, 0)], "s long, n long")
    got = [r.x for r in df.select(round_ratio_half_up(F.col("s"), F.col("n"), 1).alias("x")).collect()]
    assert got == [2000.4, 1.5, -1.5, 0.3, None]
    whole = [r.x for r in df.select(round_ratio_half_up(F.col("s"), F.col("n"), 0).alias("x")).collect()]
    assert whole[0] == 2000.0 and whole[1] == 2.0 and whole[2] == -2.0


def test_decimal_mean_is_exact(spark):
    df = spark.createDataFrame([(1.005,), (1.005,)], "x double")
    assert df.agg(mean_half_up("x", 2).alias("m")).first().m == 1.01
