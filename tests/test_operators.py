"""Operators on small frames the tests build, including odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F
from roadflow.operators import reports as R
from roadflow.operators import timeseries as TS
from roadflow.operators.current import current_readings
from roadflow.sources import legacy

T0 = dt.datetime(2021, 3, 1, 0, 0)


def hours(n, start=T0):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def test_current_version_is_latest_load_then_larger_id(spark):
    rows = [(1, "A", T0, 10, T0), (2, "A", T0, 20, T0 + dt.timedelta(days=1)),
            (3, "A", T0, 30, T0 + dt.timedelta(days=1)), (3, "A", T0, 30, T0 + dt.timedelta(days=1)),
            (4, None, T0, 40, T0), (5, "A", None, 50, T0)]
    df = spark.createDataFrame(rows, "reading_id long, location_id string, datetime timestamp_ntz, "
                                     "traffic_volume int, loaded_at timestamp_ntz")
    got = current_readings(df).collect()
    assert [(r.reading_id, r.traffic_volume) for r in got] == [(3, 30)]


def test_heatmap_rounds_before_labelling(spark):
    rows = [("A", T0, v) for v in (2000, 2000, 2001, 2001, 2000)]
    df = spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, traffic_volume int")
    df = df.withColumn("occupancy_pct", F.lit(None).cast("double"))
    row = R.congestion_heatmap(df).first()
    assert (row.avg_traffic, row.congestion, row.avg_occ) == (2000.0, "Low", None)


def test_peak_hour_ties_go_to_the_earliest_hour(spark):
    day = dt.datetime(2021, 3, 1)
    rows = [("A", day.replace(hour=7), v) for v in (10001, 9999, 10003)]   # mean 10001.0
    rows += [("B", day.replace(hour=9), v) for v in (10004, 10000, 9999, 10001, 10001)]  # mean 10001.0
    df = spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, traffic_volume int")
    row = R.peak_hours(df).first()
    assert (row.day_of_week, row.hour, row.avg_traffic) == (0, 7, 10001.0)


def test_rolling_means_example(spark):
    df = spark.createDataFrame([("A", t, v) for t, v in zip(hours(4), [10, 20, 30, 40])],
                               "location_id string, datetime timestamp_ntz, traffic_volume int")
    rows = sorted(TS.rolling_means(df, (3,)).collect(), key=lambda r: r.datetime)
    assert [r.rolling_mean_3 for r in rows] == [None, None, 20.0, 30.0]
    assert [r.prior_mean_3 for r in rows] == [None, None, None, 20.0]


def test_hour_offsets_match_brute_force_across_bucket_edges(spark):
    rng = random.Random(7)
    rows = []
    for site in ["A", "B"]:
        for t in hours(400):
            if rng.random() < 0.8:
                rows.append((site, t, rng.randint(-5, 500) if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, v int")
    got = TS.with_hour_offsets(df, ["v"], [1, 3, 24], bucket_hours=48).collect()
    lookup = {(s, t): v for s, t, v in rows}
    for r in got:
        for k in (1, 3, 24):
            assert r[f"v__{k}"] == lookup.get((r.location_id, r.datetime - dt.timedelta(hours=k)))
    assert len(got) == len(rows)


def test_lags_count_hours_not_rows(spark):
    ts = [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)]
    df = spark.createDataFrame([("A", t, 10 * (i + 1)) for i, t in enumerate(ts)],
                               "location_id string, datetime timestamp_ntz, traffic_volume int")
    rows = sorted(TS.lag_features(df, (1, 2)).collect(), key=lambda r: r.datetime)
    assert [(r.lag_1, r.lag_2) for r in rows] == [(None, None), (10, None), (None, 20)]


def test_sequence_windows_and_split_of_thirty_hours(spark):
    rows = [("A", t, 100 + i, 1.0, 0.0, 50) for i, t in enumerate(hours(30))]
    df = spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, traffic_volume int, "
                                     "temp_celsius double, rain_1h double, clouds_all int")
    windows = TS.sequence_windows(df).orderBy("datetime").collect()
    assert len(windows) == 6
    assert windows[0].label == 124 and windows[0].window[0][0] == 100.0 and windows[0].window[-1][0] == 123.0
    split = TS.chronological_split(df.select("location_id", "datetime"), bucket_hours=7).collect()
    train = sorted(r.datetime for r in split if r.split == "train")
    test = sorted(r.datetime for r in split if r.split == "test")
    assert len(train) == 24 and len(test) == 6 and max(train) < min(test)


def test_minmax_scaling_and_constant_columns(spark):
    rows = [("A", T0, "train", 10, 5), ("A", T0 + dt.timedelta(hours=1), "train", 30, 5),
            ("A", T0 + dt.timedelta(hours=2), "test", 40, 5)]
    df = spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, split string, x int, label int")
    got = sorted(TS.minmax_scale(df, ["x"]).collect(), key=lambda r: r.datetime)
    assert [r.features[0] for r in got] == [0.0, 1.0, 1.5]
    assert [r.label_scaled for r in got] == [0.0, 0.0, 0.0]


def test_legacy_parser_keeps_only_valid_lines(spark):
    # Lines made up for the test: header, short row, decimal, empty and n/a volumes,
    # an impossible date, a bare date, a quoted comma before field 8, and a valid row.
    header = "timestamp,station,direction,lanes,temp_c,rain_mm,snow_mm,cloud_pct,volume,conditions"
    lines = [header,
             "2018-01-01 10:00:00,S1,N,3,1.0,0,0,20",
             "2018-01-01 11:00:00,S1,N,3,1.0,0,0,20,51.3,clear",
             "2018-01-01 12:00:00,S1,N,3,1.0,0,0,20,,clear",
             "2018-01-01 13:00:00,S1,N,3,1.0,0,0,20,n/a,clear",
             "2018-02-31 10:00:00,S1,N,3,1.0,0,0,20,100,clear",
             "2018-01-02,S1,N,3,1.0,0,0,20,100,clear",
             '2018-01-03 08:00:00,"S1, east",N,3,1.0,0,0,20, 742 ,"rain, light"',
             "2018-01-03 09:00:00,S1,N,3,1.0,0,0,20,-7,clear,extra,fields"]
    df = spark.createDataFrame([(i + 1, "f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    kept = {r.line_id: (r.datetime, r.traffic_volume) for r in legacy.parsed_rows(df).collect()}
    assert kept == {8: (dt.datetime(2018, 1, 3, 8), 742), 9: (dt.datetime(2018, 1, 3, 9), -7)}
    reasons = {r.line_id: r.reason for r in legacy.rejected_lines(df).collect()}
    assert reasons == {2: "short_row", 3: "bad_volume", 4: "bad_volume", 5: "bad_volume", 6: "bad_time",
                       7: "bad_time"}


def test_selection_helpers(spark):
    from roadflow.functions.calendar import parse_datetime
    from roadflow.operators import select as S

    df = spark.createDataFrame([("A", 1.0, None), ("B", None, 2.0)], "location_id string, a double, b double")
    assert S.filter_location(df, "A").count() == 1
    projected = S.select_features(df, ["b", "missing", "a"]).collect()
    assert projected[0] == (None, 0, 1.0)
    assert S.drop_incomplete(df, ["a"]).count() == 1
    arrays = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 2.0, 6.0])], "x array<double>, r array<double>")
    assert arrays.select(S.reconstruction_error(F.col("x"), F.col("r"))).first()[0] == 3.0
    texts = spark.createDataFrame([("2018-02-28 10:00:00",), ("2018-02-31 10:00:00",), ("2018-02-28",),
                                   ("2018-02-28T10:00:00",)], "t string")
    got = [r[0] for r in texts.select(parse_datetime("t")).collect()]
    assert got == [dt.datetime(2018, 2, 28, 10), None, None, None]
