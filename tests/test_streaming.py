"""Streams give the result of the whole feed, whatever the order of its files and wherever they stop."""

import pytest
from pyspark.sql import functions as F

from roadflow.operators import quality as Q
from roadflow.plans import reports
from roadflow.schema import READINGS_COLUMNS
from roadflow.sources.tables import load_table
from roadflow.streaming import jobs


@pytest.fixture(scope="module")
def batches(spark, odd_dir):
    """The feed in three parts that overlap, dealt without regard to when rows were loaded."""
    readings = load_table(spark, odd_dir, "readings")
    part = F.pmod(F.xxhash64("reading_id", "loaded_at"), F.lit(4))
    return [readings.where(part.isin(*parts)) for parts in ([3, 1], [0, 1], [2])]


def test_any_order_of_batches_gives_the_curated_readings(spark, odd_dir, batches, tmp_path):
    sites, table = load_table(spark, odd_dir, "sites"), str(tmp_path / "table")
    for batch in [*batches, batches[0]]:
        jobs.upsert_batch(batch, sites, table)
    expected = Q.curate(load_table(spark, odd_dir, "readings"), sites)
    found = jobs.current_table(spark, table)
    assert found.columns == READINGS_COLUMNS
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_a_restarted_stream_equals_the_report_over_the_table(spark, odd_dir, batches, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(landing)
        jobs.start_hourly_profile(spark, landing, table, checkpoint)
    found = jobs.hourly_profile(spark, table).collect()
    assert sorted(found) == sorted(reports.hourly_traffic(spark, odd_dir).select(*found[0].__fields__).collect())


def test_an_earlier_alert_that_arrives_later_wins(spark, tmp_path):
    sites = spark.createDataFrame([("A", 1), ("B", 0)], "location_id string, lanes int")
    table = str(tmp_path / "alerts")
    assert jobs.congestion_alerts(spark, table).count() == 0

    def arrive(*rows):
        batch = spark.createDataFrame(rows, "location_id string, datetime string, loaded_at string, "
                                            "reading_id bigint, traffic_volume int")
        jobs.alert_batch(batch.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("datetime", "loaded_at")}),
                         sites, table)

    hour = "2021-05-01 08:00:00"
    arrive(("A", hour, "2021-05-02 00:00:00", 7, 1800), ("B", hour, "2021-05-02 00:00:00", 8, 1800))
    arrive(("A", hour, "2021-05-01 09:00:00", 3, 1700), ("A", hour, "2021-05-01 09:00:00", 2, 900))
    arrive(("A", hour, "2021-05-03 00:00:00", 9, 10))
    arrive(("A", None, "2021-05-03 00:00:00", 10, 1800))
    found = {r.datetime and str(r.datetime): (str(r.first_alert_at), r.reading_id)
             for r in jobs.congestion_alerts(spark, table).collect()}
    assert found == {hour: ("2021-05-01 09:00:00", 3), None: ("2021-05-03 00:00:00", 10)}


def test_silences_open_and_close_whatever_the_order_of_batches(spark, tmp_path):
    table = str(tmp_path / "silent")
    assert jobs.silent_sites(spark, table).isEmpty()

    def arrive(batch_id, *rows):
        batch = spark.createDataFrame(rows, "location_id string, loaded_at string")
        jobs.arrivals_batch(batch.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")), batch_id, table)
        return sorted((r.location_id, str(r.silent_since), r.resumed_at and str(r.resumed_at))
                      for r in jobs.silent_sites(spark, table).collect())

    assert arrive(0, ("A", "2021-05-01 00:00:00"), ("B", "2021-05-02 00:00:00")) == []      # exactly a day
    still = arrive(1, ("B", "2021-05-02 00:00:01"), ("B", "2021-05-02 00:00:01"))
    assert still == [("A", "2021-05-01 00:00:00", None)]
    resumed = [("A", "2021-05-01 00:00:00", "2021-05-03 00:00:00")]
    for _ in range(2):      # the second time as after a stop
        assert arrive(2, ("A", "2021-05-03 00:00:00"), ("B", "2021-05-03 00:00:00")) == resumed
    assert arrive(3, ("A", "2021-05-02 00:00:00")) == []        # a file that came late
