"""What a task holds and how often rows are shuffled doesn't grow with the table."""

import re

import numpy as np
import pyarrow as pa
import pytest
from roadflow.operators import episodes, spread
from roadflow.operators import quality as Q
from roadflow.plans import forecasting, history, quality
from roadflow.sources.csv import write_readings_csv
from roadflow.sources.tables import load_table


def _plan(df, kind: str = "executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), kind)().toString()


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 100)


def test_more_rows_go_to_more_partitions(spark, small_tasks):
    rows = spark.range(5)
    assert spread.spread(rows, 5, "id").rdd.getNumPartitions() == 8
    assert spread.spread(rows, 1001, "id").rdd.getNumPartitions() == 11


def test_feed_health_is_dealt_by_the_size_of_the_feed(spark, sf_tiny, small_tasks):
    parts = -(-load_table(spark, sf_tiny, "readings").count() // 100)
    assert re.search(rf"hashpartitioning\(location_id#\d+, datetime#\d+, {parts}\)",
                     _plan(quality.data_quality_report(spark, sf_tiny)))


def test_backtest_is_dealt_by_the_size_of_the_feed(spark, sf_tiny, small_tasks):
    parts = -(-load_table(spark, sf_tiny, "readings").count() // 100)
    assert re.search(rf"hashpartitioning\(location_id#\d+, {parts}\)", _plan(forecasting.monthly_backtest(spark, sf_tiny)))


def test_site_series_take_one_shuffle(spark, sf_tiny, small_tasks, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(history, "spread", lambda rows, size, *keys: dealt.append((size, keys)) or spread.spread(rows, size, *keys))
    _, series = history.export_ranked_sites(spark, sf_tiny, str(tmp_path))
    assert dealt == [(load_table(spark, sf_tiny, "readings").count(), ("location_id",))]
    files = series.selectExpr("location_id", "_metadata.file_path AS file").distinct()
    assert files.groupBy("location_id").count().where("count > 1").isEmpty()


def test_volumes_that_do_not_repeat_are_dropped_before_grouping(spark):
    current = spark.createDataFrame([], "location_id string, datetime timestamp_ntz, traffic_volume int")
    plan = _plan(episodes.stuck_volume_runs(current), "analyzed")
    below = plan[plan.index("Aggregate"):]
    assert below.index("Filter") < below.index("Window")


def test_versions_are_merged_in_one_shuffle(spark, sf_tiny):
    merged = Q.upserted(load_table(spark, sf_tiny, "readings").select(*Q.UPSERT_COLUMNS))
    assert _plan(merged).count("Exchange hashpartitioning") == 1


def test_csv_files_are_compressed(spark, tmp_path):
    write_readings_csv(spark.range(3), str(tmp_path / "ids"), columns=["id"])
    assert list((tmp_path / "ids").glob("*.csv.gz")) and not list((tmp_path / "ids").glob("*.csv"))
