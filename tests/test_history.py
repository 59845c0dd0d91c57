"""Exports, learned profiles, day patterns and detector checks over the stored tables."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadflow.models import patterns, profiles
from roadflow.operators.current import current_readings
from roadflow.plans import forecasting
from roadflow.sources.tables import load_table


@pytest.fixture(scope="module")
def current(spark, sf_small):
    return current_readings(load_table(spark, sf_small, "readings")).cache()


def test_volume_forest_scores_the_legacy_feed(spark, sf_tiny):
    found = forecasting.score_legacy_feed(spark, sf_tiny).cache()
    usable = load_table(spark, sf_tiny, "readings").where("traffic_volume >= 0")
    least, most = usable.agg(F.min("traffic_volume"), F.max("traffic_volume")).first()
    assert found.count() == found.select("line_id").distinct().count() > 0
    assert found.where(~F.col("prediction").between(least, most) | (F.size("features") != 16)).isEmpty()
    assert found.where("exists(features, x -> x IS NULL) OR features[10] <> 0 OR features[11] <> 0").isEmpty()
    assert found.groupBy("features").agg(F.count_distinct("prediction").alias("n")).where("n > 1").isEmpty()


def test_backtest_learns_from_earlier_months_only(current):
    found = profiles.monthly_backtest(current).orderBy("month").collect()
    usable = current.where("traffic_volume >= 0")
    sizes = [r["count"] for r in usable.groupBy(F.trunc("datetime", "month").alias("m")).count().orderBy("m").collect()]
    assert [(r.train_rows, r.test_rows) for r in found] == [(sum(sizes[:i]), n) for i, n in enumerate(sizes) if i]
    assert sum(r.test_rows * r.rmse ** 2 for r in found) < sum(r.test_rows * r.baseline_rmse ** 2 for r in found)
    last = found[-1].month
    changed = current.withColumn("traffic_volume", F.when(F.col("datetime") < last, F.col("traffic_volume")).otherwise(7))
    assert [tuple(r)[:4] for r in profiles.monthly_backtest(changed).orderBy("month").collect()[:-1]] == [
        tuple(r)[:4] for r in found[:-1]]


def test_day_patterns_part_days_better_than_weekends(spark, current):
    found = patterns.day_patterns(current).cache()
    days = patterns.day_shapes(current).join(found, ["location_id", "day"]).toPandas()
    assert len(days) == found.count() and days["pattern"].nunique() == 6
    shapes = np.stack(days["shape"])
    centres = [shapes[days["pattern"] == p].mean(axis=0) for p in range(6)]
    away = np.stack([((shapes - c) ** 2).sum(axis=1) ** 0.5 for c in centres], axis=1)
    own = away[range(len(days)), days["pattern"]]
    assert abs(own - days["distance"]).max() < 1e-9 and (own > away.min(axis=1) + 1e-12).mean() <= 0.01
    assert list(days["pattern"].value_counts(sort=False).sort_index()) == sorted(days["pattern"].value_counts(), reverse=True)
    weekend = pd.to_datetime(days["day"]).dt.dayofweek >= 5
    two = sum(((shapes[w] - shapes[w].mean(axis=0)) ** 2).sum() for w in (weekend, ~weekend))
    assert (own ** 2).sum() < two
    assert patterns.day_patterns(current).exceptAll(found).isEmpty()
    assert patterns.day_patterns(current.limit(0)).isEmpty()
