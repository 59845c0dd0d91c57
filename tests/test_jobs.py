"""Whole jobs over the stored tables: what must hold for results that plain SQL can't state."""

import json
import threading

import pytest
from pyspark.sql import functions as F

from roadflow.operators.current import current_readings
from roadflow.plans import enrichment, forecasting, reports
from roadflow.schema import ENRICHED_COLUMNS
from roadflow.sources.tables import load_table


@pytest.fixture(scope="module")
def current(spark, sf_tiny):
    return current_readings(load_table(spark, sf_tiny, "readings"))


def test_enriched_readings_survive_the_csv_export(spark, sf_tiny, current, tmp_path):
    enriched = enrichment.enrich_readings(spark, sf_tiny)
    exported = enrichment.export_readings_csv_to(spark, sf_tiny, str(tmp_path / "csv"))
    assert enriched.columns == exported.columns == ENRICHED_COLUMNS
    keys = ["location_id", "datetime"]
    assert enriched.select(keys).exceptAll(current.select(keys)).isEmpty()
    assert exported.exceptAll(enriched).isEmpty() and exported.count() == enriched.count()


def test_batch_run_saves_what_is_served(spark, sf_tiny, current):
    saved = {r.report: r.records for r in forecasting.traffic_report_run(spark, sf_tiny).collect()}
    assert set(saved) == set(forecasting.STANDARD_REPORTS)
    served = {r.report: json.loads(r.content) for r in forecasting.load_saved_reports(spark, sf_tiny).collect()}
    assert {name: len(rows) for name, rows in served.items()} == {name: saved[name] for name in served}
    hourly = {r.hour: r.avg_traffic for r in reports.hourly_traffic(spark, sf_tiny).collect()}
    assert {r["hour"]: r["avg_traffic"] for r in served["hourly_traffic"]} == hourly
    metrics = served["model_metrics"][0]
    assert metrics["total_rows"] == current.count() and 0 < metrics["r2"] < 1
    assert sum(f["importance"] for f in metrics["feature_importances"]) == pytest.approx(1, abs=1e-3)  # each is rounded


def test_summary_takes_model_scores_from_the_saved_comparison(spark, sf_tiny, current):
    scores = spark.createDataFrame([("rf", 10, 123.456, 1.0, 0.98765), ("dnn", 10, 1.0, 1.0, 0.5)],
                                   forecasting.COMPARISON_SCHEMA)
    forecasting._saved(scores, forecasting.report_dir_for(spark, sf_tiny), "model_comparison")
    row, = forecasting.kpi_summary(spark, sf_tiny).collect()
    assert (row.total_records, row.model_r2, row.model_rmse) == (current.count(), 0.9877, 123.46)
    busiest = reports.busiest_slot(spark, sf_tiny).first()
    assert row.peak_hour == busiest.peak_hour and row.peak_volume == busiest.peak_volume


def test_anomalies_lie_above_their_sites_threshold(spark, sf_tiny):
    found = forecasting.autoencoder_anomalies(spark, sf_tiny).groupBy("location_id").agg(
        F.count("*").alias("n"), F.count_if("anomaly").alias("flagged"),
        F.max(F.when(~F.col("anomaly"), F.col("error") - F.col("threshold"))).alias("over")).collect()
    assert found and all(r.over <= 0 and r.flagged <= 0.05 * r.n + 1 for r in found)


def test_dense_forecasts_cover_every_test_hour_once(spark, sf_tiny):
    rows = forecasting.dense_rows(spark, sf_tiny)
    found = forecasting.network_forecasts(rows, forecasting.fit_dense(rows, epochs=2))
    keys = ["location_id", "datetime"]
    expected = rows.where("split = 'test'").select(keys)
    assert found.count() == expected.count() and found.select(keys).exceptAll(expected).isEmpty()


def test_compared_models_are_fitted_side_by_side(spark, tmp_path, monkeypatch):
    together = threading.Barrier(3, timeout=60)

    def job(error):
        def forecast(session, base_dir):
            together.wait()
            return session.range(10).select(F.lit("S").alias("location_id"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("datetime"),
                                            F.col("id").cast("int").alias("label"), (F.col("id") + error).alias("prediction"))
        return forecast

    for error, name in enumerate(["lag_forest_forecast", "dense_forecaster", "lstm_predictions"]):
        monkeypatch.setattr(forecasting, name, job(float(error)))
    found = {r.model: (r.test_rows, r.mae) for r in forecasting.model_comparison(spark, str(tmp_path)).collect()}
    assert found == {"rf": (10, 0.0), "dnn": (10, 1.0), "lstm": (10, 2.0)}


def test_anomalies_are_flagged_without_moving_their_rows(spark, sf_tiny, capsys):
    found = forecasting.autoencoder_anomalies(spark, sf_tiny)
    found.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert found.where("anomaly <> (error > threshold) OR threshold IS NULL").count() == 0
