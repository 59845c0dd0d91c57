"""Model jobs: request scoring, the volume forest, the lag forest and report runs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions import labels
from roadflow.llm.storage import stored
from roadflow.models import evaluate as EV
from roadflow.models import features as MF
from roadflow.models import deep_forest, forest, neural, patterns, profiles, sequences
from roadflow.operators import baselines as B
from roadflow.operators import predict as P
from roadflow.operators import reports as R
from roadflow.operators import timeseries as TS
from roadflow.operators.current import current_readings
from roadflow.operators.joins import lookup_join
from roadflow.operators.spread import spread
from roadflow.schema import READINGS_COLUMNS
from roadflow.session import new_work_dir, shared_dir
from roadflow.sources import legacy
from roadflow.sources import reports as io
from roadflow.sources.tables import load_table

VOLUME_FOREST_TREES = 50
VOLUME_FOREST_DEPTH = 8
LAG_FOREST_TREES = 400
LAG_FOREST_DEPTH = 20
SEED = 42


def report_dir_for(spark: SparkSession, base_dir: str) -> str:
    """The folder where jobs over ``base_dir`` save their reports (under the shared folder)."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/reports/{digest}"


def batch_predict_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile-based volume predictions with a congestion label for every request."""
    return P.predict_requests(load_table(spark, base_dir, "forecast_requests"),
                              load_table(spark, base_dir, "hour_profile"),
                              load_table(spark, base_dir, "forecast_factors"))


def learned_request_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume predictions for every request, learned from the train side of the readings."""
    current = current_readings(load_table(spark, base_dir, "readings"),
                               ["location_id", "datetime", "traffic_volume", "weather_main"])
    return profiles.learned_request_predictions(load_table(spark, base_dir, "forecast_requests"),
                                                MF.random_split(current, seed=SEED).where("split = 'train'"))


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month forecast from earlier months only, with its scores against a plain mean.

    Readings are dealt by site at once: all sums of a site are worked out where its current versions are found.
    """
    readings = load_table(spark, base_dir, "readings")
    return profiles.monthly_backtest(current_readings(spread(readings, readings.count(), "location_id"),
                                                      ["location_id", "datetime", "traffic_volume"]))


def day_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-days grouped by the shape of their hourly volumes."""
    return patterns.day_patterns(current_readings(load_table(spark, base_dir, "readings"),
                                                  ["location_id", "datetime", "traffic_volume"]))


def next_day_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected volume of every site in each of the 24 hours after its latest reading."""
    return P.next_day_forecast(current_readings(load_table(spark, base_dir, "readings"),
                                                ["location_id", "datetime", "traffic_volume"]))


# Current-reading columns the forest and the standard reports need.
RUN_COLUMNS = ["location_id", "datetime", "traffic_volume", "avg_speed_kmh", "occupancy_pct", "incident_flag",
               "weather_main", "road", "temp_celsius", "rain_1h", "snow_1h", "clouds_all", "humidity",
               "wind_speed"]


def run_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current readings, worked out once and stored for all uses in a run."""
    return stored(current_readings(load_table(spark, base_dir, "readings"), RUN_COLUMNS), "current-readings")


def train_volume_forest(current: DataFrame, sites: DataFrame, trees: int = VOLUME_FOREST_TREES,
                        depth: int = VOLUME_FOREST_DEPTH, seed: int = SEED, index: DataFrame | None = None):
    """Fit the volume forest on the train side of the seeded split; returns (model, split rows).

    ``index`` is the category index of ``current``, worked out if not given.
    """
    index = MF.index_categories(current) if index is None else index
    rows = MF.random_split(MF.forest_feature_vectors(current, sites, index), seed=SEED)
    model = forest.fit_forest(rows.where(F.col("split") == "train"), trees, depth, seed,
                              categories=MF.category_sizes(index))
    return model, rows


def volume_forest_metrics(model, rows: DataFrame, current: DataFrame, trees: int) -> DataFrame:
    """One row: test scores, model name, tree count, totals and feature importances."""
    spark = rows.sparkSession
    scored = forest.predict(model, rows.where(F.col("split") == "test"))
    scores = EV.regression_scores(scored)
    summary = R.dataset_summary(current.select("location_id", "datetime"), len(READINGS_COLUMNS))
    imp = forest.importances(spark, model, MF.FOREST_FEATURES)
    one = F.lit(1)
    out = (scores.withColumn("_one", one)
           .join(summary.withColumn("_one", one), "_one")
           .join(imp.withColumn("_one", one), "_one"))
    return out.select(EV.round_places(F.col("rmse"), 2).alias("rmse"),
                      EV.round_places(F.col("mae"), 2).alias("mae"),
                      EV.round_places(F.col("r2"), 4).alias("r2"),
                      F.lit("RandomForestRegressor").alias("model"),
                      F.lit(trees).cast("int").alias("num_trees"),
                      "total_records", "locations", "feature_importances"
                      ).withColumnRenamed("total_records", "total_rows")


def volume_forest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the volume forest, save it, and save and return its metrics report."""
    current = run_readings(spark, base_dir)
    model, rows = train_volume_forest(current, load_table(spark, base_dir, "sites"))
    forest.save(model, new_work_dir(spark, "volume-forest"))
    metrics = volume_forest_metrics(model, rows, current, VOLUME_FOREST_TREES)
    return _saved(metrics, report_dir_for(spark, base_dir), "model_metrics")


def _saved(result: DataFrame, report_dir: str, name: str) -> DataFrame:
    """Save a report and return it as saved, so that it is worked out once."""
    io.write_json_report(result, report_dir, name)
    return io.read_report(result.sparkSession, report_dir, name, result.schema)


def volume_forest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume forest predictions for the test rows of the seeded split."""
    current = run_readings(spark, base_dir)
    model, rows = train_volume_forest(current, load_table(spark, base_dir, "sites"))
    return forest.predict(model, rows.where(F.col("split") == "test")).select(
        "location_id", "datetime", "label", "prediction")


def score_legacy_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume forest predictions for the legacy feed's hours, to see whether the model carries over."""
    current = run_readings(spark, base_dir)
    index = MF.index_categories(current)
    model, _ = train_volume_forest(current, load_table(spark, base_dir, "sites"), index=index)
    rows = MF.station_feature_vectors(legacy.station_rows(load_table(spark, base_dir, "legacy_lines")),
                                      load_table(spark, base_dir, "weather_conditions"), index)
    return forest.predict(model, rows).select("line_id", "label", "features", "prediction")


def lag_forest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's lag features as an array, with label and time-ordered split."""
    rows = TS.chronological_split(TS.feature_matrix(_series(spark, base_dir)))
    return rows.select("location_id", "datetime", "split", "label",
                       F.array(*[F.col(c).cast("double") for c in TS.FORECAST_FEATURES]).alias("features"))


def fit_lag_forest(rows: DataFrame, trees: int = LAG_FOREST_TREES,
                   depth: int = LAG_FOREST_DEPTH) -> deep_forest.DeepForest:
    return deep_forest.fit_deep_forest(rows.where(F.col("split") == "train"), trees, depth,
                                       ["location_id", "datetime"], SEED)


def lag_forest_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour forecasts of the lag-feature forest for every site's test hours."""
    rows = lag_forest_rows(spark, base_dir)
    return deep_forest.predict_deep_forest(fit_lag_forest(rows), rows.where(F.col("split") == "test")).select(
        "location_id", "datetime", "label", "prediction")


STANDARD_REPORTS = ["dataset_summary", "hourly_traffic", "peak_hours", "location_stats", "weather_impact",
                    "heatmap", "model_metrics"]


def run_traffic_reports(spark: SparkSession, base_dir: str, report_dir: str) -> DataFrame:
    """The batch analytics run: load readings once, compute six reports and the forest, save all.

    Current readings are computed once and checkpointed to the shared
    folder; every report and the model read that copy.
    The seven reports and the model are published together, replacing the previous set.
    """
    shared_dir(spark)
    current = current_readings(load_table(spark, base_dir, "readings"), RUN_COLUMNS).checkpoint(eager=True)
    try:
        sites = load_table(spark, base_dir, "sites")
        model, rows = train_volume_forest(current, sites)
        model_dir = f"{report_dir.rstrip('/')}/volume_forest/{uuid.uuid4().hex}"
        forest.save(model, model_dir)
        reports = {
            "dataset_summary": R.dataset_summary(current, len(READINGS_COLUMNS)),
            "hourly_traffic": R.hourly_traffic(current),
            "peak_hours": R.peak_hours(current),
            "location_stats": R.location_stats(current, sites),
            "weather_impact": R.weather_impact(current),
            "heatmap": R.congestion_heatmap(current),
            "model_metrics": volume_forest_metrics(model, rows, current, VOLUME_FOREST_TREES),
        }
        written = io.write_reports(reports, report_dir, {"volume_forest": model_dir})
    finally:
        current.unpersist()
    counts = [(name, spark.read.json(path).count()) for name, path in written.items()]
    return spark.createDataFrame(counts, "report string, records bigint")


def traffic_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the batch analytics job and list the reports it saved with their row counts."""
    return run_traffic_reports(spark, base_dir, report_dir_for(spark, base_dir))


# ---- neural forecasters and anomaly detection --------------------------------

DENSE_EPOCHS, DENSE_BATCH = 8, 128
LSTM_EPOCHS, LSTM_BATCH = 10, 64
AUTOENCODER_EPOCHS, AUTOENCODER_BATCH = 10, 128
SERIES_COLUMNS = ["location_id", "datetime", "traffic_volume", "temp_celsius", "rain_1h", "clouds_all"]


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_readings(load_table(spark, base_dir, "readings"), SERIES_COLUMNS)


def dense_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled lag features and labels of every site; written once for training and scoring."""
    shared_dir(spark)
    rows = TS.chronological_split(TS.feature_matrix(_series(spark, base_dir)))
    return TS.minmax_scale(rows, TS.FORECAST_FEATURES).withColumnRenamed("features", "x").checkpoint(eager=True)


def fit_dense(rows: DataFrame, epochs: int = DENSE_EPOCHS, batch: int = DENSE_BATCH) -> dict:
    return neural.fit(rows.where(F.col("split") == "train"), ("dense", len(TS.FORECAST_FEATURES)),
                      "x", "label_scaled", epochs, batch, seed=SEED)


def network_forecasts(rows: DataFrame, fitted: dict) -> DataFrame:
    """Forecasts in vehicles per hour for the test rows; NULL for sites without training rows, which have no scale."""
    test, known = rows.where(F.col("split") == "test"), F.col("label_lo").isNotNull()
    scored = neural.score(test.where(known), fitted, "x", "_scaled").withColumn(
        "prediction", TS.unscaled(F.col("_scaled"), F.col("label_lo"), F.col("label_hi")))
    unknown = test.where(~known).withColumn("prediction", F.lit(None).cast("double"))
    columns = ["location_id", "datetime", "label", "prediction"]
    return scored.select(*columns).unionByName(unknown.select(*columns))


def dense_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour forecasts of the dense network for every site's test hours."""
    rows = dense_rows(spark, base_dir)
    return network_forecasts(rows, fit_dense(rows))


def lstm_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's series in stretches that the recurrent network's windows are cut from."""
    shared_dir(spark)
    return sequences.series_stretches(_series(spark, base_dir))


def fit_lstm(series: DataFrame, epochs: int = LSTM_EPOCHS, batch: int = LSTM_BATCH) -> dict:
    spec = ("lstm", TS.SEQUENCE_LENGTH, len(TS.SEQUENCE_FEATURES), 64, 32)
    return sequences.fit(series, spec, epochs, batch, seed=SEED)


def lstm_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour forecasts of the recurrent network for every site's test windows."""
    series = lstm_series(spark, base_dir)
    return sequences.forecasts(series, fit_lstm(series))


def lstm_scores(series: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per site: training and test windows, and the scores of its predictions (NULL if it has none)."""
    scores = EV.regression_scores(predictions.where(F.col("prediction").isNotNull()), by=["location_id"]).drop("n")
    return sequences.window_counts(series).join(scores, "location_id", "left").select(
        "location_id", "train_windows", "test_windows", "rmse", "mae", "r2")


def lstm_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site test scores of the recurrent forecaster; the results are saved as a report."""
    series = lstm_series(spark, base_dir)
    return _saved(lstm_scores(series, sequences.forecasts(series, fit_lstm(series))),
                  report_dir_for(spark, base_dir), "lstm_results")


AUTOENCODER_INPUTS = ["traffic_volume", "temp_celsius", "rain_1h"]


def autoencoder_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled inputs of every usable reading; written once for training and scoring."""
    shared_dir(spark)
    cur = _series(spark, base_dir)
    rows = cur.where(labels.is_usable_volume(F.col("traffic_volume"))
                     & F.col("temp_celsius").isNotNull() & F.col("rain_1h").isNotNull())
    return rows.join(TS.fit_minmax(rows, AUTOENCODER_INPUTS), "location_id", "left").select(
        "location_id", "datetime", F.array(*[TS.scaled(c) for c in AUTOENCODER_INPUTS]).alias("x")
        ).checkpoint(eager=True)


def fit_autoencoder(rows: DataFrame, epochs: int = AUTOENCODER_EPOCHS, batch: int = AUTOENCODER_BATCH) -> dict:
    return neural.fit(rows, ("autoencoder", len(AUTOENCODER_INPUTS), 8), "x", None, epochs, batch, seed=SEED)


def reconstruction_errors(rows: DataFrame, fitted: dict) -> DataFrame:
    return neural.score(rows, fitted, "x", "error", mode="reconstruction_error").drop("x")


def autoencoder_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable reading's reconstruction error, its site's 95th-percentile threshold and flag."""
    rows = autoencoder_rows(spark, base_dir)
    scored = reconstruction_errors(rows, fit_autoencoder(rows)).checkpoint(eager=True)
    thresholds = stored(scored.groupBy("location_id").agg(F.percentile("error", 0.95).alias("threshold")), "thresholds")
    out = lookup_join(scored, thresholds, "location_id").withColumn(
        "anomaly", F.col("error") > F.col("threshold"))
    counts = out.groupBy("location_id").agg(F.count(F.when(F.col("anomaly"), 1)).alias("anomalies"),
                                            F.count(F.lit(1)).alias("rows"))
    io.write_json_report(counts, report_dir_for(spark, base_dir), "autoencoder_results")
    return out.select("location_id", "datetime", "error", "threshold", "anomaly")


def anomaly_detector_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the flags of both anomaly detectors match the logged incidents, one row each."""
    current = stored(current_readings(load_table(spark, base_dir, "readings"),
                                      ["location_id", "datetime", "traffic_volume", "incident_flag"]), "current-readings")
    weekly = B.with_percentile(B.week_on_week_errors(current)).withColumn("anomaly", F.col("error") > F.col("threshold"))
    learned = autoencoder_anomalies(spark, base_dir).where(F.col("error").isNotNull())
    return EV.detector_check(learned, current, "autoencoder").unionByName(EV.detector_check(weekly, current, "weekly"))


def top_anomalies(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k readings the autoencoder reconstructs worst, ranked."""
    rows = autoencoder_rows(spark, base_dir)
    return EV.top_k(reconstruction_errors(rows, fit_autoencoder(rows)), k).select(
        "rank", "location_id", "datetime", "error")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag forest, dense network and LSTM scored on their shared test hours; saved as a report.

    The models are fitted side by side: a network trains in few tasks, which leave cores to the others.
    """
    jobs = {"rf": lag_forest_forecast, "dnn": dense_forecaster, "lstm": lstm_predictions}
    with ThreadPoolExecutor(len(jobs)) as pool:
        fitted = {name: pool.submit(inheritable_thread_target(spark)(job), spark, base_dir) for name, job in jobs.items()}
        predictions = {name: found.result() for name, found in fitted.items()}
    return _saved(EV.compare_models(predictions), report_dir_for(spark, base_dir), "model_comparison")


COMPARISON_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("test_rows", T.LongType()),
                                  T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
                                  T.StructField("r2", T.DoubleType())])


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard summary with the lag forest's scores from the saved comparison report."""
    import datetime as _dt

    from roadflow.plans import reports as report_jobs

    comparison = io.read_report(spark, report_dir_for(spark, base_dir), "model_comparison", COMPARISON_SCHEMA)
    return report_jobs.kpi_summary(spark, base_dir, comparison=comparison, analysis_engine="Apache Spark",
                                   run_time=_dt.datetime.now())


def _saved_model(name: str, path: str, model, again, rows: DataFrame,
                 score: Callable[..., DataFrame], out: str = "prediction") -> tuple[str, str, int, bool]:
    """Whether a model and its reloaded copy score ``rows`` alike."""
    keys = ["location_id", "datetime"]
    both = (score(model, rows).select(*keys, F.col(out).alias("a"))
            .join(score(again, rows).select(*keys, F.col(out).alias("b")), keys))
    found = both.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("other")).first()
    return name, path, found.n, found.other == 0


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save, reload and re-score each model; one row per saved model.

    Covers both forests, the three networks, the per-site scalers and the
    category index. ``identical`` says whether the reloaded model gives the
    original's output on the same rows.
    """
    root = new_work_dir(spark, "models")
    current = current_readings(load_table(spark, base_dir, "readings"), RUN_COLUMNS).checkpoint(eager=True)
    model, rows = train_volume_forest(current, load_table(spark, base_dir, "sites"))
    path = f"{root}/volume_forest"
    forest.save(model, path)
    out = [_saved_model("volume_forest", path, model, forest.load(path), rows.where(F.col("split") == "test"),
                        forest.predict)]

    rows, path = lag_forest_rows(spark, base_dir), f"{root}/lag_forest"
    model = fit_lag_forest(rows)
    deep_forest.save(model, path)
    out.append(_saved_model("lag_forest", path, model, deep_forest.load(spark, path),
                            rows.where(F.col("split") == "test"), deep_forest.predict_deep_forest))

    def forecasts(fitted: dict, rows: DataFrame) -> DataFrame:
        return network_forecasts(rows, fitted)

    def recurrent(fitted: dict, series: DataFrame) -> DataFrame:
        return sequences.forecasts(series, fitted)

    def errors(fitted: dict, rows: DataFrame) -> DataFrame:
        return reconstruction_errors(rows, fitted)

    for name, load_rows, fit, score, column in [
            ("dense", dense_rows, fit_dense, forecasts, "prediction"),
            ("lstm", lstm_series, fit_lstm, recurrent, "prediction"),
            ("autoencoder", autoencoder_rows, fit_autoencoder, errors, "error")]:
        rows, path = load_rows(spark, base_dir), f"{root}/{name}"
        model = fit(rows)
        neural.save(model, spark, path)
        out.append(_saved_model(name, path, model, neural.load(spark, path), rows, score, column))

    scalers = TS.fit_minmax(TS.chronological_split(TS.feature_matrix(current)), [*TS.FORECAST_FEATURES, "label"],
                            where=F.col("split") == "train")
    for name, table in [("scalers", scalers), ("category_index", MF.index_categories(current))]:
        table, path = table.checkpoint(eager=True), f"{root}/{name}"
        table.write.parquet(path)
        again = spark.read.parquet(path)
        same = again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()
        out.append((name, path, again.count(), same))
    return spark.createDataFrame(out, "model string, path string, rows bigint, identical boolean")


def load_saved_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved report set for serving, one row per report with its rows as JSON.

    It only loads: a report that was never saved comes back empty.
    """
    report_dir = report_dir_for(spark, base_dir)
    out = None
    for name, schema in REPORT_SCHEMAS.items():
        part = io.report_as_json(io.read_report(spark, report_dir, name, schema), name)
        out = part if out is None else out.unionByName(part)
    return out


REPORT_SCHEMAS = {
    "dataset_summary": T.StructType([T.StructField("total_records", T.LongType()),
                                     T.StructField("locations", T.LongType()), T.StructField("years", T.LongType()),
                                     T.StructField("features", T.IntegerType()),
                                     T.StructField("first_hour", T.TimestampNTZType()),
                                     T.StructField("last_hour", T.TimestampNTZType())]),
    "hourly_traffic": T.StructType([T.StructField("hour", T.IntegerType()),
                                    T.StructField("avg_traffic", T.DoubleType()),
                                    T.StructField("avg_speed", T.DoubleType()), T.StructField("avg_occ", T.DoubleType()),
                                    T.StructField("max_traffic", T.IntegerType()), T.StructField("records", T.LongType())]),
    "peak_hours": T.StructType([T.StructField("day_of_week", T.IntegerType()), T.StructField("hour", T.IntegerType()),
                                T.StructField("avg_traffic", T.DoubleType()), T.StructField("day_name", T.StringType())]),
    "weather_impact": T.StructType([T.StructField("weather_main", T.StringType()),
                                    T.StructField("avg_traffic", T.DoubleType()),
                                    T.StructField("avg_speed", T.DoubleType()),
                                    T.StructField("occurrences", T.LongType())]),
    "heatmap": T.StructType([T.StructField("day_of_week", T.IntegerType()), T.StructField("hour", T.IntegerType()),
                             T.StructField("avg_traffic", T.DoubleType()), T.StructField("avg_occ", T.DoubleType()),
                             T.StructField("day_name", T.StringType()), T.StructField("congestion", T.StringType())]),
    "model_metrics": T.StructType([T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
                                   T.StructField("r2", T.DoubleType()), T.StructField("model", T.StringType()),
                                   T.StructField("num_trees", T.IntegerType()),
                                   T.StructField("total_rows", T.LongType()), T.StructField("locations", T.LongType()),
                                   T.StructField("feature_importances", T.ArrayType(T.StructType([
                                       T.StructField("feature", T.StringType()),
                                       T.StructField("importance", T.DoubleType())])))]),
}
