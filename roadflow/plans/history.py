"""Jobs over the readings' whole history: combined feeds, revised totals and exports in order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import history as H
from roadflow.operators import reports as R
from roadflow.operators.current import current_readings
from roadflow.operators.numbering import number_rows
from roadflow.operators.select import report_keys
from roadflow.operators.spread import spread
from roadflow.plans.forecasting import report_dir_for
from roadflow.schema import READINGS_COLUMNS
from roadflow.sources import legacy
from roadflow.sources import reports as io
from roadflow.sources.tables import load_table


def combined_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy feed and current readings in one table, saved in place of the earlier one."""
    combined = H.combined_history(load_table(spark, base_dir, "readings"),
                                  legacy.station_rows(load_table(spark, base_dir, "legacy_lines")))
    return io.save_table(combined, report_dir_for(spark, base_dir), "combined_history")


def monthly_total_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each site's monthly total changed as late and corrected readings arrived."""
    return H.monthly_total_revisions(load_table(spark, base_dir, "readings").select(
        "location_id", "datetime", "loaded_at", "reading_id", "traffic_volume"))


def export_ranked_sites(spark: SparkSession, base_dir: str, report_dir: str) -> tuple[DataFrame, DataFrame]:
    """Save the site report from busiest to quietest and every site's series in time order; returns both as saved.

    The report has a ``position``, as files are read in any order. A site's series
    lies in one file. Both exports replace the earlier ones together. Readings are
    dealt by site at once, so current versions and time order take one shuffle and sort.
    """
    readings = load_table(spark, base_dir, "readings")
    current = current_readings(spread(readings, readings.count(), "location_id"), READINGS_COLUMNS)
    series_dir = f"{report_dir.rstrip('/')}/site_series/{uuid.uuid4().hex}"
    current.sortWithinPartitions(*report_keys("series")).write.parquet(series_dir)
    series = spark.read.schema(current.schema).parquet(series_dir)
    order = report_keys("location_stats")
    ranked = number_rows(R.location_stats(series, load_table(spark, base_dir, "sites")), order, "position")
    ranked = ranked.withColumn("position", F.col("position") + 1)
    io.write_reports({"ranked_sites": ranked.orderBy("position")}, report_dir, {"site_series": series_dir})
    return io.read_report(spark, report_dir, "ranked_sites", ranked.schema), series


def ranked_site_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites from busiest to quietest with the span of their exported series."""
    ranked, series = export_ranked_sites(spark, base_dir, report_dir_for(spark, base_dir))
    spans = series.groupBy("location_id").agg(F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"))
    return ranked.join(spans, "location_id").select(
        "position", "location_id", "location_name", "avg_traffic", "records", "first_hour", "last_hour")
