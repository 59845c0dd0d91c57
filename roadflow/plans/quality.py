"""Curation and feed-health jobs over the raw readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import quality as Q
from roadflow.schema import READINGS_COLUMNS, READINGS_SCHEMA
from roadflow.session import new_work_dir
from roadflow.sources.tables import load_table
from roadflow.sources.upserts import event_month, merge_batch, read_merged


def readings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw reading that fails validation, with the first failing rule."""
    return Q.quarantine(load_table(spark, base_dir, "readings"), load_table(spark, base_dir, "sites"))


def ingest_into(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Validate, curate and write the readings under ``target_dir``; return the curated table."""
    readings = load_table(spark, base_dir, "readings")
    sites = load_table(spark, base_dir, "sites")
    curated_path, _ = Q.write_curated(Q.curate(readings, sites), Q.quarantine(readings, sites), target_dir)
    return spark.read.schema(READINGS_SCHEMA).parquet(curated_path).select(*READINGS_COLUMNS)


def ingest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated readings (one current valid row per site-hour), written to a fresh folder."""
    return ingest_into(spark, base_dir, new_work_dir(spark, "ingest"))


def upsert_into(spark: SparkSession, readings: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of readings into the table at ``table_dir``; return the table.

    Batches may come in any order, overlap or be applied again. Rows without
    a location_id or datetime are skipped.
    """
    keyed = readings.select(*Q.UPSERT_COLUMNS).where("location_id IS NOT NULL AND datetime IS NOT NULL")
    merge_batch(keyed, table_dir, lambda rows: Q.upserted(rows).select("*", event_month()))
    return read_merged(spark, table_dir, Q.upserted(keyed).schema)


def upsert_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings merged into a fresh table, with the number of versions of each."""
    return upsert_into(spark, load_table(spark, base_dir, "readings"), new_work_dir(spark, "upsert"))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site feed health: repeats, corrections, bad values, lateness and gaps."""
    return Q.quality_report(load_table(spark, base_dir, "readings"), load_table(spark, base_dir, "sites"))


def outage_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's runs of hours without any reading."""
    return Q.outage_runs(load_table(spark, base_dir, "readings").select("location_id", "datetime"))


def densify_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free hourly series per site with filled hours marked."""
    cols = ["location_id", "datetime", "loaded_at", "reading_id", "traffic_volume"]
    return Q.densify_hourly(load_table(spark, base_dir, "readings").select(*cols))


def fill_missing_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's whole hourly series, with gaps estimated from neighbouring weeks."""
    return Q.fill_missing_volumes(load_table(spark, base_dir, "readings"))
