"""Laws of the jobs whose results have no single exact value, checked on sf0.01."""

import math

import pytest
from pyspark.sql import functions as F
from roadflow.operators import quality as Q
from roadflow.plans import legacy, quality
from roadflow.sources.tables import load_table

CURRENT = """WITH cur AS (
    SELECT * FROM readings WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY loaded_at DESC, reading_id DESC) = 1
)"""


def test_every_raw_row_is_curated_candidate_or_quarantined(spark, sf_small):
    readings = load_table(spark, sf_small, "readings")
    sites = load_table(spark, sf_small, "sites")
    tagged = Q.with_rejection_reason(readings, sites)
    assert tagged.count() == readings.count()
    assert quality.readings_quarantine(spark, sf_small).count() == tagged.where(F.col("reason").isNotNull()).count()


def test_ingest_twice_gives_the_same_table(spark, sf_small, tmp_path):
    target = str(tmp_path / "curated")
    first = quality.ingest_into(spark, sf_small, target).collect()
    second = quality.ingest_into(spark, sf_small, target).collect()
    assert sorted(first) == sorted(second)
    assert len({(r.location_id, r.datetime) for r in first}) == len(first)


def test_upsert_batches_are_idempotent_and_order_free(spark, sf_small, tmp_path):
    readings = load_table(spark, sf_small, "readings")
    late = readings.where("loaded_at >= '2022-01-01 12:00'")     # an arrival day is split between two batches
    early = readings.where("loaded_at < '2022-01-01 12:00'")
    table = str(tmp_path / "table")
    for batch in (late, early, late):
        merged = quality.upsert_into(spark, batch, table)
    assert sorted(merged.collect()) == sorted(quality.upsert_readings(spark, sf_small).collect())


def test_legacy_lines_are_kept_rejected_or_headers(spark, sf_small):
    lines = load_table(spark, sf_small, "legacy_lines")
    kept = legacy.legacy_parsed_rows(spark, sf_small).count()
    rejected = legacy.legacy_rejects(spark, sf_small).count()
    headers = lines.where(F.col("line_no") == 1).count()
    assert kept + rejected + headers == lines.count()


def test_quality_report_counts_every_row(spark, sf_small):
    report = quality.data_quality_report(spark, sf_small)
    readings = load_table(spark, sf_small, "readings").where(F.col("location_id").isNotNull())
    assert report.agg(F.sum("rows")).first()[0] == readings.count()
