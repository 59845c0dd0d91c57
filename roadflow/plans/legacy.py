"""Jobs over the older positional CSV feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import legacy_reports as L
from roadflow.session import new_work_dir
from roadflow.sources import legacy
from roadflow.sources.reports import write_tsv_report
from roadflow.sources.tables import load_table


def legacy_parsed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy lines parsed by position into time and volume; bad lines skipped."""
    return legacy.parsed_rows(load_table(spark, base_dir, "legacy_lines"))


def legacy_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy lines the parser skips, with the reason."""
    return legacy.rejected_lines(load_table(spark, base_dir, "legacy_lines"))


def legacy_hourly_report_to(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    report = L.hourly_average(legacy.parsed_rows(load_table(spark, base_dir, "legacy_lines"))).cache()
    write_tsv_report(report, out_path, ["hour"], header=False)
    return report


def legacy_hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean legacy volume per hour, also saved as one headerless TSV file."""
    return legacy_hourly_report_to(spark, base_dir, new_work_dir(spark, "legacy-hourly"))


def legacy_peak_report_to(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    peaks = L.weekday_peaks(legacy.parsed_rows(load_table(spark, base_dir, "legacy_lines"))).cache()
    write_tsv_report(peaks, out_path, ["_dow"], header=True,
                     columns=["Weekday", "Peak_Hour", "Avg_Traffic"])
    return peaks.drop("_dow")


def legacy_peak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest hour per weekday in the legacy feed, also saved as one TSV with a header."""
    return legacy_peak_report_to(spark, base_dir, new_work_dir(spark, "legacy-peaks"))
