"""Streaming source of the readings feed, and running a stream until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schema import READINGS_SCHEMA


def readings_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Readings files from ``landing_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(READINGS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def run_available(stream_writer, checkpoint_dir: str, timeout_s: float | None = None):
    """Start a query that processes all files available now, then stops; wait for it."""
    query = (stream_writer.option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    return query
