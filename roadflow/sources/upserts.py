"""Tables kept current from batches of readings that may repeat, overlap or come in any order.

Arrived rows are only ever added, under the calendar month they describe. The
table holds what a job makes of them, and each batch rebuilds exactly the
months it touches. A job's result for a month must depend only on which
distinct rows arrived. Then a batch may be applied again: after a stop at any
point, the repeated batch adds rows that change nothing and rebuilds its months
in full. Rows come up to weeks late, so smaller periods would hardly save work
but make many more files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_MONTH = "event_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def event_month():
    """The first day of the month that a reading describes."""
    return F.trunc(F.col("datetime").cast("date"), "month").alias(EVENT_MONTH)


def merge_batch(batch: DataFrame, table_dir: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``batch`` (with a datetime) to the table under ``table_dir``.

    ``summarise`` gets all arrived rows of the touched months and returns the
    table's rows; both carry ``event_month``. Only the list of touched months
    reaches the driver, and only their files are listed and read.
    """
    arrived_dir = f"{table_dir.rstrip('/')}/arrived"
    rows = batch.select("*", event_month())
    months = [r[0] for r in rows.select(EVENT_MONTH).distinct().collect()]
    if not months:
        return
    _by_month(rows).mode("append").parquet(arrived_dir)
    arrived = (batch.sparkSession.read.schema(rows.schema).option("basePath", arrived_dir)
               .parquet(*[f"{arrived_dir}/{EVENT_MONTH}={month or _NO_MONTH}" for month in months]))
    (_by_month(summarise(arrived)).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(_current_dir(table_dir)))


def read_merged(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table's rows with the columns of ``schema``; none if no batch has come yet."""
    return read_if_present(spark, _current_dir(table_dir), schema)


def read_if_present(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files in a folder; no rows if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def _current_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/current"


def _by_month(rows: DataFrame):
    """A writer with few files a month; months too large for one task are split."""
    return rows.hint("rebalance", F.col(EVENT_MONTH)).write.partitionBy(EVENT_MONTH)
