"""CSV import and export of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.schema import ENRICHED_COLUMNS, READINGS_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text is kept as it is: edge spaces, quotes (doubled) and line breaks.
TEXT_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": TIMESTAMP_FORMAT,
                "timestampFormat": TIMESTAMP_FORMAT}
# What the reader gives for a quoted empty text, to tell it from a missing value.
EMPTY_TEXT = "\x01"


def write_readings_csv(df: DataFrame, path: str, columns=ENRICHED_COLUMNS) -> str:
    """Write readings as CSV files with a header, columns in the given order.

    Timestamps are written as yyyy-MM-dd HH:mm:ss. Each task writes its own
    file, compressed with gzip, so the export scales with the data; the write replaces ``path``.
    """
    df.select(*columns).write.mode("overwrite").options(**TEXT_OPTIONS, compression="gzip").csv(path)
    return path


def read_readings_csv(spark: SparkSession, path: str, schema: T.StructType = READINGS_SCHEMA,
                      infer: bool = False) -> DataFrame:
    """Read readings CSV files with a header into typed columns (declared schema by default)."""
    reader = spark.read.options(**TEXT_OPTIONS, multiLine="true", emptyValue=EMPTY_TEXT)
    df = reader.option("inferSchema", "true").csv(path) if infer else reader.schema(schema).csv(path)
    return df.withColumns({f.name: F.when(F.col(f.name) != EMPTY_TEXT, F.col(f.name)).when(F.col(f.name).isNotNull(), "")
                           for f in df.schema if isinstance(f.dataType, T.StringType)})
