"""Saved tables and reports: text survives CSV, reruns replace, missing reports are empty."""

import datetime

from pyspark.sql import functions as F

from roadflow.operators.quality import write_curated
from roadflow.sources.csv import read_readings_csv, write_readings_csv
from roadflow.sources.legacy import split_fields


def test_text_survives_csv(spark, tmp_path):
    # Made-up site names with all that CSV treats specially.
    names = ["plain", " edges ", "", None, 'a "quoted" name', "line\nbreak", "comma, back\\slash\\", '"', "\ttab"]
    df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    path = write_readings_csv(df, str(tmp_path / "names"), columns=["id", "name"])
    back = read_readings_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_rerun_with_fewer_years_replaces_the_table(spark, tmp_path):
    days = [(datetime.datetime(y, 1, 1),) for y in (2020, 2021, 2022)]
    df = spark.createDataFrame(days, "datetime timestamp_ntz")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_curated(df, df, str(tmp_path))
        path, _ = write_curated(df.where(F.year("datetime") == 2021), df, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.year for r in spark.read.parquet(path).collect()] == [2021]


def test_fields_of_long_and_quoted_lines(spark):
    # Made-up lines: quoted commas, doubled and unpaired quotes, and a field for each of 200,000 commas.
    old = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
    lines = ['a,"b,c",d', '"x ""y, z"",",1,', 'a,b"c,d', '"', '', ',,"', 'a,"b,c",d,"e,f', "plain"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    found = df.select(split_fields(F.col("line")).alias("new"), F.split("line", old).alias("old")).collect()
    assert [r.new for r in found] == [r.old for r in found]
    long = spark.createDataFrame([('"a,",' * 200_000,)], "line string")
    assert long.select(F.size(split_fields(F.col("line")))).first()[0] == 200_001
