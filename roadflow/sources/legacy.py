"""The older positional CSV feed: one text line per row.

Line 1 of every file is a header. Field 0 holds the time
(``yyyy-MM-dd HH:mm:ss``) and field 8 the hourly volume; fields are comma
separated and may be double-quoted, so a quoted comma does not split a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal

INTEGER_FORMAT = r"^[+-]?\d+$"

NUMBER_FORMAT = r"^[+-]?\d+(\.\d+)?$"
# Places of the other fields in a line.
STATION_FIELDS = {"location_id": 1, "lanes": 3, "temp_celsius": 4, "rain_1h": 5, "snow_1h": 6, "clouds_all": 7,
                  "weather_desc": 9}

REASON_SHORT_ROW = "short_row"
REASON_BAD_TIME = "bad_time"
REASON_BAD_VOLUME = "bad_volume"


def split_fields(line: Column) -> Column:
    """The fields between commas outside double quotes, those with an even number of quotes behind them.

    The line is cut at its quotes, every second piece from the end is outside,
    and its commas become a character that no text line holds. So the time
    grows with the line's length only.
    """
    from_end = F.reverse(F.split(line, '"'))
    marked = F.transform(from_end, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\0")))
                         .otherwise(piece))
    return F.split(F.array_join(F.reverse(marked), '"'), "\\x00")


def _field(fields: Column, pos: int) -> Column:
    """Field ``pos`` without surrounding quotes; doubled quotes inside become one."""
    raw = F.try_element_at(fields, F.lit(pos + 1))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw)), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)


def parse_positional(lines: DataFrame, time_pos: int = 0, volume_pos: int = 8,
                     min_fields: int = 9) -> DataFrame:
    """Adds datetime, traffic_volume and reject ``reason`` (NULL for kept lines).

    Header lines (line_no 1) get reason 'header'. A line is kept when it has
    at least ``min_fields`` fields, its time field is an existing time written
    exactly as yyyy-MM-dd HH:mm:ss, and its volume field, trimmed, is an
    integer with an optional sign.
    """
    df = lines.withColumn("_fields", split_fields(F.col("line")))
    t = _field(F.col("_fields"), time_pos)
    v = F.trim(_field(F.col("_fields"), volume_pos))
    ts = cal.parse_datetime(t)
    vol = F.when(v.rlike(INTEGER_FORMAT), v.try_cast("long"))
    df = df.withColumn("datetime", ts).withColumn("traffic_volume", vol)
    reason = (F.when(F.col("line_no") == 1, "header")
               .when(F.size("_fields") < min_fields, REASON_SHORT_ROW)
               .when(F.col("datetime").isNull(), REASON_BAD_TIME)
               .when(F.col("traffic_volume").isNull(), REASON_BAD_VOLUME))
    return df.withColumn("reason", reason).drop("_fields")


def number(text: Column) -> Column:
    """The number that ``text`` holds, NULL unless it is digits with an optional sign and decimal part."""
    return F.when(text.rlike(NUMBER_FORMAT), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """As ``number``, without a decimal part."""
    return F.when(text.rlike(INTEGER_FORMAT), text.try_cast("int"))


def station_rows(lines: DataFrame) -> DataFrame:
    """Kept lines with all their fields: time and volume as parsed, the others as trimmed text."""
    kept = parse_positional(lines).where(F.col("reason").isNull()).withColumn("_fields", split_fields(F.col("line")))
    return kept.select("line_id", "datetime", "traffic_volume",
                       *[F.trim(_field(F.col("_fields"), at)).alias(name) for name, at in STATION_FIELDS.items()])


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Kept lines as (line_id, datetime, traffic_volume)."""
    return (parse_positional(lines).where(F.col("reason").isNull())
            .select("line_id", "datetime", "traffic_volume"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines the parser skips, with the first failing rule."""
    return (parse_positional(lines).where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
            .select("line_id", "file_name", "line_no", "reason"))
