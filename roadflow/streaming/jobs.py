"""Streaming jobs: current readings, hourly profile, daily site volume, congestion and silence alerts.

Each job has a function that merges one micro-batch into its table, one that
streams a landing folder through it, and one that returns the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.functions.rounding import exact_sum, round_ratio_half_up
from roadflow.operators import episodes
from roadflow.operators import quality as Q
from roadflow.operators.current import current_readings
from roadflow.operators.joins import lookup_join
from roadflow.schema import LANE_CAPACITY, READINGS_COLUMNS, READINGS_SCHEMA
from roadflow.sources.upserts import EVENT_MONTH, merge_batch, read_if_present, read_merged
from roadflow.streaming import feed

ON_TIME_HOURS_AFTER_DAY = 48
ALERT_RATIO = 0.90


def _start(spark: SparkSession, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int,
           merge: Callable[[DataFrame], None]):
    """Stream the landing folder through ``merge`` until caught up."""
    stream = feed.readings_stream(spark, landing_dir, max_files_per_trigger)
    return feed.run_available(stream.writeStream.foreachBatch(lambda batch, _: merge(batch)), checkpoint_dir)


def _keyed(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("location_id").isNotNull() & F.col("datetime").isNotNull())


# ---- current valid readings --------------------------------------------------

def upsert_batch(batch: DataFrame, sites: DataFrame, table_dir: str) -> None:
    """Merge the valid rows of a micro-batch; the latest version of each reading stays."""
    valid = Q.with_rejection_reason(batch, sites).where(F.col("reason").isNull())
    merge_batch(valid.select(*READINGS_COLUMNS), table_dir,
                lambda rows: current_readings(rows, [*READINGS_COLUMNS, EVENT_MONTH]))


def start_upsert(spark: SparkSession, landing_dir: str, sites: DataFrame, table_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int = 1):
    return _start(spark, landing_dir, checkpoint_dir, max_files_per_trigger,
                  lambda batch: upsert_batch(batch, sites, table_dir))


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per (location_id, datetime): its latest valid version."""
    return read_merged(spark, table_dir, READINGS_SCHEMA)


# ---- hourly profile ----------------------------------------------------------

PARTIAL_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()), T.StructField("vol_sum", T.LongType()),
    T.StructField("vol_n", T.LongType()), T.StructField("vol_max", T.IntegerType()),
    T.StructField("speed_sum", T.DecimalType(28, 6)), T.StructField("speed_n", T.LongType()),
    T.StructField("occ_sum", T.DecimalType(28, 6)), T.StructField("occ_n", T.LongType()),
    T.StructField("records", T.LongType())])
PROFILE_COLUMNS = ["location_id", "datetime", "traffic_volume", "avg_speed_kmh", "occupancy_pct"]


def _hourly_sums(rows: DataFrame) -> DataFrame:
    """Sums and counts of the current readings by month and hour."""
    vol = labels.usable_volume(F.col("traffic_volume"))
    return (current_readings(rows, [*PROFILE_COLUMNS, EVENT_MONTH])
            .groupBy(EVENT_MONTH, cal.hour_of("datetime").alias("hour"))
            .agg(F.sum(vol.cast("long")).alias("vol_sum"), F.count(vol).alias("vol_n"),
                 F.max(vol).alias("vol_max"),
                 exact_sum("avg_speed_kmh").alias("speed_sum"), F.count("avg_speed_kmh").alias("speed_n"),
                 exact_sum("occupancy_pct").alias("occ_sum"), F.count("occupancy_pct").alias("occ_n"),
                 F.count(F.lit(1)).alias("records")))


def profile_batch(batch: DataFrame, table_dir: str) -> None:
    """Merge a micro-batch into the sums of each month and hour."""
    merge_batch(_keyed(batch).select(*PROFILE_COLUMNS, "loaded_at", "reading_id"), table_dir, _hourly_sums)


def start_hourly_profile(spark: SparkSession, landing_dir: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1):
    return _start(spark, landing_dir, checkpoint_dir, max_files_per_trigger,
                  lambda batch: profile_batch(batch, table_dir))


def hourly_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hour-of-day profile combined from the sums of all months."""
    return (read_merged(spark, table_dir, PARTIAL_SCHEMA).groupBy("hour")
            .agg(round_ratio_half_up(F.sum("vol_sum"), F.sum("vol_n"), 1).alias("avg_traffic"),
                 round_ratio_half_up(F.sum("speed_sum"), F.sum("speed_n"), 1).alias("avg_speed"),
                 round_ratio_half_up(F.sum("occ_sum"), F.sum("occ_n"), 1).alias("avg_occ"),
                 F.max("vol_max").alias("max_traffic"),
                 F.sum("records").cast("long").alias("records")))


# ---- daily site volume with a lateness limit ---------------------------------

DAILY_SCHEMA = T.StructType([T.StructField("location_id", T.StringType()), T.StructField("day", T.DateType()),
                             T.StructField("readings", T.LongType()), T.StructField("total_volume", T.LongType()),
                             T.StructField("late_rows", T.LongType())])
DAILY_COLUMNS = ["location_id", "datetime", "traffic_volume", "loaded_at", "reading_id"]


def on_time(hours_after_day: int = ON_TIME_HOURS_AFTER_DAY):
    """loaded_at no later than ``hours_after_day`` hours after the end of datetime's day."""
    day_end = F.date_add(F.col("datetime").cast("date"), 1).cast("timestamp_ntz")
    limit = day_end + F.make_dt_interval(F.lit(0), F.lit(hours_after_day), F.lit(0), F.lit(0))
    return F.col("loaded_at") <= limit


def _daily_totals(rows: DataFrame) -> DataFrame:
    """Per site and day: readings and volume of what came on time, and how many rows did not."""
    keys, day = ["location_id", "day", EVENT_MONTH], F.col("datetime").cast("date")
    rows = rows.withColumns({"day": day, "_ok": F.coalesce(on_time(), F.lit(False))})
    winners = current_readings(rows.where("_ok"), [*keys, "traffic_volume"])
    volume = F.sum(labels.usable_volume(F.col("traffic_volume")).cast("long"))
    per_day = winners.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.coalesce(volume, F.lit(0)).alias("total_volume"))
    late = rows.where("NOT _ok").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("late_rows"))
    totals = ("readings", "total_volume", "late_rows")
    return per_day.join(late, keys, "full").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals])


def daily_batch(batch: DataFrame, table_dir: str) -> None:
    """Merge a micro-batch into the daily totals of each site; copies share a reading_id."""
    merge_batch(_keyed(batch).select(*DAILY_COLUMNS), table_dir, _daily_totals)


def start_site_daily_volume(spark: SparkSession, landing_dir: str, table_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int = 1):
    return _start(spark, landing_dir, checkpoint_dir, max_files_per_trigger,
                  lambda batch: daily_batch(batch, table_dir))


def site_daily_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_merged(spark, table_dir, DAILY_SCHEMA)


# ---- congestion alerts ---------------------------------------------------------

ALERT_SCHEMA = T.StructType([T.StructField("location_id", T.StringType()),
                             T.StructField("datetime", T.TimestampNTZType()),
                             T.StructField("first_alert_at", T.TimestampNTZType()),
                             T.StructField("reading_id", T.LongType()), T.StructField("ratio", T.DoubleType())])


def _first_alerts(rows: DataFrame) -> DataFrame:
    """The alerting row of each site and hour that was loaded first."""
    return (rows.groupBy("location_id", "datetime", EVENT_MONTH)
            .agg(F.min(F.struct("loaded_at", "reading_id", "ratio")).alias("_a"))
            .select("location_id", "datetime", F.col("_a.loaded_at").alias("first_alert_at"),
                    "_a.reading_id", "_a.ratio", EVENT_MONTH))


def alert_batch(batch: DataFrame, sites: DataFrame, table_dir: str, lane_capacity: int = LANE_CAPACITY) -> None:
    """Merge the severely congested rows of a micro-batch; each site and hour has one alert."""
    lanes = sites.where(F.col("lanes") > 0).select("location_id", "lanes")
    df = lookup_join(batch.where(F.col("traffic_volume").isNotNull()), lanes, "location_id", "inner")
    cap = F.col("lanes") * F.lit(lane_capacity)
    severe = (F.col("traffic_volume").cast("decimal(12,0)") / cap.cast("decimal(12,0)")
              > F.lit(ALERT_RATIO).cast("decimal(4,2)"))
    merge_batch(df.where(severe).select("location_id", "datetime", "loaded_at", "reading_id",
                                        (F.col("traffic_volume").cast("double") / cap).alias("ratio")),
                table_dir, _first_alerts)


def start_congestion_alerts(spark: SparkSession, landing_dir: str, sites: DataFrame, table_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int = 1):
    return _start(spark, landing_dir, checkpoint_dir, max_files_per_trigger,
                  lambda batch: alert_batch(batch, sites, table_dir))


def congestion_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_merged(spark, table_dir, ALERT_SCHEMA)


# ---- silent sites ----------------------------------------------------------------

STRETCH_SCHEMA = T.StructType([T.StructField("location_id", T.StringType()),
                               T.StructField("first_at", T.TimestampNTZType()),
                               T.StructField("last_at", T.TimestampNTZType()), T.StructField("batch", T.LongType())])


def _stretches(spark: SparkSession, table_dir: str, turn: int) -> DataFrame:
    return read_if_present(spark, f"{table_dir.rstrip('/')}/turn-{turn % 2}", STRETCH_SCHEMA)


def arrivals_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add a micro-batch's arrivals to each site's stretches of arrivals without a silence.

    Batches write to two folders in turn, so that a repeated batch finds the
    stretches as they were before it. They hold a row for each silence and site.
    """
    spark = batch.sparkSession
    arrived = (batch.where("location_id IS NOT NULL AND loaded_at IS NOT NULL")
               .select("location_id", F.col("loaded_at").alias("first_at"), F.col("loaded_at").alias("last_at")).distinct())
    known = _stretches(spark, table_dir, batch_id - 1).drop("batch")
    (episodes.arrival_stretches(known.unionByName(arrived)).withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/turn-{batch_id % 2}"))


def start_silent_sites(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1):
    stream = feed.readings_stream(spark, landing_dir, max_files_per_trigger)
    return feed.run_available(stream.writeStream.foreachBatch(
        lambda batch, batch_id: arrivals_batch(batch, batch_id, table_dir)), checkpoint_dir)


def silent_sites(spark: SparkSession, table_dir: str) -> DataFrame:
    """One alert for each silence of over a day up to the last batch; ``resumed_at`` is NULL while it lasts."""
    turns = [_stretches(spark, table_dir, turn) for turn in (0, 1)]
    newest = max(turns, key=lambda rows: rows.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
    return episodes.silences(newest.drop("batch"))
