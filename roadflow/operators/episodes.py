"""Runs at a site: repeated volumes, traffic jams, and stretches without an arrival.

Readings that may belong to a run of consecutive hours are numbered in time
order; within a run the hour and that number grow together, so their difference
names the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.schema import LANE_CAPACITY

JAM_RATIO, SEVERE_RATIO = 0.75, 0.90
SILENT_HOURS = 24


def _with_runs(rows: DataFrame, *alike: str) -> DataFrame:
    """Adds ``_past_hour`` and ``_run``, which with site and ``alike`` name a series of rows one hour apart."""
    rows = rows.withColumn("_past_hour", F.col("datetime") - cal.truncate_to_hour("datetime"))
    w = Window.partitionBy("location_id", "_past_hour", *alike).orderBy("datetime")
    hour = F.floor(cal.epoch_seconds(F.col("datetime")) / cal.SECONDS_PER_HOUR)
    return rows.withColumn("_run", hour - F.row_number().over(w))


def stuck_volume_runs(current: DataFrame) -> DataFrame:
    """Runs of two hours or more with one repeated volume above 0.

    Most volumes don't repeat; they are dropped before runs are grouped, which
    would otherwise hold a group for nearly every reading.
    """
    rows = _with_runs(current.where(F.col("traffic_volume") > 0), "traffic_volume")
    w = Window.partitionBy("location_id", "_past_hour", "traffic_volume").orderBy("datetime")
    rows = (rows.withColumns({"_before": F.lag("_run").over(w), "_after": F.lead("_run").over(w)})
            .where("_before = _run OR _after = _run"))
    return (rows.groupBy("location_id", "_past_hour", "traffic_volume", "_run")
            .agg(F.min("datetime").alias("run_start"), F.max("datetime").alias("run_end"),
                 F.count(F.lit(1)).alias("hours"))
            .where(F.col("hours") > 1)
            .select("location_id", "run_start", "run_end", "hours", "traffic_volume"))


def congestion_episodes(current: DataFrame, sites: DataFrame, lane_capacity: int = LANE_CAPACITY) -> DataFrame:
    """Runs of hours in which a site uses over 75 % of its capacity, with the hours over 90 % and the peak."""
    lanes = sites.where(F.col("lanes") > 0).select("location_id", "lanes")
    ratio = F.least(F.lit(1.0), F.col("traffic_volume") / labels.capacity(F.col("lanes"), lane_capacity))
    rows = (current.where(labels.is_usable_volume(F.col("traffic_volume"))).join(lanes, "location_id")
            .withColumn("_ratio", ratio).where(F.col("_ratio") > JAM_RATIO))
    return (_with_runs(rows).groupBy("location_id", "_past_hour", "_run")
            .agg(F.min("datetime").alias("episode_start"), F.max("datetime").alias("episode_end"),
                 F.count(F.lit(1)).alias("hours"), F.count_if(F.col("_ratio") > SEVERE_RATIO).alias("severe_hours"),
                 F.max("_ratio").alias("peak_ratio"))
            .drop("_past_hour", "_run"))


def arrival_stretches(stretches: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Join stretches of arrivals (location_id, first_at, last_at) with no more than ``hours`` between them.

    A single arrival is a stretch of its own. The result doesn't depend on the
    order in which arrivals are added, or on how often.
    """
    order = Window.partitionBy("location_id").orderBy("first_at", "last_at")
    reached = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("first_at") > reached + F.make_dt_interval(hours=F.lit(hours)))
    numbered = stretches.withColumn("_begins", begins.cast("int")).withColumn(
        "_stretch", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("location_id", "_stretch")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("_stretch"))


def silences(stretches: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Each site's silences between its joined stretches, and that since the last one if it is over ``hours`` old.

    ``resumed_at`` is NULL while a site is silent; the latest arrival of any site is the present.
    """
    after = F.lead("first_at").over(Window.partitionBy("location_id").orderBy("first_at"))
    alert_at = F.col("last_at") + F.make_dt_interval(hours=F.lit(hours))
    now = stretches.agg(F.max("last_at").alias("_now")).withColumn("_one", F.lit(1))      # one row
    return (stretches.select("location_id", F.col("last_at").alias("silent_since"), alert_at.alias("alert_at"),
                             after.alias("resumed_at"), F.lit(1).alias("_one"))
            .join(F.broadcast(now), "_one").where(F.col("resumed_at").isNotNull() | (F.col("_now") > F.col("alert_at")))
            .drop("_one", "_now"))
