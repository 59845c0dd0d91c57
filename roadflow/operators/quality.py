"""Validation, curation, batch upserts and feed-health checks for raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.operators.current import current_readings
from roadflow.operators.joins import lookup_join
from roadflow.operators.spread import spread
from roadflow.schema import LANE_CAPACITY, READINGS_COLUMNS

# Validation rules in the order they are reported; the first failing rule is the reason.
REASON_MISSING_KEY = "missing_key"
REASON_NOT_ON_HOUR = "not_on_hour"
REASON_NEGATIVE_VOLUME = "negative_volume"
REASON_UNKNOWN_SITE = "unknown_site"

LATE_AFTER_HOURS = 24


def with_rejection_reason(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Adds ``reason``: the first validation rule a row fails, NULL for valid rows.

    Rules: both keys present; datetime on the hour; volume not negative (a
    NULL volume passes); location_id in the site registry (exact match).
    """
    known = sites.select("location_id").distinct().withColumn("_known", F.lit(True))
    df = lookup_join(readings, known, "location_id", "left")
    reason = (F.when(F.col("location_id").isNull() | F.col("datetime").isNull(), REASON_MISSING_KEY)
               .when(~cal.is_on_hour(F.col("datetime")), REASON_NOT_ON_HOUR)
               .when(F.col("traffic_volume") < 0, REASON_NEGATIVE_VOLUME)
               .when(F.col("_known").isNull(), REASON_UNKNOWN_SITE))
    return df.withColumn("reason", reason).drop("_known")


def quarantine(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Every invalid input row (repeats included) with its reason."""
    return (with_rejection_reason(readings, sites).where(F.col("reason").isNotNull())
            .select("reading_id", "location_id", "datetime", "traffic_volume", "loaded_at", "reason"))


def curate(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Valid rows reduced to the current version of each (location_id, datetime)."""
    valid = with_rejection_reason(readings, sites).where(F.col("reason").isNull()).drop("reason")
    return current_readings(valid, READINGS_COLUMNS)


def write_curated(curated: DataFrame, rejected: DataFrame, target_dir: str) -> tuple[str, str]:
    """Write the curated table partitioned by year, and the quarantine beside it.

    Both writes replace what the paths held, so a rerun (or a run restarted
    after a stop) leaves exactly the table one clean run writes.
    """
    curated_path = f"{target_dir.rstrip('/')}/readings"
    quarantine_path = f"{target_dir.rstrip('/')}/quarantine"
    (curated.withColumn("year", F.year("datetime"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(curated_path))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return curated_path, quarantine_path


UPSERT_COLUMNS = ["location_id", "datetime", "reading_id", "traffic_volume", "occupancy_pct",
                  "avg_speed_kmh", "incident_flag", "weather_main", "weather_desc", "loaded_at"]


def upserted(stored: DataFrame) -> DataFrame:
    """Arrived rows merged: per key the winning row, its versions and first load.

    The winner has the latest loaded_at, ties to the larger reading_id;
    ``versions`` counts distinct rows (copies share a reading_id). A key has few,
    so they are collected in the one shuffle that finds the winner.
    """
    carried = [c for c in UPSERT_COLUMNS if c not in ("location_id", "datetime", "loaded_at", "reading_id")]
    agg = (stored.groupBy("location_id", "datetime")
           .agg(F.max(F.struct("loaded_at", "reading_id", *carried)).alias("_v"),
                F.size(F.collect_set("reading_id")).cast("long").alias("versions"),
                F.min("loaded_at").alias("first_loaded_at")))
    return agg.select(
        "location_id", "datetime", *[F.col(f"_v.{c}").alias(c) for c in
                                     ["reading_id", *carried, "loaded_at"]],
        "versions", "first_loaded_at")


def quality_report(readings: DataFrame, sites: DataFrame,
                   lane_capacity: int = LANE_CAPACITY) -> DataFrame:
    """Per site: rows, repeats, corrections, missing and impossible values, lateness, gaps.

    Built as a chain of aggregates of falling size: distinct rows (keyed by
    site and reading_id, so copies collapse map-side), then per site and
    hour, then per site. No step holds a whole site in one task, and tasks hold
    about as many rows however large the feed is.
    """
    base = readings.where(F.col("location_id").isNotNull())
    lanes = sites.select("location_id", "lanes")
    rows = (base.groupBy("location_id", "reading_id", "datetime", "traffic_volume", "loaded_at")
            .agg(F.count(F.lit(1)).alias("copies")))
    rows = lookup_join(spread(rows, readings.count(), "location_id", "datetime"), lanes, "location_id", "left")
    has_dt = F.col("datetime").isNotNull()
    vol = F.col("traffic_volume")
    late = F.col("loaded_at") > cal.hours_before(F.col("datetime"), -LATE_AFTER_HOURS)

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0))

    per_key = (rows.groupBy("location_id", "datetime")
               .agg(F.sum("copies").alias("rows"),
                    F.count(F.lit(1)).alias("distinct_rows"),
                    copies_where(vol.isNull()).alias("null_volume"),
                    copies_where(has_dt & (vol < 0)).alias("negative_volume"),
                    copies_where(has_dt & F.col("lanes").isNotNull()
                                 & (vol > F.col("lanes") * F.lit(lane_capacity))).alias("over_capacity"),
                    copies_where(has_dt & late).alias("late_rows")))
    hour = cal.truncate_to_hour(F.col("datetime"))
    per_site = (per_key.groupBy("location_id")
                .agg(F.sum("rows").alias("rows"),
                     (F.sum("rows") - F.sum("distinct_rows")).alias("duplicate_rows"),
                     F.count(F.when(has_dt & (F.col("distinct_rows") > 1), 1)).alias("corrected_keys"),
                     F.sum("null_volume").alias("null_volume"),
                     F.sum("negative_volume").alias("negative_volume"),
                     F.sum("over_capacity").alias("over_capacity"),
                     F.sum("late_rows").alias("late_rows"),
                     F.min(hour).alias("first_hour"),
                     F.max(hour).alias("last_hour"),
                     F.count_distinct(hour).alias("_present")))
    span = (cal.epoch_seconds(F.col("last_hour")) - cal.epoch_seconds(F.col("first_hour"))) / 3600 + 1
    known = sites.select("location_id").distinct().withColumn("known_site", F.lit(True))
    out = lookup_join(per_site, known, "location_id", "left")
    return out.select(
        "location_id", F.col("rows").cast("long"), F.col("duplicate_rows").cast("long"),
        F.col("corrected_keys").cast("long"), F.col("null_volume").cast("long"),
        F.col("negative_volume").cast("long"), F.col("over_capacity").cast("long"),
        F.col("late_rows").cast("long"), "first_hour", "last_hour",
        F.when(F.col("first_hour").isNotNull(), span - F.col("_present")).cast("long").alias("missing_hours"),
        F.coalesce(F.col("known_site"), F.lit(False)).alias("known_site"))


def present_hours(readings: DataFrame) -> DataFrame:
    """Distinct (location_id, hour) pairs with at least one row."""
    return (readings.where(F.col("location_id").isNotNull() & F.col("datetime").isNotNull())
            .select("location_id", cal.truncate_to_hour(F.col("datetime")).alias("hour"))
            .distinct())


def outage_runs(readings: DataFrame) -> DataFrame:
    """Maximal runs of absent hours between each site's first and last present hour.

    Gap boundaries are found with anti-joins on (site, hour + 1) and
    (site, hour - 1), which shuffle on the fine site-hour key. Only the
    boundary rows (two per gap) are then paired in time order, so no step
    orders a whole site's history.
    """
    hours = present_hours(readings)
    bounds = hours.groupBy("location_id").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    present = hours.select("location_id", F.col("hour").alias("t"))
    after = hours.select("location_id", cal.hours_before(F.col("hour"), -1).alias("t"))
    before = hours.select("location_id", cal.hours_before(F.col("hour"), 1).alias("t"))
    starts = (after.join(present, ["location_id", "t"], "left_anti")
              .join(bounds, "location_id").where(F.col("t") < F.col("_last"))
              .select("location_id", "t", F.lit(0).alias("kind")))
    ends = (before.join(present, ["location_id", "t"], "left_anti")
            .join(bounds, "location_id").where(F.col("t") > F.col("_first"))
            .select("location_id", "t", F.lit(1).alias("kind")))
    edges = starts.unionByName(ends)
    w = Window.partitionBy("location_id").orderBy("t", "kind")
    paired = (edges.withColumn("gap_end", F.lead("t").over(w))
              .where(F.col("kind") == 0)
              .select("location_id", F.col("t").alias("gap_start"), "gap_end"))
    span = (cal.epoch_seconds(F.col("gap_end")) - cal.epoch_seconds(F.col("gap_start"))) / 3600 + 1
    return paired.withColumn("hours", span.cast("long"))


def densify_hourly(readings: DataFrame) -> DataFrame:
    """Every hour between each site's first and last reading, with the hour's volume.

    The volume is that of the latest-loaded row whose datetime falls in the
    hour (ties to the larger reading_id); filled hours have present = false.
    """
    keyed = (readings.where(F.col("location_id").isNotNull() & F.col("datetime").isNotNull())
             .withColumn("hour", cal.truncate_to_hour(F.col("datetime"))))
    latest = (keyed.groupBy("location_id", "hour")
              .agg(F.max(F.struct("loaded_at", "reading_id", "traffic_volume")).alias("_v")))
    bounds = latest.groupBy("location_id").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    grid = bounds.select("location_id", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    joined = grid.join(latest, ["location_id", "hour"], "left")
    return joined.select("location_id", F.col("hour").alias("datetime"),
                         F.col("_v.traffic_volume").alias("traffic_volume"),
                         F.col("_v").isNotNull().alias("present"))


def fill_missing_volumes(readings: DataFrame) -> DataFrame:
    """Each site's whole hourly series; gaps take the mean of the nearest volumes whole weeks before and after.

    Only observed volumes are used. ``source`` is 'observed', 'estimated' or
    'none'. Work is split by site and hour of the week.
    """
    hours = densify_hourly(readings).withColumn("_seen", labels.usable_volume(F.col("traffic_volume")))
    slot = F.pmod(F.floor(cal.epoch_seconds(F.col("datetime")) / cal.SECONDS_PER_HOUR), F.lit(7 * 24))
    w = Window.partitionBy("location_id", slot).orderBy("datetime")
    hours = (hours.withColumn("_before", F.last("_seen", True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_after", F.first("_seen", True).over(w.rowsBetween(1, Window.unboundedFollowing))))
    estimate = (F.coalesce("_before", "_after").cast("double") + F.coalesce("_after", "_before")) / 2
    return hours.select("location_id", "datetime", F.coalesce(F.col("_seen").cast("double"), estimate).alias("volume"),
                        F.when(F.col("_seen").isNotNull(), "observed").when(estimate.isNotNull(), "estimated")
                        .otherwise("none").alias("source"))
