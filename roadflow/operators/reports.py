"""Traffic reports over current readings.

Every report takes current readings (see ``operators.current``) and returns a
small aggregate. Grouping keys are coarse (hour, weekday, site, road,
weather class) and every aggregate is algebraic, so Spark combines partial
results on the map side and a hot key (a road carrying a large share of all
rows) costs no more than any other. Means are exact and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.functions.rounding import mean_half_up
from roadflow.operators import enrich as E
from roadflow.operators.joins import lookup_join
from roadflow.operators.timeseries import with_hour_offsets
from roadflow.schema import LANE_CAPACITY

VOL = "traffic_volume"


def _usable() -> F.Column:
    return labels.usable_volume(F.col(VOL))


def _mean_volume(places: int = 1) -> F.Column:
    return mean_half_up(_usable(), places, integral=True)


def dataset_summary(current: DataFrame, feature_count: int) -> DataFrame:
    """Record, site and year counts, column count and time span, one row.

    Counts per (site, year) first, so the exact distinct counts run over
    that small table rather than over every reading.
    """
    per = (current.groupBy("location_id", F.year("datetime").alias("_year"))
           .agg(F.count(F.lit(1)).alias("_n"), F.min("datetime").alias("_first"),
                F.max("datetime").alias("_last")))
    return per.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_records"),
        F.count_distinct("location_id").alias("locations"),
        F.count_distinct("_year").alias("years"),
        F.lit(feature_count).cast("int").alias("features"),
        F.min("_first").alias("first_hour"),
        F.max("_last").alias("last_hour"),
    )


def hourly_traffic(current: DataFrame) -> DataFrame:
    """Per hour of day: mean volume, speed and occupancy, peak volume, records."""
    return (current.groupBy(cal.hour_of("datetime").alias("hour"))
            .agg(_mean_volume().alias("avg_traffic"),
                 mean_half_up("avg_speed_kmh", 1).alias("avg_speed"),
                 mean_half_up("occupancy_pct", 1).alias("avg_occ"),
                 F.max(_usable()).alias("max_traffic"),
                 F.count(F.lit(1)).alias("records")))


def location_stats(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: mean and peak volume, mean speed and occupancy, incidents, records.

    Aggregates first and joins site names to the (small) result.
    """
    per_site = (current.groupBy("location_id")
                .agg(_mean_volume().alias("avg_traffic"),
                     F.max(_usable()).alias("max_traffic"),
                     mean_half_up("avg_speed_kmh", 1).alias("avg_speed"),
                     mean_half_up("occupancy_pct", 1).alias("avg_occupancy"),
                     F.coalesce(F.sum("incident_flag"), F.lit(0)).cast("long").alias("total_incidents"),
                     F.count(F.lit(1)).alias("records")))
    names = sites.select("location_id", "location_name")
    return (lookup_join(per_site, names, "location_id", "left")
            .select("location_id", "location_name", "avg_traffic", "max_traffic", "avg_speed",
                    "avg_occupancy", "total_incidents", "records"))


def weather_impact(current: DataFrame) -> DataFrame:
    """Per weather class (case and spaces ignored): mean volume and speed, occurrences."""
    return (current.groupBy(labels.weather_class(F.col("weather_main")).alias("weather_main"))
            .agg(_mean_volume().alias("avg_traffic"),
                 mean_half_up("avg_speed_kmh", 1).alias("avg_speed"),
                 F.count(F.lit(1)).alias("occurrences")))


def congestion_heatmap(current: DataFrame) -> DataFrame:
    """Weekday x hour cells: whole-number mean volume, mean occupancy, class label."""
    cells = (current.groupBy(cal.weekday_of("datetime").alias("day_of_week"),
                             cal.hour_of("datetime").alias("hour"))
             .agg(_mean_volume(0).alias("avg_traffic"),
                  mean_half_up("occupancy_pct", 1).alias("avg_occ")))
    return (cells.withColumn("day_name", cal.day_name(F.col("day_of_week")))
                 .withColumn("congestion", labels.volume_class(F.col("avg_traffic"))))


def _top_hour(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group, the hour with the highest avg_traffic; ties to the earliest hour.

    A group holds at most 24 cells, so the ranking window is small.
    """
    w = Window.partitionBy(*by).orderBy(F.col("avg_traffic").desc(), F.col("hour").asc())
    return (cells.where(F.col("avg_traffic").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def peak_hours(current: DataFrame) -> DataFrame:
    """Per weekday, the hour with the highest mean volume (rounded to one place first)."""
    cells = (current.groupBy(cal.weekday_of("datetime").alias("day_of_week"),
                             cal.hour_of("datetime").alias("hour"))
             .agg(_mean_volume().alias("avg_traffic")))
    return (_top_hour(cells, ["day_of_week"])
            .withColumn("day_name", cal.day_name(F.col("day_of_week")))
            .select("day_of_week", "hour", "avg_traffic", "day_name"))


def busiest_slot(peaks: DataFrame) -> DataFrame:
    """The single busiest weekday-hour of ``peak_hours``; ties to the earlier weekday."""
    top = peaks.orderBy(F.col("avg_traffic").desc(), F.col("day_of_week").asc()).limit(1)
    return top.select(F.col("day_name").alias("peak_day"), F.col("hour").alias("peak_hour"),
                      F.col("avg_traffic").alias("peak_volume"))


def site_peak_hours(current: DataFrame) -> DataFrame:
    """Per site and weekday, the busiest hour by rounded mean volume."""
    cells = (current.groupBy("location_id", cal.weekday_of("datetime").alias("day_of_week"),
                             cal.hour_of("datetime").alias("hour"))
             .agg(_mean_volume().alias("avg_traffic")))
    return _top_hour(cells, ["location_id", "day_of_week"]).select(
        "location_id", "day_of_week", "hour", "avg_traffic")


def site_hour_profile(current: DataFrame) -> DataFrame:
    """Per site, weekday and hour: count, min, max and unrounded mean of usable volumes."""
    usable = current.where(labels.is_usable_volume(F.col(VOL)))
    return (usable.groupBy("location_id", cal.weekday_of("datetime").alias("day_of_week"),
                           cal.hour_of("datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min(VOL).alias("min_traffic"),
                 F.max(VOL).alias("max_traffic"),
                 (F.sum(F.col(VOL).cast("long")) / F.count(F.lit(1))).alias("avg_traffic")))


def _with_total(agg: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row of a small aggregate."""
    return agg.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")


def road_stats(current: DataFrame) -> DataFrame:
    """Per road (trimmed, upper case): sites, records, volume stats, incidents, share."""
    per_road = (current.groupBy(labels.road_key(F.col("road")).alias("road"))
                .agg(F.count_distinct("location_id").alias("sites"),
                     F.count(F.lit(1)).alias("records"),
                     _mean_volume().alias("avg_traffic"),
                     F.max(_usable()).alias("max_traffic"),
                     F.sum("incident_flag").cast("long").alias("total_incidents")))
    total = current.agg(F.count(F.lit(1)).alias("_all"))
    return (_with_total(per_road, total)
            .withColumn("share", F.col("records") / F.col("_all")).drop("_all"))


def holiday_impact(current: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per holiday (and 'None'): days, records, mean volume, ratio to ordinary days."""
    df = current.transform(E.join_holidays, holidays)
    groups = (df.groupBy("holiday_name")
              .agg(F.count_distinct(F.col("datetime").cast("date")).alias("days"),
                   F.count(F.lit(1)).alias("records"),
                   _mean_volume().alias("avg_traffic"),
                   F.sum(_usable().cast("long")).alias("_sum"),
                   F.count(_usable()).alias("_n")))
    normal = (groups.where(F.col("holiday_name") == "None")
              .select((F.col("_sum") / F.col("_n")).alias("_normal")))
    mean = F.col("_sum") / F.col("_n")
    return (_with_total(groups, normal)
            .withColumn("ratio_to_normal",
                        F.when((F.col("_n") > 0) & (F.col("_normal") != 0), mean / F.col("_normal")))
            .select("holiday_name", "days", "records", "avg_traffic", "ratio_to_normal"))


def season_weather_impact(current: DataFrame) -> DataFrame:
    """Per season and weather class: mean volume and speed, occurrences."""
    return (current.groupBy(cal.season_of_month(F.month("datetime")).alias("season"),
                            labels.weather_class(F.col("weather_main")).alias("weather_main"))
            .agg(_mean_volume().alias("avg_traffic"),
                 mean_half_up("avg_speed_kmh", 1).alias("avg_speed"),
                 F.count(F.lit(1)).alias("occurrences")))


def congestion_level_counts(current: DataFrame, sites: DataFrame,
                            lane_capacity: int = LANE_CAPACITY) -> DataFrame:
    """Per site and congestion level: readings and share of the site's readings."""
    lanes = sites.where(F.col("lanes") > 0).select("location_id", "lanes")
    df = lookup_join(current.where(labels.is_usable_volume(F.col(VOL))), lanes, "location_id", "inner")
    cap = (F.col("lanes") * F.lit(lane_capacity)).cast("decimal(12,0)")
    ratio = F.least(F.col(VOL).cast("decimal(12,0)"), cap) / cap
    counts = (df.groupBy("location_id", labels.congestion_level(ratio).alias("congestion_level"))
              .agg(F.count(F.lit(1)).alias("readings")))
    w = Window.partitionBy("location_id")
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(w))


def incident_rates(current: DataFrame) -> DataFrame:
    """Per hour and weather class: readings with a known flag, incidents, rate."""
    df = current.where(F.col("incident_flag").isNotNull())
    return (df.groupBy(cal.hour_of("datetime").alias("hour"),
                       labels.weather_class(F.col("weather_main")).alias("weather_main"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("incident_flag").cast("long").alias("incidents"))
            .withColumn("rate", F.col("incidents") / F.col("readings")))


def demand_band_outliers(current: DataFrame, sites: DataFrame, holidays: DataFrame,
                         conditions: DataFrame) -> DataFrame:
    """Per site: readings with a band, counts below and above it, outside share."""
    lanes = sites.where(F.col("lanes").isNotNull()).select("location_id", "lanes")
    df = (lookup_join(current.where(labels.is_usable_volume(F.col(VOL))), lanes, "location_id", "inner")
          .transform(E.join_holiday_factor, holidays)
          .transform(E.join_weather, conditions)
          .transform(E.with_demand_band)
          .where(F.col("band_low").isNotNull() & F.col("band_high").isNotNull()))
    return (df.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col(VOL) < F.col("band_low"), 1)).alias("below"),
                 F.count(F.when(F.col(VOL) > F.col("band_high"), 1)).alias("above"))
            .withColumn("outside_share", (F.col("below") + F.col("above")) / F.col("readings")))


def speed_deviation(current: DataFrame, sites: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per site: mean and mean absolute gap between observed and expected speed, slow share."""
    s = sites.select("location_id", "lanes", "speed_limit")
    df = (lookup_join(current, s, "location_id", "left")
          .transform(E.join_weather, conditions)
          .transform(E.with_speed_estimate)
          .where(F.col("speed_gap").isNotNull()))
    return (df.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("speed_gap").alias("mean_gap"),
                 F.avg(F.abs("speed_gap")).alias("mean_abs_gap"),
                 (F.count(F.when(F.col("speed_gap") < -10, 1)) / F.count(F.lit(1))).alias("slow_share")))


def kpi_summary(summary: DataFrame, hourly: DataFrame, slot: DataFrame,
                comparison: DataFrame | None, analysis_engine: str, run_time) -> DataFrame:
    """The one-row dashboard summary.

    overall_avg is the unweighted mean of the hourly rounded means, rounded
    half to even; model scores come from the comparison's 'rf' row. Any
    missing input gives NULLs, never made-up values.
    """
    spark = summary.sparkSession
    totals = summary.select("total_records", "locations")
    overall = hourly.agg(
        F.bround(F.sum(F.col("avg_traffic").cast("decimal(20,1)")) / F.count("avg_traffic"), 0)
        .cast("double").alias("overall_avg"))
    row = (totals.withColumn("_one", F.lit(1))
           .join(overall.withColumn("_one", F.lit(1)), "_one", "full"))
    row = row.join(slot.withColumn("_one", F.lit(1)), "_one", "left")
    if comparison is not None:
        rf = (comparison.where(F.col("model") == "rf")
              .select(F.round(F.col("r2").cast("decimal(38,18)"), 4).cast("double").alias("model_r2"),
                      F.round(F.col("rmse").cast("decimal(38,18)"), 2).cast("double").alias("model_rmse"))
              .limit(1))
    else:
        rf = spark.createDataFrame([], "model_r2 double, model_rmse double")
    row = row.join(rf.withColumn("_one", F.lit(1)), "_one", "left")
    stamp = run_time.strftime("%Y-%m-%d %H:%M") if run_time is not None else None
    return row.select(
        "total_records", "locations", "overall_avg", "peak_hour", "peak_day", "peak_volume",
        "model_r2", "model_rmse", F.lit(analysis_engine).cast("string").alias("analysis_engine"),
        F.lit(stamp).cast("string").alias("last_updated"))


def site_weekly_trend(current: DataFrame) -> DataFrame:
    """Per site and ISO week (starting Monday): readings, usable-volume total and mean,
    and the change of the total from the site's previous week with readings.

    The ordering window runs over the weekly aggregate (one row per site-week).
    """
    week_start = F.date_sub(F.col("datetime").cast("date"), cal.weekday_of("datetime"))
    weeks = (current.groupBy("location_id", week_start.alias("week_start"))
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.coalesce(F.sum(_usable().cast("long")), F.lit(0)).alias("total_volume"),
                  _mean_volume().alias("avg_traffic")))
    w = Window.partitionBy("location_id").orderBy("week_start")
    prev = F.lag("total_volume").over(w)
    return weeks.withColumn("change_pct", F.when(prev > 0, (F.col("total_volume") - prev) * 100.0 / prev))


def incident_impact(current: DataFrame) -> DataFrame:
    """Per road: mean speed and mean usable volume in hours with and without a logged incident."""
    df = current.where(F.col("incident_flag").isNotNull())
    inc = F.col("incident_flag") == 1
    return (df.groupBy(labels.road_key(F.col("road")).alias("road"))
            .agg(F.count(F.when(inc, 1)).alias("incident_hours"),
                 F.count(F.when(~inc, 1)).alias("normal_hours"),
                 mean_half_up(F.when(inc, F.col("avg_speed_kmh")), 1).alias("incident_speed"),
                 mean_half_up(F.when(~inc, F.col("avg_speed_kmh")), 1).alias("normal_speed"),
                 mean_half_up(F.when(inc, _usable()), 1, integral=True).alias("incident_traffic"),
                 mean_half_up(F.when(~inc, _usable()), 1, integral=True).alias("normal_traffic")))


def annual_daily_traffic(current: DataFrame) -> DataFrame:
    """Per site and year: average daily traffic over the months that have a volume for every hour of the week.

    Each hour of the week is averaged first and weighted by how often it occurs
    in the month, so missing hours don't shift the result.
    """
    month = F.trunc(F.col("datetime").cast("date"), "month")
    slots = (current.where(_usable().isNotNull())
             .groupBy("location_id", month.alias("_month"), cal.weekday_of("datetime").alias("_day"),
                      cal.hour_of("datetime").alias("_hour"))
             .agg(F.avg(VOL).alias("_mean")))
    days = F.dayofmonth(F.last_day("_month"))
    fifth = F.pmod(F.col("_day") - cal.weekday_of("_month"), F.lit(7)) < days - 28
    months = (slots.groupBy("location_id", "_month")
              .agg(F.count(F.lit(1)).alias("_slots"),
                   F.sum(F.col("_mean") * F.when(fifth, 5).otherwise(4)).alias("_total"))
              .where(F.col("_slots") == 7 * 24))
    return (months.groupBy("location_id", F.year("_month").alias("year"))
            .agg(F.count(F.lit(1)).cast("int").alias("months"), (F.sum("_total") / F.sum(days)).alias("aadt")))


def weather_delay_effect(current: DataFrame, hours: int = 3) -> DataFrame:
    """Mean volume in each of the first ``hours`` after a weather class begins, and in steady hours (phase 0).

    typical_traffic averages the site's usual volume at the same weekdays and
    hours, which separates the weather from the time of day.
    """
    rows = with_hour_offsets(current.withColumn("weather_main", labels.weather_class(F.col("weather_main"))),
                             ["weather_main"], range(1, hours + 1))
    phase, same = None, F.lit(True)
    for k in range(1, hours + 1):
        began = same & (F.col(f"weather_main__{k}") != F.col("weather_main"))
        phase = F.when(began, k) if phase is None else phase.when(began, k)
        same = same & (F.col(f"weather_main__{k}") == F.col("weather_main"))
    rows = (rows.withColumn("phase", phase.when(same, 0)).where(F.col("phase").isNotNull() & _usable().isNotNull())
            .withColumn("day_of_week", cal.weekday_of("datetime")).withColumn("hour", cal.hour_of("datetime")))
    usual = site_hour_profile(current).select("location_id", "day_of_week", "hour", "avg_traffic")
    return (rows.join(usual, ["location_id", "day_of_week", "hour"], "left").groupBy("weather_main", "phase")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(VOL).alias("avg_traffic"),
                 F.avg("avg_traffic").alias("typical_traffic")))


def site_report(current: DataFrame, location_id: str | None = None) -> DataFrame:
    """Hourly profile, weekday peaks, weather effect and heatmap of one site, each in reading order.

    Without ``location_id`` it takes the site with the most readings (ties to the
    first id); an unknown site gives no rows.
    """
    if location_id is not None:
        own = current.where(F.col("location_id") == location_id)
        site = own.select("location_id").limit(1)
    else:
        site = (current.groupBy("location_id").count().orderBy(F.desc("count"), "location_id")
                .limit(1).select("location_id"))
        own = current.join(F.broadcast(site), "location_id")     # one row
    weekday = ["day_of_week", "hour"]
    parts = [("hourly", hourly_traffic(own), F.format_string("%02d:00", "hour"), ["hour"]),
             ("peaks", peak_hours(own), F.col("day_name"), weekday),
             ("weather", weather_impact(own).withColumn("hour", F.lit(None).cast("int")), F.col("weather_main"),
              [F.desc_nulls_last("avg_traffic"), F.asc_nulls_last("weather_main")]),
             ("heatmap", congestion_heatmap(own), F.col("day_name"), weekday)]
    out = None
    for name, rows, label, order in parts:      # at most 168 rows each, but for weather classes
        w = Window.partitionBy(F.lit(name)).orderBy(*order)
        part = rows.select(F.lit(name).alias("report"), F.row_number().over(w).alias("position"),
                           label.alias("label"), F.col("hour").cast("int").alias("hour"),
                           F.col("avg_traffic").cast("double").alias("avg_traffic"))
        out = part if out is None else out.unionByName(part)
    return (out.withColumn("_one", F.lit(1)).join(F.broadcast(site.withColumn("_one", F.lit(1))), "_one")
            .select("location_id", "report", "position", "label", "hour", "avg_traffic"))
