"""Per-site time-series operators: hour-exact lookbacks, splits and scaling.

Lookbacks are computed with range windows over epoch seconds, so "k hours
earlier" means exactly that and a missing hour gives NULL rather than an
older row. The window is partitioned by site *and* a fixed time bucket; rows
near the end of a bucket are copied into the next bucket (a halo as wide as
the longest lookback) so every row sees its full history. A partition thus
holds at most one bucket of one site, however long a site's history or
however many sites there are, and the halo adds a small, fixed fraction of
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels

H = cal.SECONDS_PER_HOUR
LAGS = (1, 2, 3, 6, 12, 24)
ROLLING_SIZES = (3, 6, 12)
SEQUENCE_LENGTH = 24
SEQUENCE_FEATURES = ("traffic_volume", "hour_sin", "hour_cos", "temp_celsius", "rain_1h")
FORECAST_FEATURES = ["lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "lag_24",
                     "rolling_mean_3", "rolling_mean_6", "rolling_mean_12",
                     "hour_sin", "hour_cos", "day", "temp_celsius", "rain_1h", "clouds_all"]


def default_bucket_hours(max_offset: int) -> int:
    """Four weeks, or eight times the lookback when that is longer (halo at most 1/8)."""
    return max(672, 8 * max_offset)


def _lookback(df: DataFrame, longest: int, key: str, ts: str, bucket_hours: int | None) -> tuple[DataFrame, WindowSpec]:
    """Rows in buckets that begin with copies of the ``longest`` hours before them, and a window over a bucket.

    Rows whose ``_copy`` is 0 are the originals; ``_s`` are the epoch seconds of ``ts``.
    """
    bucket = (bucket_hours or default_bucket_hours(longest)) * H
    near_end = (F.col("_s") - F.col("_b0") * F.lit(bucket)) >= F.lit(bucket - longest * H)
    staged = (df.withColumn("_s", cal.epoch_seconds(F.col(ts))).withColumn("_b0", F.floor(F.col("_s") / F.lit(bucket)))
              .withColumn("_bs", F.when(near_end, F.array(F.col("_b0"), F.col("_b0") + 1))
                          .otherwise(F.array(F.col("_b0")))))
    staged = staged.select("*", F.posexplode("_bs").alias("_copy", "_bucket")).drop("_bs", "_b0")
    return staged, Window.partitionBy(key, "_bucket").orderBy("_s")


def with_hour_offsets(df: DataFrame, columns: Sequence[str], offsets: Sequence[int],
                      key: str = "location_id", ts: str = "datetime",
                      bucket_hours: int | None = None) -> DataFrame:
    """Adds ``<column>__<k>``: the column's value in the same key's row exactly k hours earlier.

    Expects at most one row per (key, ts), such as current readings. NULL
    when no row exists at that hour.
    """
    offsets = sorted(set(int(k) for k in offsets))
    staged, w = _lookback(df, max(offsets), key, ts, bucket_hours)
    looked = [F.max(F.col(c)).over(w.rangeBetween(-k * H, -k * H)).alias(f"{c}__{k}")
              for c in columns for k in offsets]
    return (staged.select("*", *looked).where(F.col("_copy") == 0)
            .drop("_copy", "_bucket", "_s"))


def _usable_current(current: DataFrame) -> DataFrame:
    return current.withColumn("_vol", labels.usable_volume(F.col("traffic_volume")))


def _mean_of(cols: list[Column]) -> Column:
    total = cols[0].cast("long")
    for c in cols[1:]:
        total = total + c.cast("long")
    return total / F.lit(float(len(cols)))


def lag_features(current: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """lag_k: the site's usable volume exactly k hours earlier (NULL when absent or unusable)."""
    df = with_hour_offsets(_usable_current(current), ["_vol"], lags)
    return df.select("location_id", "datetime",
                     *[F.col(f"_vol__{k}").alias(f"lag_{k}") for k in lags])


def _rolling(df: DataFrame, n: int, shift: int) -> Column:
    cols = [F.col("_vol") if shift + i == 0 else F.col(f"_vol__{shift + i}") for i in range(n)]
    complete = cols[0].isNotNull()
    for c in cols[1:]:
        complete = complete & c.isNotNull()
    return F.when(complete, _mean_of(cols))


def rolling_means(current: DataFrame, sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """Trailing means of usable volume over n hours, with and without the current hour.

    rolling_mean_n covers the n hours ending at the reading; prior_mean_n the
    n hours ending one hour before. NULL unless every hour has a usable volume.
    """
    longest = max(sizes)
    df = with_hour_offsets(_usable_current(current), ["_vol"], range(1, longest + 1))
    return df.select("location_id", "datetime",
                     *[_rolling(df, n, 0).alias(f"rolling_mean_{n}") for n in sizes],
                     *[_rolling(df, n, 1).alias(f"prior_mean_{n}") for n in sizes])


def feature_matrix(current: DataFrame) -> DataFrame:
    """The 15 forecasting features and the label for each usable current reading.

    Trailing means exclude the current hour, so the label never enters its
    own features. Rows with any NULL feature are left out.
    """
    offsets = sorted(set(LAGS) | set(range(1, max(ROLLING_SIZES) + 1)))
    df = with_hour_offsets(_usable_current(current), ["_vol"], offsets)
    sin, cos = cal.cyclic_hour(cal.hour_of(F.col("datetime")))
    out = df.select(
        "location_id", "datetime",
        *[F.col(f"_vol__{k}").alias(f"lag_{k}") for k in LAGS],
        *[_rolling(df, n, 1).alias(f"rolling_mean_{n}") for n in ROLLING_SIZES],
        sin.alias("hour_sin"), cos.alias("hour_cos"),
        cal.weekday_of(F.col("datetime")).alias("day"),
        "temp_celsius", "rain_1h", "clouds_all",
        F.col("_vol").alias("label"))
    complete = F.col("label").isNotNull()
    for c in FORECAST_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return out.where(complete)


def sequence_step() -> tuple[Column, Column]:
    """A current reading's usable volume, and its step features (null unless all are known)."""
    sin, cos = cal.cyclic_hour(cal.hour_of(F.col("datetime")))
    volume = labels.usable_volume(F.col("traffic_volume"))
    known = volume.isNotNull() & F.col("temp_celsius").isNotNull() & F.col("rain_1h").isNotNull()
    return volume, F.when(known, F.array(volume.cast("double"), sin, cos, F.col("temp_celsius"), F.col("rain_1h")))


def sequence_windows(current: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """24-hour input windows of five features, labelled with the following hour's volume.

    A step is complete when its hour has a usable volume and temperature and
    rain; only rows whose ``length`` previous hours are all complete are kept.
    Steps are ordered oldest first and left unscaled.
    """
    volume, step = sequence_step()
    staged, w = _lookback(current.select("location_id", "datetime", volume.alias("_vol"), step.alias("_step")),
                          length, "location_id", "datetime", None)
    hour = F.when(F.col("_step").isNotNull(), F.struct("_s", "_step"))
    before = F.collect_list(hour).over(w.rangeBetween(-length * H, -H))
    whole_hours = F.filter("_before", lambda h: (F.col("_s") - h["_s"]) % H == 0)
    return (staged.withColumn("_before", before).where((F.col("_copy") == 0) & F.col("_vol").isNotNull())
            .withColumn("_before", whole_hours).where(F.size("_before") == length)
            .select("location_id", "datetime", F.col("_vol").alias("label"), F.col("_before._step").alias("window")))


def chronological_split(rows: DataFrame, fraction: float = 0.8, key: str = "location_id",
                        ts: str = "datetime", bucket_hours: int = 672) -> DataFrame:
    """Adds ``split``: per key, the first floor(fraction * n) rows by time are 'train'.

    The rank of a row within its key is the count of rows in earlier time
    buckets (a small per-key, per-bucket table) plus its rank inside its own
    bucket, so no window spans a whole key.
    """
    bucket = bucket_hours * H
    df = rows.withColumn("_b", F.floor(cal.epoch_seconds(F.col(ts)) / F.lit(bucket)))
    counts = df.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wk = Window.partitionBy(key).orderBy("_b")
    counts = (counts
              .withColumn("_before", F.coalesce(F.sum("_c").over(
                  wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
              .drop("_c"))
    df = df.join(counts, [key, "_b"])
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(key, "_b").orderBy(ts))
    cutoff = F.floor(F.col("_n").cast("decimal(20,0)") * F.lit(fraction).cast("decimal(10,6)"))
    return (df.withColumn("split", F.when(rank <= cutoff, "train").otherwise("test"))
            .drop("_b", "_before", "_n"))


def fit_minmax(rows: DataFrame, columns: Sequence[str], key: str = "location_id",
               where: Column | None = None) -> DataFrame:
    """Per key, the least and greatest value of each column (over ``where`` rows)."""
    src = rows.where(where) if where is not None else rows
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    return src.groupBy(key).agg(*aggs)


def scaled(col: str) -> Column:
    """(x - lo) / (hi - lo), or 0 when hi equals lo; needs the fitted lo/hi columns."""
    lo, hi = F.col(f"{col}__lo"), F.col(f"{col}__hi")
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(col).cast("double") - lo) / (hi - lo))


def unscaled(value: Column, lo: Column, hi: Column) -> Column:
    """The inverse of ``scaled``: value * (hi - lo) + lo."""
    return value * (hi - lo) + lo


def minmax_scale(rows: DataFrame, columns: Sequence[str], label: str = "label",
                 key: str = "location_id") -> DataFrame:
    """Scale features and label to each key's training range (rows need ``split``).

    Returns key, datetime, split, the scaled features as an array, the
    scaled label, and the per-key lo/hi of the label for undoing it.
    """
    stats = fit_minmax(rows, [*columns, label], key, F.col("split") == "train")
    df = rows.join(stats, key, "left")
    return df.select(key, "datetime", "split",
                     F.array(*[scaled(c) for c in columns]).alias("features"),
                     scaled(label).alias("label_scaled"),
                     F.col(label).alias("label"),
                     F.col(f"{label}__lo").alias("label_lo"), F.col(f"{label}__hi").alias("label_hi"))


def stuck_volume_hours(current: DataFrame, repeats: int = 2) -> DataFrame:
    """Readings whose usable, non-zero volume equals that of each of the ``repeats``
    previous hours: a detector that stopped updating. Returns location_id,
    datetime and the repeated volume."""
    df = with_hour_offsets(_usable_current(current), ["_vol"], range(1, repeats + 1))
    same = F.col("_vol").isNotNull() & (F.col("_vol") != 0)
    for k in range(1, repeats + 1):
        same = same & (F.col(f"_vol__{k}") == F.col("_vol"))
    return df.where(same).select("location_id", "datetime", F.col("_vol").alias("traffic_volume"))
