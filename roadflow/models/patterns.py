"""Typical shapes of a day's traffic, found by clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import calendar as cal
from roadflow.functions import labels
from roadflow.session import shared_dir

HOURS = 24


def day_shapes(current: DataFrame) -> DataFrame:
    """(location_id, day, shape): each hour's share of the day's volume, for site-days with 24 usable full hours."""
    full = current.where(labels.is_usable_volume("traffic_volume")
                         & (F.col("datetime") == cal.truncate_to_hour("datetime")))
    days = (full.groupBy("location_id", F.col("datetime").cast("date").alias("day"))
            .agg(F.sort_array(F.collect_list(F.struct("datetime", "traffic_volume"))).alias("_hours"),    # at most 24
                 F.sum("traffic_volume").alias("_total"))
            .where((F.size("_hours") == HOURS) & (F.col("_total") > 0)))
    return days.select("location_id", "day", F.transform("_hours.traffic_volume", lambda v: v / F.col("_total")).alias("shape"))


def day_patterns(current: DataFrame, k: int = 6, seed: int = 42, iterations: int = 100) -> DataFrame:
    """(location_id, day, pattern, distance): site-days grouped into at most ``k`` patterns by their shape.

    Patterns are numbered from 0 by falling number of site-days; ``distance`` is
    that from the day's shape to the mean shape of its pattern. The shapes are
    checkpointed in a fixed order, so that the seed gives the same patterns again.
    """
    shared_dir(current.sparkSession)
    parts = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["location_id", "day"]
    shapes = (day_shapes(current).repartition(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_vector", array_to_vector("shape")).checkpoint(eager=True))
    if shapes.isEmpty():
        return shapes.selectExpr(*keys, "0 AS pattern", "0D AS distance")
    model = KMeans(featuresCol="_vector", predictionCol="_group", k=k, seed=seed, maxIter=iterations, tol=1e-6).fit(shapes)
    grouped = model.transform(shapes).drop("_vector")
    # Rounding makes up for sums in another order.
    centre = F.array(*[F.round(F.avg(F.col("shape")[h]), 12) for h in range(HOURS)])
    centres = grouped.groupBy("_group").agg(centre.alias("_centre"), F.count("*").alias("_days"))     # k rows
    centres = centres.withColumn("pattern", F.row_number().over(
        Window.orderBy(F.desc("_days"), "_centre")) - 1)
    squares = F.zip_with("shape", "_centre", lambda a, b: (a - b) * (a - b))
    return (grouped.join(F.broadcast(centres), "_group")
            .select(*keys, "pattern", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("distance")))
