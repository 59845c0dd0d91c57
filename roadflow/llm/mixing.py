"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
the rate its source needs to reach its weight. The number follows from a hash
of the document, so a rerun or a retried task repeats the same documents.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import stored
from roadflow.operators.joins import lookup_join

#: Largest mean drawn at once; a higher rate is the sum of several draws.
MEAN_PER_DRAW = 16.0
#: Terms of the distribution function; beyond them lies less than 1e-15 of a mean of 16.
TERMS = 64


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text for each source (null: a source of its own)."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))


def smoothed_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight of each source: its size to the power ``exponent``, which lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def _uniform(*columns) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _distribution(mean: Column) -> Column:
    """P(X <= n) for n = 0, 1, ... of a Poisson variable."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)), start,
        lambda made, n: F.struct((made.p * mean / n).alias("p"), F.array_append(
            made.sums, F.element_at(made.sums, -1) + made.p * mean / n).alias("sums")))["sums"]


def mix_sources(docs: DataFrame, weights: DataFrame, total_size: float | None = None, seed: int = 11) -> DataFrame:
    """Repeat documents so that each source's share of characters meets its weight.

    ``weights`` has (source, weight); only the ratios count. The result has
    about ``total_size`` characters (default: as many as ``docs``), its rows in
    random order over all partitions, and the columns of ``docs`` with ``copy``
    (1, 2, ...) in place of any column of that name. A source whose weight is
    missing, null or not positive is left out, as is one without characters.
    Equal rows are repeated equally often.
    """
    sizes = stored(source_sizes(docs), "source-sizes")
    wanted = weights.groupBy("source").agg(F.max("weight").alias("weight")).where("weight > 0")
    # eqNullSafe: null is a source like others
    known = sizes.where("size > 0").alias("s").join(
        wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.source", "s.size", "w.weight")
    sums = known.agg(F.sum("weight").alias("all_weight"), F.sum("size").alias("all_size"))
    target = F.lit(float(total_size)) if total_size is not None else F.col("all_size")
    rate = F.col("weight") / F.col("all_weight") * target / F.col("size")
    draws = F.ceil(F.col("_rate") / MEAN_PER_DRAW)
    rates = stored(
        known.join(F.broadcast(sums)).select(F.col("source").alias("_source"), rate.alias("_rate"))
        .select("_source", draws.alias("_draws"), _distribution(F.col("_rate") / draws).alias("_sums")), "source-rates")

    kept = docs.drop("copy")
    keyed = kept.withColumn("_key", F.xxhash64("doc_id", "text"))
    count = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.col("_draws")), F.lit(0),
        lambda n, i: n + F.size(F.filter("_sums", lambda s: s <= _uniform("_key", i, F.lit(seed)))))
    repeated = (lookup_join(keyed, rates, F.col("source").eqNullSafe(F.col("_source")), "inner")
                .withColumn("_count", count).where("_count > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count")))))
    order = F.xxhash64("_key", "copy", F.lit(seed + 1))
    return (repeated.select(*kept.columns, "copy", order.alias("_order"))
            .repartition("_order").sortWithinPartitions("_order").drop("_order"))
