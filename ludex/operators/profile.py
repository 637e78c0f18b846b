"""Descriptive statistics: histograms, exact and approximate quantiles,
column profiles.

Exact quantiles never gather a whole group into one task: values are first
compressed to (group, value, count) by a hash aggregate with map-side combine
and counted by range; only the few ranges that hold a wanted position are then
put in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.session import store_once

#: Ranges into which the distinct values of a group are cut.
RANGES = 256


def value_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """(min, max) of a column, fetched as two numbers."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with every bin listed.

    bin = floor((x - lo) / (hi - lo) * bins), x = hi in the last bin, all in
    bin 0 when hi = lo. No rows when there are no values.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo, hi = value_range(values, "x")
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    width = hi - lo
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width) * F.lit(bins)),
                    F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    step = F.lit(width) / F.lit(bins)
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * step).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * step).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _value_at(index: F.Column) -> F.Column:
    """Smallest value whose cumulative count exceeds a 0-based index."""
    return F.min(F.when(F.col("cum") > index, F.col("v")))


def exact_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation at p*(n-1)),
    iqr, Tukey whiskers (1.5 iqr) and the number of outliers."""
    data = df.select(group, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    freq = store_once(data.groupBy(group, "v").agg(F.count(F.lit(1)).alias("c")))
    # a sketch of the distinct values cuts them into ranges of similar size
    cuts = freq.groupBy(group).agg(F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], 4 * RANGES).alias("cuts"))
    ranged = freq.join(F.broadcast(cuts), group).withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("v")))).drop("cuts")
    own = Window.partitionBy(group)
    before = F.sum("k").over(own.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("k")
    ranges = ranged.groupBy(group, "range").agg(F.sum("c").alias("k")).select(
        group, "range", "k", before.alias("before"), F.sum("k").over(own).alias("n"))
    places = [side(F.lit(p) * (F.col("n") - 1)) for p in (0.25, 0.5, 0.75) for side in (F.floor, F.ceil)]
    wanted = ranges.filter(reduce(or_, [(F.col("before") <= at) & (at < F.col("before") + F.col("k")) for at in places]))
    order = Window.partitionBy(group, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = ranged.join(F.broadcast(wanted), [group, "range"]).withColumn("cum", F.col("before") + F.sum("c").over(order))
    exprs = [F.first("n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("n") - 1)
        exprs += [_value_at(F.floor(pos)).alias(f"{name}_lo"),
                  _value_at(F.ceil(pos)).alias(f"{name}_hi"),
                  F.first(pos - F.floor(pos)).alias(f"{name}_frac")]
    picked = cum.groupBy(group).agg(*exprs)
    quart = picked.select(
        group, "n",
        *[(F.col(f"{q}_lo") + F.col(f"{q}_frac") * (F.col(f"{q}_hi") - F.col(f"{q}_lo"))).alias(q)
          for q in ("q1", "median", "q3")])
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    # one row per group on the right: a join bounded by the number of groups
    whiskers = (freq.join(F.broadcast(quart), group)
                .groupBy(group)
                .agg(F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("whisker_low"),
                     F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("whisker_high"),
                     F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence),
                                  F.col("c")).otherwise(0)).alias("outliers")))
    return (quart.join(whiskers, group)
            .select(group, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr",
                    "whisker_low", "whisker_high", F.col("outliers").cast("long").alias("outliers")))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group exact n and approximate percentiles (Greenwald-Khanna
    sketches merged across tasks; rank error about n / accuracy)."""
    data = df.select(group, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", list(probs), accuracy)
    agg = data.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(group, "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])
