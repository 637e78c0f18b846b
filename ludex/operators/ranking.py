"""Top-N helpers with a total, engine-independent order.

Per-key top-N uses ``row_number() <= n``, which Spark plans as a
WindowGroupLimit before the sort, so each partition keeps at most n rows
per key. A global top-N is a ``TakeOrderedAndProject`` (per-task top n,
then a single merge of n x tasks rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.rating import rank_score


def order_desc_then_id(score: str, tie: str | Sequence[str],
                       digits: int = 9, nulls_last: bool = True) -> list[Column]:
    """Score descending at ``digits`` decimals (null scores last), then the
    tie columns ascending."""
    rounded = rank_score(F.nanvl(F.col(score), F.lit(None).cast("double")), digits)
    first = rounded.desc_nulls_last() if nulls_last else rounded.desc()
    ties = [tie] if isinstance(tie, str) else list(tie)
    return [first] + [F.col(t).asc() for t in ties]


def top_n_per_key(df: DataFrame, key: str | Sequence[str], order: list[Column],
                  n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each key in ``order``; rank 1..n."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` with ranks 1..n (the ranking step sees n rows only)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Dense 1..N position of every row in ``order`` without a single-task
    window: rows are range-partitioned by the order, ranked within their
    range, and offset by the row counts of the preceding ranges.

    The ranked ranges are checkpointed so the counts and the rows come from
    one fixed assignment even if a stage is recomputed.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(parts, *order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_lr", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))))
    local = local.checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    # one row per range partition
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_off") + F.col("_lr"))
            .drop("_pid", "_lr", "_off"))
