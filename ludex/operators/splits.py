"""Train/test splits that stay exact without a global sort or a per-user
window over all of a user's rows.

* ``smallest_by_hash``: the k keys with the smallest seeded MD5. Keys are
  counted per MD5 prefix bucket (at most 16^4 buckets), cumulative counts
  over the buckets say how many keys precede each bucket, and only a
  within-bucket rank is needed. No task sees more than one bucket.
* ``holdout_latest``: per user the last max(1, floor(f * n)) rows in arrival
  order. Rows are counted per (user, hour); a window over a user's hour
  buckets (not rows) gives the rows arriving later, and the exact position
  needs a rank within one (user, hour) bucket only. A bot account with a
  large share of all reviews is thus spread over its many hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.hashing import DEFAULT_SEED, seeded_md5
from ludex.session import store_once

HASH_PREFIX = 4


def smallest_by_hash(keys: DataFrame, key: str, k: int, seed: int = DEFAULT_SEED,
                     prefix: int = HASH_PREFIX) -> DataFrame:
    """Rows of distinct ``keys`` whose seeded MD5 is among the k smallest."""
    hashed = keys.select(key, seeded_md5(key, seed).alias("h"))
    hashed = hashed.withColumn("bucket", F.substring("h", 1, prefix))
    counts = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("c"))
    # at most 16^prefix rows: one ordered pass over bucket counts
    before = counts.withColumn("before", F.coalesce(F.sum("c").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    needed = before.filter(F.col("before") < k).select("bucket", "before")
    ranked = (hashed.join(F.broadcast(needed), "bucket")
              .withColumn("r", F.row_number().over(
                  Window.partitionBy("bucket").orderBy("h", key))))
    return ranked.filter(F.col("before") + F.col("r") <= k).select(key)


def fraction_of_distinct(keys: DataFrame, key: str, fraction: float,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """floor(fraction x U) of the U distinct keys, smallest seeded MD5 first."""
    distinct = keys.select(key).distinct().transform(store_once)
    k = int(fraction * distinct.count())
    return smallest_by_hash(distinct, key, k, seed)


def holdout_latest(rated: DataFrame, fraction: float = 0.2, min_rows: int = 5,
                   user: str = "user_id", ts: str = "received_at",
                   tie: str = "review_id", bucket_unit: str = "hour") -> DataFrame:
    """Add ``split``: 'test' for each user's last max(1, floor(f*n)) rows in
    (ts, tie) order when n >= min_rows, else 'train'."""
    b = F.date_trunc(bucket_unit, F.col(ts))
    keyed = rated.withColumn("_bucket", b)
    per_bucket = keyed.groupBy(user, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    later = Window.partitionBy(user).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = (per_bucket
             .withColumn("_after", F.coalesce(F.sum("_c").over(later), F.lit(0)))
             .withColumn("_n", F.sum("_c").over(Window.partitionBy(user)))
             .drop("_c"))
    within = Window.partitionBy(user, "_bucket").orderBy(F.col(ts).desc(), F.col(tie).desc())
    pos = F.col("_after") + F.row_number().over(within)
    take = F.greatest(F.lit(1), F.floor(F.lit(fraction) * F.col("_n")))
    is_test = (F.col("_n") >= min_rows) & (pos <= take)
    return (keyed.join(stats, [user, "_bucket"])
            .withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
            .drop("_bucket", "_after", "_n"))


def random_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = DEFAULT_SEED,
                 resolution: int = 10000) -> DataFrame:
    """Add ``split``: 'validation' for a seeded hash fraction of keys.

    Unlike ``randomSplit`` the assignment depends on the key only, so it is
    the same on every run and every partitioning of the input.
    """
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(resolution))
    return df.withColumn("split", F.when(h < int(fraction * resolution), F.lit("validation"))
                         .otherwise(F.lit("train")))
