"""Sinks: overwrite-mode Parquet folders and the materialize-or-load helper.

Writing a table and reading it back also cuts the lineage: later stages
start from the stored files instead of recomputing the whole plan, and a
lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.session import path_exists


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  max_records_per_file: int | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table.

    Overwrite mode makes a re-run replace the rows instead of adding to
    them (a job that is retried after a failure writes the same folder).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucket_of(key: Column, buckets: Column) -> Column:
    """The bucket that holds the rows of ``key``."""
    return F.pmod(F.xxhash64(key), buckets).cast("int")


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in folders by a hash of the long ``key``; only the buckets
    that ``df`` has rows for are replaced.

    The number of buckets is part of the folder names, so a reader who filters
    by ``bucket_of(key, buckets)`` opens one folder without asking anyone.
    """
    laid_out = df.withColumn("buckets", F.lit(buckets)).withColumn("bucket", bucket_of(F.col(key), F.col("buckets")))
    (laid_out.repartition("bucket").sortWithinPartitions("bucket", key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("buckets", "bucket").parquet(path))
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, root: str, compute: Callable[[str], object]) -> str:
    """Let ``compute`` write a new version of several tables below a fresh
    folder, then make it the current one; returns that folder.

    Until ``compute`` has returned, readers of ``published`` keep the version
    before, which stays as it is.
    """
    version = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"
    compute(version)
    spark.createDataFrame([(version,)], "version string").withColumn("published_at", F.current_timestamp()).coalesce(1) \
        .write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return version


def published(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version, or None before the first."""
    log = f"{root.rstrip('/')}/published"
    if not path_exists(spark, f"{log}/_SUCCESS"):
        return None
    return spark.read.parquet(log).agg(F.max_by("version", "published_at")).first()[0]


def materialize(spark: SparkSession, outputs: dict[str, str],
                compute: Callable[[], dict[str, DataFrame]]) -> tuple[dict[str, DataFrame], str]:
    """Reuse stored outputs when every one exists, else compute and store all.

    ``outputs`` maps an output name to its folder. Returns the tables (read
    from storage either way) and 'loaded' or 'computed'. A folder counts as
    present when its ``_SUCCESS`` marker exists, so a half-written output
    from a failed run is recomputed.
    """
    present = all(path_exists(spark, f"{p.rstrip('/')}/_SUCCESS") for p in outputs.values())
    if present:
        return {name: spark.read.parquet(p) for name, p in outputs.items()}, "loaded"
    frames = compute()
    stored = {name: write_parquet(frames[name], outputs[name]) for name in outputs}
    return stored, "computed"
