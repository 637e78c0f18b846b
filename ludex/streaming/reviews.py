"""Structured Streaming over the review feed: re-delivery removal and
per-game statistics kept current.

Both queries read a folder of Parquet files as a file stream with a
declared schema, keep their state in a checkpoint folder (restart resumes
where the last committed micro-batch ended, nothing is re-emitted) and
can run continuously or drain what is there with ``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.functions.rating import review_rating
from ludex.schemas import RECOMMENDATIONS

DEDUP_DELAY = "1 hour"


def review_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(RECOMMENDATIONS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def without_redeliveries(reviews: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Drop copies of a review_id arriving within ``delay`` of the first
    one; state for an id is dropped once the event-time watermark passes
    it, so state stays bounded by the delay, not by the stream length."""
    return (reviews.withWatermark("received_at", delay)
            .dropDuplicatesWithinWatermark(["review_id"]))


def start_dedup(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                available_now: bool = True, delay: str = DEDUP_DELAY) -> StreamingQuery:
    """Append de-duplicated reviews to a Parquet sink (exactly once through
    the sink's commit log)."""
    out = without_redeliveries(review_stream(spark, source_dir), delay)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def stats_columns() -> list:
    rating = review_rating("rating", "hours", "is_recommended")
    return [F.count(F.lit(1)).alias("reviews"),
            F.sum(F.when(F.col("is_recommended"), 1).otherwise(0)).cast("long").alias("recommended"),
            F.count(rating).alias("rated"),
            F.sum(rating).alias("rating_sum"),
            F.avg(rating).alias("rating_avg")]


def item_stats_batch(reviews: DataFrame) -> DataFrame:
    """The same statistics over a static table (one row per review_id)."""
    return reviews.dropDuplicates(["review_id"]).groupBy("app_id").agg(*stats_columns())


def start_item_stats(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True, delay: str = DEDUP_DELAY) -> StreamingQuery:
    """Per-game statistics over the stream, each review_id counted once.

    Copies are identical rows, so they share received_at: de-duplicating
    on (review_id, received_at) under the watermark is exact and its state
    is evicted as the watermark moves. The aggregate (one row per game) is
    rewritten whole after each micro-batch, so a replayed batch after a
    restart overwrites instead of double counting.
    """
    reviews = (review_stream(spark, source_dir).withWatermark("received_at", delay)
               .dropDuplicates(["review_id", "received_at"]))
    stats = reviews.groupBy("app_id").agg(*stats_columns())

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (stats.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
