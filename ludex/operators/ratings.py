"""Rating triples, per-pair history and per-item statistics.

All operators are DataFrame -> DataFrame and keep the work set-oriented:
aggregations are hash aggregates with map-side partial aggregation, so a
game holding a large share of all reviews is pre-combined in every task
before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.rating import review_rating


def with_rating(reviews: DataFrame) -> DataFrame:
    """Add ``rating`` (explicit if given, else implicit) and ``derived``
    (true when the formula was used, null when no rating results)."""
    given = F.col("rating")
    rating = review_rating("rating", "hours", "is_recommended")
    return (reviews
            .withColumn("derived", F.when(rating.isNotNull(), given.isNull()))
            .withColumn("rating", rating))


def rated_reviews(reviews: DataFrame, keep=("review_id", "user_id", "app_id",
                                            "rating", "received_at")) -> DataFrame:
    """Reviews with a usable rating; reviews without one are left out."""
    return (with_rating(reviews)
            .filter(F.col("rating").isNotNull())
            .select(*keep))


def user_history(rated: DataFrame) -> DataFrame:
    """One row per (user_id, app_id): the rating of the last review in
    arrival order (received_at, then review_id) and the number of rated
    reviews of the pair."""
    last = F.max_by("rating", F.struct("received_at", "review_id"))
    return (rated.groupBy("user_id", "app_id")
            .agg(last.alias("rating"), F.count(F.lit(1)).alias("reviews")))


def item_stats(rated: DataFrame) -> DataFrame:
    """Per app_id: rating_count, rating_sum, rating_avg over rated reviews."""
    return (rated.groupBy("app_id")
            .agg(F.count("rating").alias("rating_count"),
                 F.sum("rating").alias("rating_sum"),
                 F.avg("rating").alias("rating_avg")))
