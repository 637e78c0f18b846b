"""Declared schemas of the source tables and of the ingest feed records."""

from pyspark.sql import types as T

GAMES = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("date_release", T.StringType()),
    T.StructField("win", T.IntegerType()),
    T.StructField("mac", T.IntegerType()),
    T.StructField("linux", T.IntegerType()),
    T.StructField("rating", T.StringType()),
    T.StructField("positive_ratio", T.IntegerType()),
    T.StructField("user_reviews", T.LongType()),
    T.StructField("price_final", T.DoubleType()),
    T.StructField("price_original", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("deck_ok", T.BooleanType()),
])

PLAYERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("products", T.LongType()),
    T.StructField("reviews", T.LongType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_recommended", T.BooleanType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("helpful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

GAME_METADATA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

FEED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

UPDATE_RUNS = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("update_type", T.StringType()),
    T.StructField("checkpoint", T.StringType()),
    T.StructField("num_new_games", T.LongType()),
    T.StructField("total_games", T.LongType()),
    T.StructField("num_new_users", T.LongType()),
    T.StructField("total_users", T.LongType()),
    T.StructField("num_samples", T.LongType()),
    T.StructField("total_recommendations", T.LongType()),
    T.StructField("training_time", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

SOURCE_SCHEMAS = {
    "games": GAMES,
    "players": PLAYERS,
    "recommendations": RECOMMENDATIONS,
    "game_metadata": GAME_METADATA,
    "feed_posts": FEED_POSTS,
    "update_runs": UPDATE_RUNS,
    "stop_words": STOP_WORDS,
}

# The key column of each source table: copies share it.
SOURCE_KEYS = {
    "games": "app_id",
    "players": "user_id",
    "recommendations": "review_id",
    "game_metadata": "app_id",
    "feed_posts": "post_id",
    "update_runs": "update_id",
    "stop_words": "word",
}
