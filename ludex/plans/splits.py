"""Jobs that split rated reviews for training and evaluation, and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import splits as sp
from ludex.plans.catalog import enriched_catalogue
from ludex.plans.common_sql import RATED_CTE
from ludex.plans.popularity import load_rated
from ludex.session import new_work_dir, store_once
from ludex.sources import sinks, tables

TEST_FRACTION = 0.2
SPLIT_SEED = 42


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated reviews with split: each active user's latest fifth is 'test'."""
    rated = load_rated(spark, data_dir)
    return sp.holdout_latest(rated, TEST_FRACTION).select(
        "review_id", "user_id", "app_id", "rating", "received_at", "split")


def split_holdout_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(spark, data_dir).drop("received_at")


SPLIT_HOLDOUT_PER_USER_SQL = f"""
WITH {RATED_CTE},
x AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
             row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, review_id DESC) AS pos
      FROM rated)
SELECT review_id, user_id, app_id, rating,
       CASE WHEN n >= 5 AND pos <= greatest(1, floor(0.2 * n)) THEN 'test' ELSE 'train' END AS split
FROM x
"""


def test_users(rated: DataFrame) -> DataFrame:
    """The user-disjoint split's test users (a seeded fifth)."""
    return sp.fraction_of_distinct(rated.select("user_id"), "user_id", TEST_FRACTION, SPLIT_SEED)


def user_split(rated: DataFrame) -> DataFrame:
    """Rated reviews labelled 'test' for test users, else 'train'."""
    tagged = test_users(rated).withColumn("_t", F.lit(True))
    return (rated.join(tagged, "user_id", "left")
            .withColumn("split", F.when(F.col("_t"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_t"))


def split_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_users(load_rated(spark, data_dir))


SPLIT_TEST_SQL = f"""
WITH {RATED_CTE}, users AS (SELECT DISTINCT user_id FROM rated)
SELECT user_id FROM (
  SELECT user_id, row_number() OVER (ORDER BY md5(CAST(user_id AS VARCHAR) || '#42')) AS rn,
         count(*) OVER () AS cnt FROM users)
WHERE rn <= floor(0.2 * cnt)
"""


def split_train(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = load_rated(spark, data_dir)
    return (rated.join(test_users(rated), "user_id", "left_anti")
            .select("review_id", "user_id", "app_id", "rating"))


SPLIT_TRAIN_SQL = f"""
WITH {RATED_CTE}, users AS (SELECT DISTINCT user_id FROM rated),
test AS (SELECT user_id FROM (
  SELECT user_id, row_number() OVER (ORDER BY md5(CAST(user_id AS VARCHAR) || '#42')) AS rn,
         count(*) OVER () AS cnt FROM users) WHERE rn <= floor(0.2 * cnt))
SELECT review_id, user_id, app_id, rating FROM rated WHERE user_id NOT IN (SELECT user_id FROM test)
"""


def row_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 seeded split of rated reviews for model tuning."""
    rated = load_rated(spark, data_dir).select("review_id")
    return sp.random_split(rated, "review_id", TEST_FRACTION, SPLIT_SEED)


def prepare_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Train and test rating tables of the user split, and the enriched
    catalogue (lazy)."""
    labelled = user_split(load_rated(spark, data_dir)).select(
        "review_id", "user_id", "app_id", "rating", "received_at", "split")
    cols = ["review_id", "user_id", "app_id", "rating", "received_at"]
    return {
        "train": labelled.filter(F.col("split") == "train").select(*cols),
        "test": labelled.filter(F.col("split") == "test").select(*cols),
        "games_enriched": enriched_catalogue(spark, data_dir),
    }


def store_paths(store: str) -> dict[str, str]:
    return {name: f"{store.rstrip('/')}/{name}" for name in ("train", "test", "games_enriched")}


def prepare_training_data_to(spark: SparkSession, data_dir: str, store: str) -> dict[str, DataFrame]:
    """Compute and store train, test and the enriched catalogue under
    ``store`` (overwrite: a re-run replaces the stored splits)."""
    frames = prepare_outputs(spark, data_dir)
    return {name: sinks.write_parquet(frames[name], path)
            for name, path in store_paths(store).items()}


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = prepare_training_data_to(spark, data_dir, new_work_dir(spark, "prepared"))
    cols = ["review_id", "user_id", "app_id", "rating"]
    return (stored["train"].select(*cols, F.lit("train").alias("split"))
            .unionByName(stored["test"].select(*cols, F.lit("test").alias("split"))))


PREPARE_TRAINING_DATA_SQL = f"""
WITH {RATED_CTE}, users AS (SELECT DISTINCT user_id FROM rated),
test AS (SELECT user_id FROM (
  SELECT user_id, row_number() OVER (ORDER BY md5(CAST(user_id AS VARCHAR) || '#42')) AS rn,
         count(*) OVER () AS cnt FROM users) WHERE rn <= floor(0.2 * cnt))
SELECT review_id, user_id, app_id, rating,
       CASE WHEN user_id IN (SELECT user_id FROM test) THEN 'test' ELSE 'train' END AS split
FROM rated
"""


def materialize_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare step twice against one store: computed, then loaded."""
    store = new_work_dir(spark, "materialized")
    paths = store_paths(store)
    rows = []
    for run in (1, 2):
        frames, source = sinks.materialize(spark, paths, lambda: prepare_outputs(spark, data_dir))
        for name in ("train", "test", "games_enriched"):
            rows.append((name, run, frames[name].count(), source))
    return spark.createDataFrame(rows, "output string, run int, rows bigint, source string")


def sink_parquet_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rating triples twice to one folder (overwrite) and read back."""
    triples = load_rated(spark, data_dir).select("user_id", "app_id", "rating")
    path = new_work_dir(spark, "ratings")
    sinks.write_parquet(triples, path)
    return sinks.write_parquet(triples, path)


SINK_PARQUET_RATINGS_SQL = f"WITH {RATED_CTE} SELECT user_id, app_id, rating FROM rated"


SMALL_GAMES, SMALL_PLAYERS, SMALL_REVIEWS = 1000, 500, 5000


def small_dataset(spark: SparkSession, data_dir: str, out_dir: str,
                  n_games: int = SMALL_GAMES, n_players: int = SMALL_PLAYERS,
                  n_reviews: int = SMALL_REVIEWS) -> DataFrame:
    """A consistent development subset chosen by seeded MD5 order: games,
    players, their reviews (or, if too few, any reviews) and the chosen
    games' metadata, written as four tables. Returns the chosen reviews."""
    games = tables.read_table(spark, data_dir, "games")
    chosen_games = sp.smallest_by_hash(games.select("app_id").distinct(), "app_id",
                                       n_games, SPLIT_SEED).transform(store_once)
    players = tables.read_table(spark, data_dir, "players")
    chosen_players = sp.smallest_by_hash(players.select("user_id").distinct(), "user_id",
                                         n_players, SPLIT_SEED).transform(store_once)
    reviews = tables.reviews(spark, data_dir)
    consistent = (reviews.join(chosen_games, "app_id", "left_semi")
                  .join(chosen_players, "user_id", "left_semi"))
    pool = consistent if consistent.count() >= n_reviews else reviews
    picked_ids = sp.smallest_by_hash(pool.select("review_id"), "review_id", n_reviews, SPLIT_SEED)
    picked = reviews.join(picked_ids, "review_id", "left_semi")
    out = out_dir.rstrip("/")
    sinks.write_parquet(games.join(chosen_games, "app_id", "left_semi"), f"{out}/games")
    sinks.write_parquet(players.join(chosen_players, "user_id", "left_semi"), f"{out}/players")
    meta = tables.read_table(spark, data_dir, "game_metadata")
    sinks.write_parquet(meta.join(chosen_games, "app_id", "left_semi"), f"{out}/game_metadata")
    stored = sinks.write_parquet(picked, f"{out}/recommendations")
    return stored.select("review_id", "app_id", "user_id", "is_recommended", "hours")


def build_small_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_dataset(spark, data_dir, new_work_dir(spark, "small_dataset"))


BUILD_SMALL_DATASET_SQL = """
WITH g AS (SELECT DISTINCT app_id FROM games ORDER BY md5(CAST(app_id AS VARCHAR) || '#42') LIMIT 1000),
p AS (SELECT DISTINCT user_id FROM players ORDER BY md5(CAST(user_id AS VARCHAR) || '#42') LIMIT 500),
r AS (SELECT DISTINCT * FROM recommendations),
ok AS (SELECT * FROM r WHERE app_id IN (SELECT app_id FROM g) AND user_id IN (SELECT user_id FROM p)),
pool AS (SELECT * FROM ok WHERE (SELECT count(*) FROM ok) >= 5000
         UNION ALL SELECT * FROM r WHERE (SELECT count(*) FROM ok) < 5000)
SELECT review_id, app_id, user_id, is_recommended, hours FROM pool
ORDER BY md5(CAST(review_id AS VARCHAR) || '#42') LIMIT 5000
"""


MATERIALIZE_OR_LOAD_SQL = f"""
WITH prepared AS ({PREPARE_TRAINING_DATA_SQL}),
counts AS (SELECT 'train' AS output, count(*) FILTER (WHERE split = 'train') AS rows FROM prepared
           UNION ALL SELECT 'test', count(*) FILTER (WHERE split = 'test') FROM prepared
           UNION ALL SELECT 'games_enriched', count(DISTINCT app_id) FROM games),
runs AS (SELECT 1 AS run, 'computed' AS source UNION ALL SELECT 2, 'loaded')
SELECT output, CAST(run AS INTEGER) AS run, rows, source FROM counts JOIN runs ON true
"""
