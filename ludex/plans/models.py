"""Jobs around the trained rating model (MLlib ALS): fit and store, score,
recommend, round-trip, tune, and the hybrid lists served from it."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import cf
from ludex.operators import hybrid as hy
from ludex.operators import ratings as rt
from ludex.operators import splits as sp
from ludex.plans.hybrid import TOP_N, content_neighbours
from ludex.plans.popularity import load_rated
from ludex.plans.splits import (SPLIT_HOLDOUT_PER_USER_SQL, SPLIT_SEED, TEST_FRACTION,
                                holdout_split, user_split)
from ludex.session import new_work_dir, store_once
from ludex.sources import tables

MODEL_PARAMS = cf.AlsParams(rank=20, reg=0.1, alpha=1.0, max_iter=10, seed=42)
GRID = {"rank": (10, 20, 50), "reg": (0.01, 0.1, 1.0), "alpha": (0.5, 1.0, 2.0)}
GRID_PARALLELISM = 3


def holdout_frames(spark: SparkSession, data_dir: str):
    split = holdout_split(spark, data_dir).transform(store_once)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return train, test


def train_and_store(train: DataFrame, path: str, params: cf.AlsParams = MODEL_PARAMS):
    model = cf.fit_als(train, params)
    cf.save_model(model, path, params)
    return model


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the user-disjoint split's train rows, store, return factors."""
    labelled = user_split(load_rated(spark, data_dir))
    train = labelled.filter(F.col("split") == "train")
    model = train_and_store(train, new_work_dir(spark, "als_model"))
    return cf.factor_table(model)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = holdout_frames(spark, data_dir)
    model = cf.fit_als(train, MODEL_PARAMS)
    return cf.predict(model, test.select("review_id", "user_id", "app_id", "rating")).select(
        "review_id", "user_id", "app_id", "rating", "prediction")


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = holdout_frames(spark, data_dir)
    model = cf.fit_als(train, MODEL_PARAMS)
    recs = cf.best_items(model.userFactors, model.itemFactors, TOP_N)
    titles = tables.games(spark, data_dir, ["title"])
    return recs.join(titles, "app_id", "left").select("user_id", "rank", "app_id", "title", "score")


def als_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the trained and of the stored-and-reloaded model."""
    train, test = holdout_frames(spark, data_dir)
    path = new_work_dir(spark, "als_roundtrip")
    model = train_and_store(train, path)
    loaded, _ = cf.load_model(path)
    pairs = test.select("user_id", "app_id").distinct()
    before = cf.predict(model, pairs).withColumnRenamed("prediction", "before")
    after = cf.predict(loaded, pairs).withColumnRenamed("prediction", "after")
    return before.join(after, ["user_id", "app_id"]).select("user_id", "app_id", "before", "after")


def als_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of every grid setting on the seeded 80/20 row split;
    fits run concurrently (each fit is itself a distributed job)."""
    rated = sp.random_split(load_rated(spark, data_dir), "review_id", TEST_FRACTION, SPLIT_SEED)
    rated = rated.transform(store_once)
    train = rated.filter(F.col("split") == "train")
    valid = rated.filter(F.col("split") == "validation").select("user_id", "app_id", "rating")
    settings = list(product(GRID["rank"], GRID["reg"], GRID["alpha"]))

    def run(setting):
        rank, reg, alpha = setting
        params = cf.AlsParams(rank=rank, reg=reg, alpha=alpha, max_iter=10, seed=42)
        model = cf.fit_als(train, params)
        row = cf.regression_error(cf.predict(model, valid)).first()
        rmse = row["rmse"] if row["n"] else None
        return (rank, float(reg), float(alpha), rmse), model, params

    # a setting without scored rows counts as infinitely bad
    place = lambda row: (inf if row[3] is None else row[3], *row[:3])
    found, best = [], None
    with ThreadPoolExecutor(GRID_PARALLELISM) as pool:
        for result in pool.map(run, settings):
            found.append(result[0])
            # only the best model is kept, as each holds the factors of all players
            if best is None or place(result[0]) < place(best[0]):
                best = result
    cf.save_model(best[1], new_work_dir(spark, "als_best"), best[2])
    rows = [(*row, row is best[0]) for row in found]
    return spark.createDataFrame(rows, "rank int, reg double, alpha double, rmse double, best boolean")


def model_hybrid(model, history: DataFrame, neighbours: DataFrame, users: DataFrame,
                 weights=(0.7,), n: int = TOP_N) -> DataFrame:
    """Hybrid lists from the model's 2n best items per user blended with
    content scores; games in ``history`` are dropped."""
    cf_cands = cf.recommend_users(model, users, 2 * n).select("user_id", "app_id", F.col("score").alias("cf"))
    history = history.join(users, "user_id", "left_semi")
    content = hy.content_scores(history, neighbours, n)
    cands = hy.blend_candidates(cf_cands, content, history)
    return hy.weight_sweep(cands, weights, n)


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = holdout_frames(spark, data_dir)
    model = cf.fit_als(train, MODEL_PARAMS)
    history = rt.user_history(load_rated(spark, data_dir))
    users = train.select("user_id").distinct()
    lists = model_hybrid(model, history, content_neighbours(spark, data_dir), users)
    return lists.select("user_id", "rank", "app_id", "score")


def timed_fit(train: DataFrame, params: cf.AlsParams):
    start = time.time()
    model = cf.fit_als(train, params)
    return model, time.time() - start



def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE/MAE of a checkable stand-in: each user's train mean as the
    prediction for their test rows."""
    train, test = holdout_frames(spark, data_dir)
    means = train.groupBy("user_id").agg(F.avg("rating").alias("prediction"))
    scored = (test.join(means, "user_id")
              .filter(F.col("prediction").isNotNull() & ~F.isnan("prediction")))
    return cf.regression_error(scored)


PREDICTION_ERROR_SQL = f"""
WITH split AS ({SPLIT_HOLDOUT_PER_USER_SQL}),
means AS (SELECT user_id, avg(rating) AS p FROM split WHERE split = 'train' GROUP BY user_id),
scored AS (SELECT t.rating, m.p FROM split t JOIN means m USING (user_id) WHERE t.split = 'test')
SELECT count(*) AS n, sqrt(avg((p - rating) * (p - rating))) AS rmse, avg(abs(p - rating)) AS mae FROM scored
"""


def user_split_model(spark: SparkSession, data_dir: str):
    """The production model: fitted on the user-disjoint split's train rows."""
    labelled = user_split(load_rated(spark, data_dir))
    train = labelled.filter(F.col("split") == "train")
    return cf.fit_als(train, MODEL_PARAMS), train


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """New factors for users with feed ratings, item factors held fixed."""
    from ludex.plans.feed import appended_ratings
    model, _ = user_split_model(spark, data_dir)
    ratings = appended_ratings(spark, data_dir).transform(store_once)
    changed = ratings.filter(F.col("origin") == "feed").select("user_id").distinct()
    rows = ratings.join(changed, "user_id", "left_semi")
    items = model.itemFactors
    gram = cf.gram_matrix(items, MODEL_PARAMS.rank)
    return cf.fold_in(rows, items, gram, MODEL_PARAMS.reg, MODEL_PARAMS.alpha)


def versioned_checkpoint(root: str, model_type: str, when: float | None = None) -> str:
    """``<root>/<type>_<YYYYmmdd_HHMMSS>`` for a model saved now (UTC)."""
    stamp = time.strftime("%Y%m%d_%H%M%S", time.gmtime(when or time.time()))
    return f"{root.rstrip('/')}/{model_type}_{stamp}"


def als_refit(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Refit the model kind on history + feed ratings (2 iterations), save it
    as a new versioned checkpoint and report the refresh metrics."""
    from ludex.plans.feed import appended_ratings
    ratings = appended_ratings(spark, data_dir).transform(store_once)
    new = ratings.filter(F.col("origin") == "feed")
    params = cf.AlsParams(rank=MODEL_PARAMS.rank, reg=MODEL_PARAMS.reg,
                          alpha=MODEL_PARAMS.alpha, max_iter=2, seed=MODEL_PARAMS.seed)
    model, seconds = timed_fit(ratings, params)
    err = cf.regression_error(cf.predict(model, new.select("user_id", "app_id", "rating"))).first()
    num_samples = new.count()
    root = models_root or new_work_dir(spark, "models")
    path = versioned_checkpoint(root, "als")
    cf.save_model(model, path, params)
    row = (num_samples, "incremental", err["rmse"] if err["n"] else None, float(seconds))
    out = spark.createDataFrame([row], "num_samples long, update_type string, rmse double, training_time double")
    out.coalesce(1).write.mode("overwrite").json(f"{path}/metrics")
    return out
