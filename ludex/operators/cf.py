"""Collaborative filtering with MLlib ALS (implicit preferences), plus the
pieces MLlib lacks: stored hyper-parameters, regression error on scored
pairs, and folding new ratings into user factors with item factors fixed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.similarity import best_matches
from ludex.session import checkpoint_root, free_shuffles, store_once

#: Blocks of items in a fit. In every iteration a user's factors are sent to each block
#: with an item of theirs, so few blocks move less. What a fit starts from does not depend on them.
ITEM_BLOCKS = 3


@dataclass(frozen=True)
class AlsParams:
    rank: int = 20
    reg: float = 0.1
    alpha: float = 1.0
    max_iter: int = 10
    seed: int = 42


def als_input(ratings: DataFrame) -> DataFrame:
    """(user, item, rating) with the int ids MLlib requires."""
    return ratings.select(F.col("user_id").cast("int").alias("user"),
                          F.col("app_id").cast("int").alias("item"),
                          F.col("rating").cast("float").alias("rating"))


def fit_als(ratings: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit implicit ALS on (user_id, app_id, rating); repeated pairs all
    count. Unknown users/items get no prediction (cold start: drop).

    Item factors are checkpointed in every iteration. They are small, and ALS
    then deletes what it shuffled for them, which would else pile up on disk.
    """
    checkpoint_root(ratings.sparkSession)
    als = ALS(rank=params.rank, regParam=params.reg, alpha=params.alpha,
              maxIter=params.max_iter, seed=params.seed, implicitPrefs=True,
              userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", checkpointInterval=1, numItemBlocks=ITEM_BLOCKS)
    model = als.fit(als_input(ratings))
    free_shuffles(ratings.sparkSession)
    return model


def save_model(model: ALSModel, path: str, params: AlsParams) -> None:
    """Save the model and, beside it, the hyper-parameters the model object
    does not keep (regularization, alpha, iterations, seed)."""
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(asdict(params)),)], "params string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/hyperparameters")


def load_model(path: str) -> tuple[ALSModel, AlsParams]:
    spark = SparkSession.getActiveSession()
    model = ALSModel.load(path)
    row = spark.read.json(f"{path}/hyperparameters").first()
    return model, AlsParams(**json.loads(row["params"]))


def factor_table(model: ALSModel) -> DataFrame:
    """(kind, id, features) for every trained user and item."""
    users = model.userFactors.select(F.lit("user").alias("kind"),
                                     F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"),
                                     F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` for pairs whose user and item are both known."""
    scored = model.transform(pairs.withColumn("user", F.col("user_id").cast("int"))
                             .withColumn("item", F.col("app_id").cast("int")))
    return (scored.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
            .withColumn("prediction", F.col("prediction").cast("double"))
            .drop("user", "item"))


def regression_error(scored: DataFrame) -> DataFrame:
    """(n, rmse, mae) over rows with a prediction; null errors when n = 0."""
    err = F.col("prediction") - F.col("rating")
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.avg(F.abs(err)).alias("mae"))


def recommend_all(model: ALSModel, n: int) -> DataFrame:
    """(user_id, rank, app_id, score): the model's n best items per user
    (MLlib's blocked user x item scoring with a per-block top-n)."""
    recs = model.recommendForAllUsers(n)
    return (recs.select(F.col("user").cast("long").alias("user_id"),
                        F.posexplode("recommendations").alias("pos", "r"))
            .select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.item").cast("long").alias("app_id"),
                    F.col("r.rating").cast("double").alias("score")))


def best_items(users: DataFrame, items: DataFrame, n: int, block: int | None = None, seen: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, app_id, score): the n items with the largest product of
    factors for each of the given ``users`` and no others; both (id, features).
    Pairs in ``seen`` (user_id, app_id) are left out.
    """
    def factors(side: DataFrame) -> DataFrame:
        return side.select(F.col("id").cast("long").alias("id"), F.lit(None).cast("array<long>").alias("features"), F.col("features").alias("values"))

    if seen is not None:
        seen = seen.select(F.col("user_id").cast("long").alias("id"), F.col("app_id").cast("long").alias("other_id")).join(
            users.select(F.col("id").cast("long").alias("id")), "id", "left_semi")
    found = best_matches(factors(users), factors(items), n, barred=seen, block_size=block, same_ids=False)
    return found.select(F.col("id").alias("user_id"), "rank", F.col("other_id").alias("app_id"), F.col("similarity").alias("score"))


def recommend_users(model: ALSModel, users: DataFrame, n: int, seen: DataFrame | None = None) -> DataFrame:
    """The model's n best items, but for those in ``seen``, for the given users
    (user_id) that it knows; the others are not scored."""
    wanted = users.select(F.col("user_id").alias("id")).distinct()
    known = model.userFactors.withColumn("id", F.col("id").cast("long")).join(wanted, "id", "left_semi")
    return best_items(known, model.itemFactors, n, seen=seen)


def gram_matrix(item_factors: DataFrame, rank: int) -> np.ndarray:
    """Y^T Y of the item factors: per-partition partial sums (k x k each),
    then a sum of at most #partitions small matrices."""
    def partial(batches):
        acc = np.zeros((rank, rank))
        for pdf in batches:
            if len(pdf):
                y = np.stack(pdf["features"].to_numpy()).astype(np.float64)
                acc += y.T @ y
        yield pd.DataFrame({"g": [acc.ravel().tolist()]})

    parts = item_factors.select("features").mapInPandas(partial, "g array<double>").collect()
    total = np.zeros(rank * rank)
    for row in parts:
        total += np.asarray(row["g"])
    return total.reshape(rank, rank)


def fold_in(ratings: DataFrame, item_factors: DataFrame, gram: np.ndarray,
            reg: float, alpha: float) -> DataFrame:
    """Solve each user's implicit-ALS normal equations with item factors
    fixed: (Y^T Y + sum a r y y^T + reg n I) x = sum (1 + a r) y over the
    user's rows with r > 0 (n = their count).

    The rows of a user come together in one sorted partition, which is read
    as a stream: a task holds one user's sums at a time, and only ratings
    are shuffled.
    """
    k = gram.shape[0]
    rows = (ratings.filter(F.col("rating") > 0)
            .join(item_factors.select(F.col("id").cast("long").alias("app_id"), "features"), "app_id")
            .select("user_id", F.col("rating").cast("double").alias("r"), "features")
            .repartition("user_id").sortWithinPartitions("user_id"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, a, b, n = None, np.zeros((k, k)), np.zeros(k), 0

        def factors() -> list[float]:
            return np.linalg.solve(gram + a + reg * n * np.eye(k), b).astype(np.float32).tolist()

        for pdf in batches:
            done = []
            if len(pdf):
                y, r, users = np.stack(pdf["features"].to_numpy()).astype(np.float64), pdf["r"].to_numpy(), pdf["user_id"].to_numpy()
                starts = np.flatnonzero(np.concatenate([[True], users[1:] != users[:-1]]))
                for start, stop in zip(starts, [*starts[1:], len(users)]):
                    if users[start] != user:
                        if n:
                            done.append((user, factors()))
                        user, a, b, n = int(users[start]), np.zeros((k, k)), np.zeros(k), 0
                    mine, weight = y[start:stop], alpha * r[start:stop]
                    a, b, n = a + (mine * weight[:, None]).T @ mine, b + (1.0 + weight) @ mine, n + stop - start
            yield pd.DataFrame(done, columns=["user_id", "features"])
        if n:
            yield pd.DataFrame([(user, factors())], columns=["user_id", "features"])

    solved = rows.mapInPandas(solve, "user_id long, features array<float>")
    none = F.array_repeat(F.lit(0.0).cast("float"), k)
    return (ratings.select("user_id").distinct().join(solved, "user_id", "left")
            .withColumn("features", F.coalesce("features", none)))


def refresh_errors(new: DataFrame, history: DataFrame, items: DataFrame, params: AlsParams) -> DataFrame:
    """(update_id, rmse): how well each refresh of the model fits its own new ratings.

    ``new`` has update_id, user_id, app_id and rating, ``history`` the same for
    all ratings, with update_id 0 for those before. A refresh solves the factors
    of its players from their ratings up to then, with the item factors of the
    model before; all refreshes are solved in one job, and none sees a later
    rating. Ratings of items that the model does not know have no error.
    """
    players = store_once(new.select("update_id", "user_id").distinct().withColumn("solved_id", F.monotonically_increasing_id()))
    seen = history.withColumnRenamed("update_id", "since").join(players, "user_id").filter("since <= update_id")
    factors = fold_in(seen.select(F.col("solved_id").alias("user_id"), "app_id", "rating"), items,
                      gram_matrix(items, params.rank), params.reg, params.alpha)
    known = items.select(F.col("id").cast("long").alias("app_id"), F.col("features").alias("item"))
    product = F.aggregate(F.zip_with("features", "item", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    scored = (new.join(players, ["update_id", "user_id"])
              .join(factors.select(F.col("user_id").alias("solved_id"), "features"), "solved_id").join(known, "app_id"))
    error = product - F.col("rating")
    return scored.groupBy("update_id").agg(F.sqrt(F.avg(error * error)).alias("rmse"))
