"""Laws of the rating model: stored models predict identically and folding
a training user's own ratings back in reproduces the user's factors."""

import time

import numpy as np
from pyspark.sql import functions as F

from ludex.operators import cf
from ludex.operators import ratings as rt
from ludex.plans.models import MODEL_PARAMS
from ludex.plans.popularity import load_rated
from ludex.session import new_work_dir


def test_round_trip_and_fold_in(spark, small_dir):
    ratings = load_rated(spark, small_dir).cache()
    model = cf.fit_als(ratings, MODEL_PARAMS)
    path = new_work_dir(spark, "model_test")
    cf.save_model(model, path, MODEL_PARAMS)
    loaded, params = cf.load_model(path)
    assert params == MODEL_PARAMS
    pairs = ratings.select("user_id", "app_id").distinct()
    a = {(r["user_id"], r["app_id"]): r["prediction"] for r in cf.predict(model, pairs).collect()}
    b = {(r["user_id"], r["app_id"]): r["prediction"] for r in cf.predict(loaded, pairs).collect()}
    assert a == b and len(a) > 0

    gram = cf.gram_matrix(model.itemFactors, MODEL_PARAMS.rank)
    folded = cf.fold_in(ratings, model.itemFactors, gram, MODEL_PARAMS.reg, MODEL_PARAMS.alpha)
    mine = {r["user_id"]: np.array(r["features"]) for r in folded.collect()}
    theirs = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    worst = max(np.linalg.norm(mine[u] - theirs[u]) / max(np.linalg.norm(theirs[u]), 1e-12)
                for u in mine)
    assert worst < 1e-4


def test_history_rows_each_count(spark, small_dir):
    ratings = load_rated(spark, small_dir)
    hist = rt.user_history(ratings)
    assert hist.agg(F.sum("reviews")).first()[0] == ratings.count()


def test_grid_picks_one_best(spark, small_dir):
    from ludex.plans import models
    rows = models.als_grid(spark, small_dir).collect()
    assert len(rows) == 27
    assert {(r["rank"], r["reg"], r["alpha"]) for r in rows} == {
        (k, g, a) for k in (10, 20, 50) for g in (0.01, 0.1, 1.0) for a in (0.5, 1.0, 2.0)}
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    scored = [r for r in rows if r["rmse"] is not None]
    top = min(scored, key=lambda r: (r["rmse"], r["rank"], r["reg"], r["alpha"]))
    assert (best[0]["rank"], best[0]["reg"], best[0]["alpha"]) == (top["rank"], top["reg"], top["alpha"])


def test_chosen_users_get_the_lists_of_all_users(spark, small_dir):
    model = cf.fit_als(load_rated(spark, small_dir), MODEL_PARAMS)
    every = cf.recommend_all(model, 7).filter("user_id % 3 = 0").collect()
    asked = spark.createDataFrame([(r.user_id,) for r in every] + [(-5,)], "user_id long")
    lists = [cf.recommend_users(model, asked, 7),
             cf.best_items(model.userFactors.filter("id % 3 = 0"), model.itemFactors, 7, block=20)]
    for found in lists:
        found = {(r.user_id, r.rank): r.score for r in found.collect()}
        assert found.keys() == {(r.user_id, r.rank) for r in every} and len(found) > 100
        assert max(abs(found[r.user_id, r.rank] - r.score) for r in every) < 1e-5


def test_seen_games_are_left_out(spark, small_dir):
    rated = load_rated(spark, small_dir)
    model, seen = cf.fit_als(rated, MODEL_PARAMS), rated.select("user_id", "app_id").distinct()
    pairs = {tuple(r) for r in seen.collect()}
    expected = {}
    for r in cf.recommend_all(model, 10_000).orderBy("user_id", "rank").collect():
        if (r.user_id, r.app_id) not in pairs:
            expected.setdefault(r.user_id, []).append(r.score)
    for block in (4096, 30):
        found = {}
        for r in cf.best_items(model.userFactors, model.itemFactors, 5, block, seen).orderBy("user_id", "rank").collect():
            assert (r.user_id, r.app_id) not in pairs
            found.setdefault(r.user_id, []).append(r.score)
        assert found.keys() == expected.keys()
        assert all(np.allclose(found[u], expected[u][:5], atol=1e-5) for u in found)


def test_no_refresh_sees_later_ratings(spark, small_dir):
    """Each refresh equals one computed alone on the ratings up to it."""
    rated = load_rated(spark, small_dir).select("user_id", "app_id", "rating")
    items = cf.fit_als(rated, MODEL_PARAMS).itemFactors
    labelled = rated.withColumn("update_id", F.pmod(F.xxhash64("user_id", "app_id"), F.lit(9))).cache()  # 0 to 3: from before
    history = labelled.withColumn("update_id", F.greatest(F.lit(0), F.col("update_id") - 3))
    new = history.filter("update_id > 0")
    found = {r.update_id: r.rmse for r in cf.refresh_errors(new, history, items, MODEL_PARAMS).collect()}
    gram = cf.gram_matrix(items, MODEL_PARAMS.rank)
    known = {r.id: np.array(r.features) for r in items.collect()}
    assert found.keys() == {1, 2, 3, 4, 5}
    for update in found:
        rows = new.filter(F.col("update_id") == update).collect()
        factors = cf.fold_in(history.filter(F.col("update_id") <= update), items, gram, MODEL_PARAMS.reg, MODEL_PARAMS.alpha)
        users = {r.user_id: np.array(r.features) for r in factors.collect()}
        errors = [users[r.user_id] @ known[r.app_id] - r.rating for r in rows]
        assert abs(found[update] - np.sqrt(np.mean(np.square(errors)))) < 1e-5


def test_fold_in_joins_a_players_batches(spark):
    """A player's ratings may arrive in several batches; factors and ratings are made up for the test."""
    rng = np.random.default_rng(4)
    y = rng.normal(size=(40, 3)).astype(np.float32)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "id int, features array<float>")
    rated = [(user, int(item), float(rng.integers(1, 5))) for user, n in ((1, 30), (2, 3), (3, 25)) for item in rng.permutation(40)[:n]] + [(4, 1, 0.0)]
    ratings, gram = spark.createDataFrame(rated, "user_id long, app_id long, rating double"), y.astype(float).T @ y
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        solved = cf.fold_in(ratings, items, gram, 0.1, 1.0)
        assert "a#" not in solved._jdf.queryExecution().optimizedPlan().toString()  # no matrix of a player is shuffled
        found = {r.user_id: r.features for r in solved.collect()}
    finally:
        spark.conf.set(size, before)
    for user in (1, 2, 3):
        mine = [(y[i].astype(float), r) for u, i, r in rated if u == user]
        left = gram + sum(r * np.outer(v, v) for v, r in mine) + 0.1 * len(mine) * np.eye(3)
        assert np.allclose(found[user], np.linalg.solve(left, sum((1 + r) * v for v, r in mine)), atol=1e-5)
    assert found[4] == [0.0] * 3 and len(found) == 4


def test_few_item_blocks_change_no_factors(spark, small_dir):
    from pyspark.ml.recommendation import ALS
    rated, p = load_rated(spark, small_dir).cache(), MODEL_PARAMS
    usual = ALS(rank=p.rank, regParam=p.reg, alpha=p.alpha, maxIter=p.max_iter, seed=p.seed, implicitPrefs=True,
                userCol="user", itemCol="item", ratingCol="rating").fit(cf.als_input(rated))
    model = cf.fit_als(rated, p)
    assert model.itemFactors.rdd.getNumPartitions() < usual.itemFactors.rdd.getNumPartitions()
    for side in ("userFactors", "itemFactors"):
        found, expected = ({r.id: r.features for r in getattr(m, side).collect()} for m in (model, usual))
        assert found.keys() == expected.keys()
        assert max(np.abs(np.subtract(found[i], expected[i])).max() for i in found) < 1e-4


def test_a_fit_leaves_few_shuffle_files(spark, small_dir):
    def files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    rated = load_rated(spark, small_dir).select("user_id", "app_id", "rating").checkpoint()
    before = files()
    model = cf.fit_als(rated, MODEL_PARAMS)
    for _ in range(60):  # they are deleted in the background
        if len(left := files() - before) < 120:
            break
        time.sleep(0.5)
    assert len(left) < 120 and model.rank == MODEL_PARAMS.rank
