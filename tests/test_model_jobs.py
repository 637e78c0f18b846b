"""Laws of the jobs around trained models and of the reports made from them."""

import pytest

from ludex.operators import cf
from ludex.plans import explore, models


def test_predictions_cover_known_held_out_pairs(spark, small_dir):
    train, test = models.holdout_frames(spark, small_dir)
    known = {c: {r[0] for r in train.select(c).collect()} for c in ("user_id", "app_id")}
    rows = models.als_predict(spark, small_dir).collect()
    expected = {r.review_id for r in test.collect() if r.user_id in known["user_id"] and r.app_id in known["app_id"]}
    assert {r.review_id for r in rows} == expected and len(rows) == len(expected) > 0


def test_model_lists_are_ranked_and_titled(spark, small_dir):
    lists = {}
    for r in models.als_recommend(spark, small_dir).collect():
        lists.setdefault(r.user_id, {})[r["rank"]] = r.score
    for scores in lists.values():
        assert list(sorted(scores)) == list(range(1, len(scores) + 1))
        assert all(scores[i] >= scores[i + 1] for i in range(1, len(scores)))


def test_refit_knows_every_new_player_and_game(spark, small_dir, tmp_path):
    from ludex.plans.feed import appended_ratings
    (row,) = models.als_refit(spark, small_dir, str(tmp_path)).collect()
    ratings = appended_ratings(spark, small_dir)
    assert row.num_samples == ratings.filter("origin = 'feed'").count() and row.rmse > 0
    (folder,) = tmp_path.glob("als_*")
    model, _ = cf.load_model(str(folder))
    assert model.userFactors.count() == ratings.select("user_id").distinct().count()
    assert model.itemFactors.count() == ratings.select("app_id").distinct().count()


def test_exploration_report_has_all_sections(spark, small_dir):
    assert explore.explore_data_report(spark, small_dir).count() > 20
