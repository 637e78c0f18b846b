"""Laws of the composite jobs: served lists, stored-output reuse, the
model-backed hybrid and the training run."""

from ludex.operators import ratings as rt
from ludex.plans import popularity, splits


def test_materialize_reuses_stored_outputs(spark, small_dir):
    rows = {(r["output"], r["run"]): (r["rows"], r["source"])
            for r in splits.materialize_or_load(spark, small_dir).collect()}
    for out in ("train", "test", "games_enriched"):
        assert rows[(out, 1)][1] == "computed" and rows[(out, 2)][1] == "loaded"
        assert rows[(out, 1)][0] == rows[(out, 2)][0]


def test_model_hybrid_lists(spark, small_dir):
    from ludex.plans import models
    lists = models.hybrid_recommend(spark, small_dir).collect()
    history = {(r["user_id"], r["app_id"]) for r in
               rt.user_history(popularity.load_rated(spark, small_dir)).collect()}
    by_user = {}
    for r in lists:
        assert (r["user_id"], r["app_id"]) not in history
        assert -1e-12 <= r["score"] <= 1.0 + 1e-12
        by_user.setdefault(r["user_id"], []).append(r)
    for items in by_user.values():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(1, len(items) + 1))
        assert all(a["score"] >= b["score"] - 1e-12 for a, b in zip(items, items[1:]))
        assert len({r["app_id"] for r in items}) == len(items)
