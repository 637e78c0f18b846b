"""Hand-computed values on five games, three players and eight reviews.

The tables are made up for this test. Player 9 reviews game 13 twice, so the
later review must win in the history.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from ludex.operators import ratings as rt
from ludex.operators.similarity import blocked_topk

TAGS = {11: ["Chess", "Board"], 12: ["Racing"], 13: ["Board", "Card", "Chess"], 14: ["Racing", "Night"], 15: ["Card"]}
# player, game, thumbs up, hours, explicit rating
REVIEWS = [(7, 11, True, 42.0, 12.0), (7, 12, False, 6.0, 2.5), (7, 14, True, 1.0, 5.0), (8, 11, False, 0.5, 1.0),
           (8, 13, True, 30.0, 10.0), (9, 13, True, 3.0, 4.5), (9, 13, False, 9.0, 7.5), (9, 12, True, 18.0, 6.0)]


@pytest.fixture(scope="module")
def reviews(spark):
    start = dt.datetime(2025, 3, 1)
    rows = [(n, *review, start + dt.timedelta(days=n)) for n, review in enumerate(REVIEWS)]
    return spark.createDataFrame(rows, "review_id long, user_id long, app_id long, is_recommended boolean, "
                                       "hours double, rating double, received_at timestamp")


@pytest.fixture(scope="module")
def tag_sets(spark):
    return spark.createDataFrame(list(TAGS.items()), "app_id long, tags array<string>")


def test_explicit_ratings_win_over_derived_ones(reviews):
    unrated = reviews.withColumn("rating", F.lit(None).cast("double"))
    derived = {(r.user_id, r.app_id): r.rating for r in rt.with_rating(unrated).collect()}
    assert [derived[7, 11], derived[7, 12], derived[8, 13]] == pytest.approx([4.2 * 1.5, 0.6 * 0.5, 3 * 1.5])
    assert rt.with_rating(reviews).filter("user_id = 7 and app_id = 11").first().rating == 12.0


def test_later_review_replaces_the_earlier(reviews):
    row = rt.user_history(rt.rated_reviews(reviews)).filter("user_id = 9 and app_id = 13").first()
    assert (row.rating, row.reviews) == (7.5, 2)


def test_tag_neighbours_of_one_game(spark, tag_sets):
    entries = tag_sets.select("app_id", F.explode("tags").alias("tag"), F.lit(1.0).alias("value"))
    top = blocked_topk(entries, tag_sets.select("app_id"), k=4, measure="jaccard", id_col="app_id", feature_col="tag",
                       value_col="value").filter("app_id = 11").orderBy("rank").collect()
    assert [(r.other_id, r.similarity) for r in top] == [(13, pytest.approx(2 / 3)), (12, 0.0), (14, 0.0), (15, 0.0)]


def test_tag_rule_edge_cases(spark):
    """Raw tag fields made up for the test, one per branch of the rule."""
    import json
    from ludex.functions.tags import normalize_tags
    raw = [None, "", "   ", "\t\n", "Action", "  Indie ", '{"genre": "RPG"}', "12", '"solo"',
           "true", "null", "[]", '["A", " b ", "A"]', '  ["x", 2, 1.5, true]  ', "[broken",
           "2 Player", "true story", '{"a":1} x', '["a"] ]', "\u00a0", "NaN", '[["a"], {"b": 1}]']

    def rule(t):
        if t is None or t.strip() == "":
            return []
        try:
            v = json.loads(t.strip())
        except ValueError:
            return [t]
        if isinstance(v, list):
            return [e if isinstance(e, str) else json.dumps(e, separators=(",", ":")) for e in v]
        return []

    df = spark.createDataFrame([(r,) for r in raw], "tags string")
    got = [list(r["t"]) for r in df.select(normalize_tags("tags").alias("t")).collect()]
    assert got == [rule(r) for r in raw]
