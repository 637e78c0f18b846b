"""Counts of unusable feed content, on posts made up for the test."""

import datetime as dt

from ludex.operators.feed import quarantine_counts

NIGHT = dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.timezone.utc)
MORNING = dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc)


def test_each_unusable_item_counts_once_under_its_first_reason(spark):
    posts = spark.createDataFrame([
        (1, NIGHT, '{"users": [{"user_id": 1}'),
        (2, NIGHT, '{"users": []} more'),
        (3, NIGHT, None),
        (4, MORNING, "{}"),
        (5, MORNING, "[1]"),
        (6, MORNING, "null"),
        (7, MORNING, '{"recommendations": [{"user_id": "x"}, {"user_id": 1}, {"user_id": 1, "app_id": "2"}, null]}'),
        (8, MORNING, '{"users": [{"app_id": 1}, {"user_id": 3}], "games": [5, {"title": "t"}, {"app_id": 4}]}'),
        (9, MORNING, '{"metadata": [{"app_id": null}], "Games": [1], "other": [1], "users": 7}'),
    ], "post_id long, received_at timestamp, body string")
    found = {(str(r.day), r.kind, r.reason): r.quarantined for r in quarantine_counts(posts).collect()}
    assert found == {
        ("2026-03-01", "body", "unparseable"): 3,
        ("2026-03-02", "body", "invalid_format"): 3,
        ("2026-03-02", "recommendations", "bad_user_id"): 1,
        ("2026-03-02", "recommendations", "bad_app_id"): 1,
        ("2026-03-02", "recommendations", "not_object"): 1,
        ("2026-03-02", "users", "bad_user_id"): 1,
        ("2026-03-02", "games", "not_object"): 1,
        ("2026-03-02", "games", "bad_app_id"): 1,
        ("2026-03-02", "metadata", "bad_app_id"): 1,
    }


def test_no_posts_give_no_rows(spark):
    empty = spark.createDataFrame([], "post_id long, received_at timestamp, body string")
    assert quarantine_counts(empty).count() == 0
