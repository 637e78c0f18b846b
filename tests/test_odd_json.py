"""Feed bodies and tags with repeated keys, and times without a zone; all rows
are made up for the test."""

from pyspark.sql import functions as F

from ludex.functions.tags import normalize_tags
from ludex.operators import feed as fd

BODY = ('{"users": 1, "recommendations": [{"user_id": 9, "user_id": 5, "app_id": 7, "hours": 20, "is_recommended": true,'
        ' "timestamp": "2026-10-01T12:00:00"}], "users": [{"user_id": 6}]}')


def test_repeated_keys_keep_the_last_value(spark):
    posts = spark.createDataFrame([(1, BODY)], "post_id long, body string").withColumn("received_at", F.current_timestamp())
    recs = fd.records(posts)
    (review,) = fd.validate_reviews(recs.filter("kind = 'recommendations'")).collect()
    assert (review.user_id, review.app_id, review.rating, review.reason) == (5, 7, 3.0, None)
    assert [r.user_id for r in fd.feed_users(recs).collect()] == [6]
    assert fd.quarantine_counts(posts).collect() == []
    tags = spark.createDataFrame([('{"a":1,"a":2}',), ('["x"]',)], "tags string").select(normalize_tags("tags"))
    assert [r[0] for r in tags.collect()] == [[], ["x"]]


def test_review_times_are_utc_in_any_session(spark):
    posts = spark.createDataFrame([(1, BODY)], "post_id long, body string").withColumn("received_at", F.current_timestamp())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = fd.validate_reviews(fd.records(posts).filter("kind = 'recommendations'"))
        assert rows.select(F.unix_seconds("event_time")).first()[0] == 1790856000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_among_tags_keep_their_spelling(spark):
    cases = {'[1e5, 1.50, -0.0, "x 2, 3"]': ["1e5", "1.50", "-0.0", "x 2, 3"], '["a\\"1", 7,null,true]': ['a"1', "7", "null", "true"],
             '[ 12345678901234567890.10 ]': ["12345678901234567890.10"], "[]": [], '["[1]", 2.0]': ["[1]", "2.0"],
             "[1.5x]": ["[1.5x]"], '["' + "long tag 1 " * 3000 + '", 1e2]': ["long tag 1 " * 3000, "1e2"]}
    found = spark.createDataFrame([(c,) for c in cases], "tags string").select("tags", normalize_tags("tags").alias("list"))
    assert {r.tags: r.list for r in found.collect()} == cases
