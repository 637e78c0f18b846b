"""Jobs read their input anew: replacing a file changes the next answer."""

from ludex.plans import explore


def test_display_times_are_utc_in_any_session(spark, small_dir):
    here = {(r.review_id, r.posted) for r in explore.display_rows(spark, small_dir).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert {(r.review_id, r.posted) for r in explore.display_rows(spark, small_dir).collect()} == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
