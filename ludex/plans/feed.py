"""Jobs over the ingest feed in batch form: records by kind, validation,
current players/games/metadata, appended ratings, re-enrichment of changed
games, pending records, the refresh schedule and its metrics rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.tags import normalize_tags
from ludex.operators import catalog as cat
from ludex.operators import feed as fd
from ludex.operators.refresh import refresh_schedule
from ludex.plans.common_sql import RATED_CTE as RATED_CTE_FEED
from ludex.plans.popularity import load_rated
from ludex.session import new_work_dir, store_once
from ludex.sources import sinks, tables

PENDING_CUTOFF = "2026-12-01 00:00:00"


def posts(spark: SparkSession, data_dir: str, chosen: Column | None = None) -> DataFrame:
    return tables.feed_posts(spark, data_dir, ["received_at", "body"], chosen)


def feed_records(spark: SparkSession, data_dir: str, chosen: Column | None = None) -> DataFrame:
    """The records of all posts, or of those that meet the condition ``chosen``."""
    return fd.records(posts(spark, data_dir, chosen))


def stream_ingest_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed_records(spark, data_dir)
    return recs.select("post_id", "received_at", "kind", F.col("pos").cast("int").alias("pos"),
                       F.to_json("rec").alias("record"))


def checked_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed_records(spark, data_dir).filter(F.col("kind") == "recommendations")
    return fd.validate_reviews(recs)


def validate_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted review records; rejects and unparseable bodies go to a
    quarantine table with a reason."""
    checked = checked_reviews(spark, data_dir).transform(store_once)
    quarantine_dir = quarantine_dir or new_work_dir(spark, "quarantine")
    sinks.write_parquet(fd.quarantine(posts(spark, data_dir), checked), quarantine_dir)
    return (checked.filter(F.col("reason").isNull())
            .select("post_id", F.col("pos").cast("int").alias("pos"), "user_id", "app_id",
                    "rating", "event_time"))


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable feed bodies and records by day of arrival, kind and reason,
    so that a faulty sender shows up on the day it starts."""
    return fd.quarantine_counts(posts(spark, data_dir))


def accepted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return (checked_reviews(spark, data_dir).filter(F.col("reason").isNull())
            .select("post_id", "received_at", F.col("pos").cast("int").alias("pos"),
                    "user_id", "app_id", "rating", "event_time"))


def current_players(spark: SparkSession, data_dir: str) -> DataFrame:
    base = tables.players(spark, data_dir, ["user_id", "products", "reviews"])
    feed = fd.feed_users(feed_records(spark, data_dir))
    return fd.latest_versions(base, feed, "user_id", ["products", "reviews"])


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    base = tables.games(spark, data_dir, ["title"])
    feed = fd.feed_games(feed_records(spark, data_dir))
    return fd.latest_versions(base, feed, "app_id", ["title"])


def current_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = tables.game_metadata(spark, data_dir, ["app_id", "description", "tags", "updated_at"])
    base = cat.current_metadata(meta).select(
        "app_id", "description", normalize_tags("tags_raw").alias("tags"))
    feed = fd.feed_metadata(feed_records(spark, data_dir))
    return fd.latest_versions(base, feed, "app_id", ["description", "tags"])


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current players; current games and metadata are stored alongside."""
    store = new_work_dir(spark, "current")
    sinks.write_parquet(current_games(spark, data_dir), f"{store}/games")
    sinks.write_parquet(current_metadata(spark, data_dir), f"{store}/metadata")
    return sinks.write_parquet(current_players(spark, data_dir), f"{store}/players")


def appended_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    base = load_rated(spark, data_dir).select(
        F.lit("base").alias("origin"), F.col("review_id").alias("ref_id"),
        F.lit(0).alias("pos"), "user_id", "app_id", "rating")
    feed = accepted_reviews(spark, data_dir).select(
        F.lit("feed").alias("origin"), F.col("post_id").alias("ref_id"), "pos",
        "user_id", "app_id", "rating")
    return base.unionByName(feed)


def ratings_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    return appended_ratings(spark, data_dir)


def reenrich_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows recomputed only for games touched by the feed."""
    recs = feed_records(spark, data_dir).filter(F.col("kind").isin("games", "metadata"))
    changed = (recs.select(fd.valid_id(F.col("rec"), "app_id").alias("app_id"))
               .filter(F.col("app_id").isNotNull()).distinct())
    games = current_games(spark, data_dir).join(changed, "app_id", "left_semi")
    meta = current_metadata(spark, data_dir).join(changed, "app_id", "left_semi")
    return (changed.join(games.select("app_id", "title"), "app_id", "left")
            .join(meta.select("app_id", "description", "tags"), "app_id", "left")
            .select("app_id", "title",
                    F.coalesce(F.col("description"), F.lit("")).alias("description"),
                    F.coalesce(F.col("tags"), cat.empty_tags()).alias("tags")))


def utc_instant(text: str):
    """A 'YYYY-MM-DD HH:MM:SS' UTC time as an absolute timestamp literal,
    whatever the session time zone."""
    import datetime as dt
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def pending_records(spark: SparkSession, data_dir: str, cutoff: str = PENDING_CUTOFF) -> DataFrame:
    return feed_records(spark, data_dir, F.col("received_at") >= utc_instant(cutoff))


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_records(spark, data_dir).select(
        "post_id", "received_at", "kind", F.col("pos").cast("int").alias("pos"))


def kind_counts(recs: DataFrame) -> DataFrame:
    """One row: record counts per kind and total = reviews + games."""
    counts = [F.sum(F.when(F.col("kind") == k, 1).otherwise(0)).cast("long").alias(k)
              for k in fd.KINDS]
    agg = recs.agg(*counts)
    return agg.select(*[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in fd.KINDS],
                      (F.coalesce(F.col("recommendations"), F.lit(0))
                       + F.coalesce(F.col("games"), F.lit(0))).cast("long").alias("total"))


def pending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kind_counts(pending_records(spark, data_dir))


def update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending feed records after the last logged refresh, the time of that
    refresh and the number of refreshes."""
    runs = tables.update_runs(spark, data_dir, ["created_at"])
    # two numbers reach the driver: the last refresh (epoch micros) and the count
    last = runs.agg(F.max(F.unix_micros("created_at")).alias("last_us"),
                    F.count(F.lit(1)).alias("update_count")).first()
    last_ts, later = F.lit(None).cast("timestamp"), None
    if last["last_us"] is not None:
        last_ts = F.timestamp_micros(F.lit(int(last["last_us"])))
        later = F.col("received_at") > last_ts
    counts = kind_counts(feed_records(spark, data_dir, later))
    return counts.select(
        F.lit(True).alias("enabled"),
        *[F.col(k).alias(f"pending_{k}") for k in ("recommendations", "users", "games", "metadata")],
        F.col("total").alias("pending_total"),
        last_ts.alias("last_update"),
        F.lit(int(last["update_count"])).cast("long").alias("update_count"))


def post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: raw review + game record count (the refresh size)."""
    p = posts(spark, data_dir).select("post_id", "received_at")
    recs = (feed_records(spark, data_dir).filter(F.col("kind").isin("recommendations", "games"))
            .groupBy("post_id").agg(F.count(F.lit(1)).alias("c")))
    return p.join(recs, "post_id", "left").select(
        "post_id", "received_at", F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("c"))


def refresh_due(spark: SparkSession, data_dir: str) -> DataFrame:
    firings, _ = refresh_schedule(post_counts(spark, data_dir))
    return firings


def metrics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics row per refresh: what it applied and the totals after."""
    firings, assignment = refresh_schedule(post_counts(spark, data_dir))
    firings = firings.transform(store_once)
    # one row per refresh: numbering the refreshes in arrival order
    fire_seq = firings.select("post_id", "received_at").withColumn(
        "update_id", F.row_number().over(Window.orderBy("received_at", "post_id")).cast("long"))
    recs = feed_records(spark, data_dir)
    accepted = accepted_reviews(spark, data_dir).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("samples"))
    per_post = (recs.groupBy("post_id").agg(
        F.sum(F.when(F.col("kind") == "games", 1).otherwise(0)).alias("new_games"))
        .join(fd.feed_users(recs).groupBy("post_id").agg(F.count(F.lit(1)).alias("new_users")),
              "post_id", "full")
        .join(accepted, "post_id", "full"))
    applied = (assignment.filter(F.col("fire_post").isNotNull())
               .join(per_post, "post_id", "left")
               .groupBy(F.col("fire_post").alias("post_id"))
               .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
                      for c in ("samples", "new_games", "new_users")]))
    seq = fire_seq.join(applied, "post_id", "left")

    def first_seen(ids: DataFrame, base_ids: DataFrame, key: str) -> DataFrame:
        """Per update_id: number of keys first seen in the posts it applied."""
        feed_first = (ids.join(assignment, "post_id")
                      .join(fire_seq.select(F.col("post_id").alias("fire_post"), "update_id"), "fire_post")
                      .groupBy(key).agg(F.min("update_id").alias("update_id")))
        new = feed_first.join(base_ids, key, "left_anti")
        return new.groupBy("update_id").agg(F.count(F.lit(1)).alias("c"))

    base_games = tables.read_table(spark, data_dir, "games", ["app_id"]).distinct()
    base_users = tables.players(spark, data_dir, ["user_id"]).distinct()
    game_ids = fd.feed_games(recs).select("post_id", "app_id")
    user_ids = fd.feed_users(recs).select("post_id", "user_id")
    n_games = base_games.count()
    n_users = base_users.count()
    n_reviews = tables.read_table(spark, data_dir, "recommendations", ["review_id"]).distinct().count()
    g_new = first_seen(game_ids, base_games, "app_id").withColumnRenamed("c", "g_new")
    u_new = first_seen(user_ids, base_users, "user_id").withColumnRenamed("c", "u_new")
    # running totals over the (one row per refresh) sequence
    w = Window.orderBy("update_id").rowsBetween(Window.unboundedPreceding, 0)
    out = (seq.join(g_new, "update_id", "left").join(u_new, "update_id", "left")
           .withColumn("total_games", F.lit(n_games) + F.sum(F.coalesce("g_new", F.lit(0))).over(w))
           .withColumn("total_users", F.lit(n_users) + F.sum(F.coalesce("u_new", F.lit(0))).over(w))
           .withColumn("total_recommendations",
                       F.lit(n_reviews) + F.sum(F.coalesce("samples", F.lit(0))).over(w)))
    return out.select("update_id", "post_id", F.col("received_at").alias("created_at"),
                      F.coalesce("samples", F.lit(0)).cast("long").alias("num_samples"),
                      F.coalesce("new_games", F.lit(0)).cast("long").alias("num_new_games"),
                      F.coalesce("new_users", F.lit(0)).cast("long").alias("num_new_users"),
                      F.col("total_games").cast("long"), F.col("total_users").cast("long"),
                      F.col("total_recommendations").cast("long"))


def update_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics rows of every refresh, appended to the metrics table."""
    rows = metrics_rows(spark, data_dir)
    path = new_work_dir(spark, "update_metrics")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB) ---------------------------------------------

# Records: elements of the four known arrays of bodies that are JSON objects.
RECORDS_CTE = """
posts AS (SELECT DISTINCT post_id, received_at, body FROM feed_posts),
objs AS (SELECT post_id, received_at, body FROM posts
         WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
kinds AS (SELECT unnest(['recommendations', 'users', 'games', 'metadata']) AS kind),
arrays AS (SELECT o.post_id, o.received_at, k.kind, json_extract(o.body, '$."' || k.kind || '"') AS arr
           FROM objs o JOIN kinds k ON true),
records AS (SELECT post_id, received_at, kind, CAST(unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS INTEGER) AS pos
            FROM arrays WHERE json_type(arr) = 'ARRAY')
"""

PENDING_ROWS_SQL = f"""
WITH {RECORDS_CTE}
SELECT post_id, received_at, kind, pos FROM records WHERE received_at >= TIMESTAMPTZ '{PENDING_CUTOFF}+00'
"""

PENDING_COUNTS_SQL = f"""
WITH {RECORDS_CTE},
p AS (SELECT kind FROM records WHERE received_at >= TIMESTAMPTZ '{PENDING_CUTOFF}+00')
SELECT count(*) FILTER (WHERE kind = 'recommendations') AS recommendations,
       count(*) FILTER (WHERE kind = 'users') AS users,
       count(*) FILTER (WHERE kind = 'games') AS games,
       count(*) FILTER (WHERE kind = 'metadata') AS metadata,
       count(*) FILTER (WHERE kind IN ('recommendations', 'games')) AS total
FROM p
"""

UPDATE_STATUS_SQL = f"""
WITH {RECORDS_CTE},
runs AS (SELECT DISTINCT update_id, created_at FROM update_runs),
last AS (SELECT max(created_at) AS last_update, count(*) AS update_count FROM runs),
p AS (SELECT kind FROM records, last WHERE last.last_update IS NULL OR received_at > last.last_update)
SELECT true AS enabled,
       (SELECT count(*) FROM p WHERE kind = 'recommendations') AS pending_recommendations,
       (SELECT count(*) FROM p WHERE kind = 'users') AS pending_users,
       (SELECT count(*) FROM p WHERE kind = 'games') AS pending_games,
       (SELECT count(*) FROM p WHERE kind = 'metadata') AS pending_metadata,
       (SELECT count(*) FROM p WHERE kind IN ('recommendations', 'games')) AS pending_total,
       last_update, update_count
FROM last
"""

# A feed id: a JSON integer, a JSON number truncated toward zero, or text of
# an optional sign and digits with surrounding blanks.
def _id_sql(field: str) -> str:
    v = f"json_extract(e, '$.{field}')"
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(json_extract_string(e, '$.{field}') AS BIGINT) "
            f"WHEN json_type({v}) = 'DOUBLE' THEN CAST(trunc(CAST(json_extract_string(e, '$.{field}') AS DOUBLE)) AS BIGINT) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.{field}'), '\\s*[+-]?[0-9]+\\s*') "
            f"THEN CAST(trim(json_extract_string(e, '$.{field}'), ' \t\n\r') AS BIGINT) END")


VALIDATE_RECORDS_SQL = f"""
WITH {RECORDS_CTE},
elems AS (SELECT r.post_id, r.pos, json_extract(a.arr, '$[' || r.pos || ']') AS e
          FROM records r JOIN arrays a ON a.post_id = r.post_id AND a.kind = r.kind
          WHERE r.kind = 'recommendations'),
typed AS (
  SELECT post_id, pos, e, {_id_sql('user_id')} AS user_id, {_id_sql('app_id')} AS app_id,
    CASE WHEN json_type(json_extract(e, '$.hours')) IN ('BIGINT', 'UBIGINT', 'INTEGER', 'DOUBLE')
           THEN CAST(json_extract_string(e, '$.hours') AS DOUBLE)
         WHEN json_type(json_extract(e, '$.hours')) = 'VARCHAR'
           THEN TRY_CAST(trim(json_extract_string(e, '$.hours'), ' \t\n\r') AS DOUBLE) END AS hours,
    json_type(json_extract(e, '$.is_recommended')) AS flag_type,
    json_extract_string(e, '$.is_recommended') AS flag
  FROM elems WHERE json_type(e) = 'OBJECT')
SELECT post_id, pos, user_id, app_id,
  CASE WHEN json_type(json_extract(e, '$.rating')) IN ('BIGINT', 'UBIGINT', 'INTEGER', 'DOUBLE')
         THEN CAST(json_extract_string(e, '$.rating') AS DOUBLE)
       WHEN flag_type IS NOT NULL AND flag_type <> 'NULL' AND hours IS NOT NULL
         THEN least(10.0, hours / 10.0) * CASE WHEN flag_type = 'BOOLEAN' AND flag = 'true' THEN 1.5 ELSE 0.5 END
       ELSE 5.0 END AS rating,
  TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMP) AS event_time
FROM typed WHERE user_id IS NOT NULL AND app_id IS NOT NULL
"""


def _int_sql(field: str) -> str:
    v = f"json_extract(e, '$.{field}')"
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'INTEGER') "
            f"THEN CAST(json_extract_string(e, '$.{field}') AS BIGINT) END")


UPSERT_LATEST_SQL = f"""
WITH {RECORDS_CTE},
elems AS (SELECT r.post_id, r.received_at, r.pos, json_extract(a.arr, '$[' || r.pos || ']') AS e
          FROM records r JOIN arrays a ON a.post_id = r.post_id AND a.kind = r.kind
          WHERE r.kind = 'users'),
feed AS (SELECT {_id_sql('user_id')} AS user_id, {_int_sql('products')} AS products,
                {_int_sql('reviews')} AS reviews, 1 AS o, received_at, post_id, pos
         FROM elems),
versions AS (SELECT user_id, products, reviews, 0 AS o, NULL::TIMESTAMPTZ AS received_at,
                    NULL::BIGINT AS post_id, NULL::INTEGER AS pos FROM players
             UNION ALL SELECT * FROM feed WHERE user_id IS NOT NULL)
SELECT user_id, products, reviews, CASE WHEN max(o) OVER (PARTITION BY user_id) = 1 THEN 'feed' ELSE 'base' END AS origin
FROM versions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY o DESC, received_at DESC NULLS LAST,
                                                      post_id DESC NULLS LAST, pos DESC NULLS LAST) = 1
"""

RATINGS_APPENDED_SQL = f"""
WITH {RATED_CTE_FEED},
accepted AS ({VALIDATE_RECORDS_SQL})
SELECT 'base' AS origin, review_id AS ref_id, 0 AS pos, user_id, app_id, rating FROM rated
UNION ALL SELECT 'feed', post_id, pos, user_id, app_id, rating FROM accepted
"""

# The refresh rule walked post by post (a recursive CTE carrying the pending
# total and the time of the last refresh).
REFRESH_DUE_SQL = f"""
WITH RECURSIVE {RECORDS_CTE},
counts AS (SELECT p.post_id, p.received_at, coalesce(k.c, 0) AS c,
                  row_number() OVER (ORDER BY p.received_at, p.post_id) AS rn
           FROM posts p LEFT JOIN (SELECT post_id, count(*) AS c FROM records
                                   WHERE kind IN ('recommendations', 'games') GROUP BY post_id) k
           ON k.post_id = p.post_id),
steps AS (
  SELECT 0::BIGINT AS rn, 0::BIGINT AS pending, NULL::TIMESTAMPTZ AS last_t,
         NULL::BIGINT AS post_id, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS total,
         NULL::VARCHAR AS reason
  UNION ALL
  SELECT c.rn,
         CASE WHEN f.fire THEN 0 ELSE f.tot END,
         CASE WHEN f.fire THEN c.received_at ELSE s.last_t END,
         c.post_id, c.received_at, f.tot,
         CASE WHEN NOT f.fire THEN NULL WHEN f.tot >= 100 THEN 'size'
              WHEN s.last_t IS NULL THEN 'first' ELSE 'age' END
  FROM steps s JOIN counts c ON c.rn = s.rn + 1,
       LATERAL (SELECT s.pending + c.c AS tot,
                       (s.pending + c.c) > 0 AND ((s.pending + c.c) >= 100 OR s.last_t IS NULL
                        OR epoch_us(c.received_at) - epoch_us(s.last_t) >= 300000000) AS fire) f)
SELECT post_id, received_at, total AS pending_total, reason FROM steps WHERE reason IS NOT NULL
"""
