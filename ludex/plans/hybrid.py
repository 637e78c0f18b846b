"""Hybrid recommendation jobs: content scores, the blend with model scores
(a deterministic stand-in here, the trained model in ``plans.models``),
top-N lists, a weight sweep and the cold-start fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import hybrid as hy
from ludex.operators import popularity as pop
from ludex.operators import ratings as rt
from ludex.operators.ranking import order_desc_then_id, top_n
from ludex.plans import content as content_plans
from ludex.plans.catalog import ENRICHED_CTE as ENRICHED_CTE_REF
from ludex.plans.common_sql import RATED_CTE
from ludex.plans.popularity import POPULAR_WILSON_SQL, load_rated
from ludex.plans.splits import SPLIT_TEST_SQL, test_users
from ludex.session import new_work_dir, store_once
from ludex.sources import tables

BLEND_WEIGHT = 0.7
SWEEP_WEIGHTS = (0.0, 0.3, 0.5, 0.7, 0.9, 1.0)
TOP_N = 10
STANDIN_ITEMS = 100
CONTENT_RANK = 10
FALLBACK_RANK = 20


def content_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored content model's neighbour table (built for this run)."""
    model = content_plans.build_content_model_tables(
        spark, data_dir, new_work_dir(spark, "content_model"))
    return model["neighbours"]


def all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_history(load_rated(spark, data_dir))


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    history = all_history(spark, data_dir)
    return hy.content_scores(history, content_neighbours(spark, data_dir), CONTENT_RANK)


def standin_popular(rated: DataFrame, n: int = STANDIN_ITEMS) -> DataFrame:
    """The n best app_ids by log popularity (catalogued or not)."""
    scored = pop.log_popularity(rt.item_stats(rated))
    return top_n(scored, order_desc_then_id("score", "app_id"), n)


def standin_candidates(rated: DataFrame, history: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Blend candidates of every user with history, stand-in model scores."""
    cf = hy.standin_cf(history.select("user_id"), standin_popular(rated), 2 * TOP_N)
    content = hy.content_scores(history, neighbours, CONTENT_RANK)
    return hy.blend_candidates(cf, content, history)


def blend_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = load_rated(spark, data_dir).transform(store_once)
    # the history feeds the model candidates, the content scores and the
    # seen-game filter
    history = rt.user_history(rated).transform(store_once)
    return standin_candidates(rated, history, content_neighbours(spark, data_dir))


def hybrid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = blend_inputs(spark, data_dir)
    return cands.withColumn("score", hy.blend_score(BLEND_WEIGHT))


def hybrid_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = hybrid_blend(spark, data_dir)
    return hy.top_lists(scored, TOP_N).select("user_id", "rank", "app_id", "score")


def hybrid_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return hy.weight_sweep(blend_inputs(spark, data_dir), SWEEP_WEIGHTS, TOP_N)


def content_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-only top-N for the users the model never saw (test users)."""
    rated = load_rated(spark, data_dir).transform(store_once)
    users = test_users(rated)
    history = rt.user_history(rated).join(users, "user_id", "left_semi")
    scores = hy.content_scores(history, content_neighbours(spark, data_dir), FALLBACK_RANK)
    return hy.top_lists(scores, TOP_N).select("user_id", "rank", "app_id", "score")


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player accounts without any rated review."""
    history_users = load_rated(spark, data_dir).select("user_id")
    return (tables.players(spark, data_dir, ["user_id"]).distinct()
            .join(history_users, "user_id", "left_anti"))


def new_user_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    from ludex.plans.popularity import popular_wilson
    top = popular_wilson(spark, data_dir, TOP_N)
    return hy.attach_list(new_users(spark, data_dir), top, ["rank", "app_id", "score"])


# ---- reference SQL (DuckDB) ---------------------------------------------

HISTORY_CTE = f"""
{RATED_CTE},
history AS (SELECT user_id, app_id, arg_max(rating, (received_at, review_id)) AS rating
            FROM rated GROUP BY user_id, app_id)
"""


def _content_scores_cte(max_rank: int, users_filter: str = "") -> str:
    return f"""
cscore AS (SELECT h.user_id, n.other_id AS app_id, sum(h.rating * n.similarity) AS score
           FROM history h JOIN neigh n ON n.app_id = h.app_id AND n.rank <= {max_rank}
           {users_filter}
           GROUP BY h.user_id, n.other_id)
"""


BLEND_CTE = f"""
{HISTORY_CTE}, {content_plans.content_model_cte()}, {_content_scores_cte(CONTENT_RANK)},
pstats AS (SELECT app_id, avg(rating) * ln(1 + count(*)) AS s FROM rated GROUP BY app_id),
P AS (SELECT * FROM pstats QUALIFY row_number() OVER (ORDER BY round(s, 9) DESC, app_id) <= {STANDIN_ITEMS}),
cfall AS (SELECT u.user_id, P.app_id, P.s * (1 + ((u.user_id * 31 + P.app_id * 17) % 100) / 100.0) AS cf
          FROM (SELECT DISTINCT user_id FROM history) u JOIN P ON true),
cf AS (SELECT * FROM cfall QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(cf, 9) DESC, app_id) <= {2 * TOP_N}),
cfn AS (SELECT user_id, app_id, CASE WHEN max(cf) OVER (PARTITION BY user_id) > 0
                                    THEN cf / max(cf) OVER (PARTITION BY user_id) ELSE 0 END AS cf_norm FROM cf),
ctn AS (SELECT user_id, app_id, CASE WHEN max(score) OVER (PARTITION BY user_id) > 0
                                    THEN score / max(score) OVER (PARTITION BY user_id) ELSE 0 END AS content_norm FROM cscore),
cands AS (SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.app_id, b.app_id) AS app_id,
                 coalesce(a.cf_norm, 0) AS cf_norm, coalesce(b.content_norm, 0) AS content_norm
          FROM cfn a FULL OUTER JOIN ctn b ON a.user_id = b.user_id AND a.app_id = b.app_id),
blend AS (SELECT c.* FROM cands c
          WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = c.user_id AND h.app_id = c.app_id))
"""

CONTENT_SCORES_SQL = f"WITH {HISTORY_CTE}, {content_plans.content_model_cte()}, {_content_scores_cte(CONTENT_RANK)} SELECT * FROM cscore"

HYBRID_BLEND_SQL = f"WITH {BLEND_CTE} SELECT user_id, app_id, cf_norm, content_norm, {BLEND_WEIGHT} * cf_norm + (1 - {BLEND_WEIGHT}) * content_norm AS score FROM blend"

HYBRID_TOPN_SQL = f"""
WITH {BLEND_CTE}, s AS (SELECT user_id, app_id, {BLEND_WEIGHT} * cf_norm + (1 - {BLEND_WEIGHT}) * content_norm AS score FROM blend)
SELECT user_id, CAST(rank AS INTEGER) AS rank, app_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, app_id) AS rank FROM s)
WHERE rank <= {TOP_N}
"""

HYBRID_WEIGHT_SWEEP_SQL = f"""
WITH {BLEND_CTE}, w AS (SELECT unnest([{', '.join(str(x) for x in SWEEP_WEIGHTS)}]) AS weight),
s AS (SELECT CAST(w.weight AS DOUBLE) AS weight, user_id, app_id, w.weight * cf_norm + (1 - w.weight) * content_norm AS score
      FROM blend JOIN w ON true)
SELECT weight, user_id, CAST(rank AS INTEGER) AS rank, app_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY weight, user_id ORDER BY round(score, 9) DESC, app_id) AS rank FROM s)
WHERE rank <= {TOP_N}
"""

CONTENT_FALLBACK_SQL = f"""
WITH {HISTORY_CTE}, {content_plans.content_model_cte()},
test_users AS ({SPLIT_TEST_SQL.replace('WITH ' + RATED_CTE + ',', 'WITH')}),
{_content_scores_cte(FALLBACK_RANK, 'WHERE h.user_id IN (SELECT user_id FROM test_users)')}
SELECT user_id, CAST(rank AS INTEGER) AS rank, app_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, app_id) AS rank FROM cscore)
WHERE rank <= {TOP_N}
"""

NEW_USER_FALLBACK_SQL = f"""
WITH {RATED_CTE}, top AS ({POPULAR_WILSON_SQL})
SELECT u.user_id, t.rank, t.app_id, t.score
FROM (SELECT DISTINCT user_id FROM players WHERE user_id NOT IN (SELECT user_id FROM rated)) u JOIN top t ON true
"""


def dominant_tags(tagged: DataFrame) -> DataFrame:
    """(user_id, tag): the most frequent tag of each player's games (user_id,
    tags), ties to the smallest.

    A popular game's players lie together after its tags are joined. The lists
    move to their players before they are taken apart, so that no task counts
    tags for all players of such a game.
    """
    return (tagged.select("user_id", "tags").repartition("user_id")
            .select("user_id", F.explode("tags").alias("tag"))
            .groupBy("user_id").agg(F.mode("tag", True).alias("tag")))


def user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's segment: 'new_user' without rated reviews, else
    'tag_<dominant tag>' over their rated games' tags, else an activity
    tier by the number of rated games."""
    from ludex.plans.catalog import enriched_catalogue
    history = all_history(spark, data_dir).select("user_id", "app_id")
    users = (tables.players(spark, data_dir, ["user_id"])
             .unionByName(tables.reviews(spark, data_dir, ["user_id"]).select("user_id"))
             .distinct())
    games = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("g"))
    tags = enriched_catalogue(spark, data_dir).select("app_id", "tags").filter(F.size("tags") > 0)
    top = dominant_tags(history.join(tags, "app_id"))
    seg = (F.when(F.col("g").isNull(), F.lit("new_user"))
           .when(F.col("tag").isNotNull(), F.concat(F.lit("tag_"), F.col("tag")))
           .when(F.col("g") < 5, F.lit("casual_gamer"))
           .when(F.col("g") < 20, F.lit("regular_gamer"))
           .otherwise(F.lit("hardcore_gamer")))
    return (users.join(games, "user_id", "left").join(top, "user_id", "left")
            .select("user_id", seg.alias("segment")))


USER_SEGMENT_SQL = f"""
WITH {HISTORY_CTE}, {ENRICHED_CTE_REF},
users AS (SELECT user_id FROM players UNION SELECT user_id FROM recommendations),
g AS (SELECT user_id, count(*) AS g FROM history GROUP BY user_id),
tc AS (SELECT h.user_id, t.tag, count(*) AS n
       FROM history h JOIN (SELECT app_id, unnest(tags) AS tag FROM enriched) t ON t.app_id = h.app_id
       GROUP BY h.user_id, t.tag),
top AS (SELECT user_id, tag FROM tc QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, tag) = 1)
SELECT u.user_id, CASE WHEN g.g IS NULL THEN 'new_user' WHEN top.tag IS NOT NULL THEN 'tag_' || top.tag
                      WHEN g.g < 5 THEN 'casual_gamer' WHEN g.g < 20 THEN 'regular_gamer'
                      ELSE 'hardcore_gamer' END AS segment
FROM users u LEFT JOIN g ON g.user_id = u.user_id LEFT JOIN top ON top.user_id = u.user_id
"""
