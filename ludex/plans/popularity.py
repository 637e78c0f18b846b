"""Jobs: rating derivation, per-item statistics and the popularity lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import popularity as pop
from ludex.operators import ratings as rt
from ludex.plans.common_sql import CATALOGUE_CTE, RATED_CTE, RATING_EXPR, REVIEWS_CTE
from ludex.sources import tables

RATING_COLUMNS = ["review_id", "user_id", "app_id", "rating", "hours",
                  "is_recommended", "received_at"]


def load_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated reviews (review_id, user_id, app_id, rating, received_at)."""
    return rt.rated_reviews(tables.reviews(spark, data_dir, RATING_COLUMNS))


def derive_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's rating and whether the implicit formula produced it."""
    src = tables.reviews(spark, data_dir, RATING_COLUMNS)
    return rt.with_rating(src).select("review_id", "user_id", "app_id",
                                      "rating", "derived")


DERIVE_RATING_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id, user_id, app_id, {RATING_EXPR} AS rating,
       CASE WHEN {RATING_EXPR} IS NULL THEN NULL ELSE rating IS NULL END AS derived
FROM reviews
"""


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game count, sum and mean of review ratings."""
    return rt.item_stats(load_rated(spark, data_dir))


ITEM_STATS_SQL = f"""
WITH {RATED_CTE}
SELECT app_id, count(*) AS rating_count, sum(rating) AS rating_sum,
       avg(rating) AS rating_avg
FROM rated GROUP BY app_id
"""


def popular_log(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n games by avg_rating x ln(1 + reviews), catalogued ones kept."""
    stats = rt.item_stats(load_rated(spark, data_dir))
    catalogue = tables.read_table(spark, data_dir, "games", ["app_id", "title"])
    return pop.top_popular(pop.log_popularity(stats), catalogue, n)


POPULAR_LOG_SQL = f"""
WITH {RATED_CTE}, {CATALOGUE_CTE},
stats AS (SELECT app_id, avg(rating) AS avg_rating, count(*) AS review_count
          FROM rated GROUP BY app_id),
scored AS (SELECT *, avg_rating * ln(1 + review_count) AS score FROM stats),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, app_id) AS rank
           FROM scored QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, r.app_id, c.title, avg_rating, review_count, score
FROM ranked r JOIN catalogue c ON c.app_id = r.app_id
"""


def popular_wilson(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n games by the Wilson lower bound of avg_rating / 10."""
    stats = rt.item_stats(load_rated(spark, data_dir))
    catalogue = tables.read_table(spark, data_dir, "games", ["app_id", "title"])
    return pop.top_popular(pop.wilson_popularity(stats), catalogue, n)


WILSON_EXPR = """CASE WHEN (p * (1 - p) + 1.96 * 1.96 / (4 * n)) / n < 0 THEN NULL
  ELSE (p + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt((p * (1 - p) + 1.96 * 1.96 / (4 * n)) / n))
       / (1 + 1.96 * 1.96 / n) END"""

POPULAR_WILSON_SQL = f"""
WITH {RATED_CTE}, {CATALOGUE_CTE},
stats AS (SELECT app_id, avg(rating) AS avg_rating, count(*) AS review_count,
                 avg(rating) / 10.0 AS p, CAST(count(*) AS DOUBLE) AS n
          FROM rated GROUP BY app_id),
scored AS (SELECT app_id, avg_rating, review_count, {WILSON_EXPR} AS score FROM stats),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, app_id) AS rank
           FROM scored QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, r.app_id, c.title, avg_rating, review_count, score
FROM ranked r JOIN catalogue c ON c.app_id = r.app_id
"""


def rating_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, logarithmic and hybrid transforms of hours, clipped to [0, 10]."""
    from ludex.functions.rating import clip, implicit_rating
    src = tables.reviews(spark, data_dir, ["hours", "is_recommended"])
    h = F.col("hours")
    log = F.when(h > -1, F.log1p(h))
    return src.select(
        "review_id",
        clip(h / 10.0, 0.0, 10.0).alias("linear"),
        clip(log, 0.0, 10.0).alias("log"),
        clip(implicit_rating("hours", "is_recommended"), 0.0, 10.0).alias("hybrid"))


RATING_VARIANTS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id,
  CASE WHEN hours IS NOT NULL THEN least(greatest(hours / 10.0, 0.0), 10.0) END AS linear,
  CASE WHEN hours > -1 THEN least(greatest(ln(1 + hours), 0.0), 10.0) END AS log,
  CASE WHEN hours IS NULL OR is_recommended IS NULL THEN NULL
       ELSE least(greatest(least(10.0, hours / 10.0) * CASE WHEN is_recommended THEN 1.5 ELSE 0.5 END, 0.0), 10.0) END AS hybrid
FROM reviews
"""
