"""Jobs over the catalogue: enrichment, tag normalization, content text and
the popularity cap of the content model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.tags import normalize_tags as normalize_tags_expr
from ludex.operators import catalog as cat
from ludex.session import new_work_dir
from ludex.sources import sinks, tables

GAMES_ENRICHED_COLUMNS = ["app_id", "title", "user_reviews"]
METADATA_COLUMNS = ["app_id", "description", "tags", "updated_at"]


def enriched_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """games ⟕ current metadata (lazy; see ``games_enriched`` for the stored
    table)."""
    games = tables.games(spark, data_dir, GAMES_ENRICHED_COLUMNS)
    meta = tables.game_metadata(spark, data_dir, METADATA_COLUMNS)
    return cat.enrich(games, meta)


def games_enriched(spark: SparkSession, data_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Build and store the enriched catalogue; returns the stored table."""
    out_dir = out_dir or new_work_dir(spark, "games_enriched")
    return sinks.write_parquet(enriched_catalogue(spark, data_dir), out_dir)


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw tags value (null included) and its clean list."""
    raw = tables.game_metadata(spark, data_dir, ["tags"]).distinct()
    return raw.select(F.col("tags").alias("tags_raw"),
                      normalize_tags_expr("tags").alias("tags"))


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content text (description + tags) of every catalogue game."""
    return cat.content_features(enriched_catalogue(spark, data_dir))


def cap_items(spark: SparkSession, data_dir: str, max_items: int = 15000) -> DataFrame:
    """The content model's item set: most store reviews first."""
    games = tables.games(spark, data_dir, ["app_id", "user_reviews"])
    return cat.cap_items(games, max_items)


CAP_ITEMS_SQL = """
WITH catalogue AS (SELECT DISTINCT app_id, user_reviews FROM games)
SELECT app_id, user_reviews, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY user_reviews DESC NULLS LAST, app_id) AS rank
  FROM catalogue) WHERE rank <= 15000
"""


# Raw tags text -> clean list (DuckDB): null/blank -> [], not JSON -> [raw],
# JSON array -> elements, other JSON -> [].
def tags_sql(t: str) -> str:
    return (f"CASE WHEN {t} IS NULL THEN []::VARCHAR[] "
            f"WHEN regexp_replace({t}, '^\\s+|\\s+$', '', 'g') = '' THEN []::VARCHAR[] "
            f"WHEN NOT json_valid({t}) THEN [{t}] "
            f"WHEN json_type({t}) = 'ARRAY' THEN json_extract_string({t}, '$[*]') "
            f"ELSE []::VARCHAR[] END")


ENRICHED_CTE = f"""
catalogue AS (SELECT DISTINCT app_id, title, user_reviews FROM games),
current_meta AS (
  SELECT app_id, description, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id
      ORDER BY updated_at DESC, description DESC NULLS LAST, tags DESC NULLS LAST) AS rn
    FROM game_metadata) WHERE rn = 1),
enriched AS (
  SELECT c.app_id, c.title, c.user_reviews, coalesce(m.description, '') AS description,
         {tags_sql('m.tags')} AS tags
  FROM catalogue c LEFT JOIN current_meta m ON m.app_id = c.app_id)
"""

GAMES_ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

NORMALIZE_TAGS_SQL = f"""
SELECT tags AS tags_raw, {tags_sql('tags')} AS tags
FROM (SELECT DISTINCT tags FROM game_metadata)
"""

CONTENT_FEATURES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT app_id, description || ' ' || array_to_string(tags, ' ') AS content FROM enriched
"""
