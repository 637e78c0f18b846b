"""Catalogue enrichment: current metadata per game, normalized tags, the
content text of each game and the popularity cap of the content model.

The catalogue de-duplication and the current-metadata choice both
aggregate by app_id, so the join between them is a sort-merge join over
two sides already hash-partitioned on app_id (no further exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.tags import normalize_tags
from ludex.functions.text import content_text
from ludex.operators.ranking import top_n


def empty_tags():
    return F.array().cast("array<string>")


def current_metadata(metadata: DataFrame) -> DataFrame:
    """Per app_id the revision with the latest updated_at; ties go to the
    larger description, then the larger raw tags (null lowest)."""
    newest = F.max_by(F.struct("description", "tags"),
                      F.struct("updated_at", "description", "tags"))
    return (metadata.groupBy("app_id").agg(newest.alias("m"))
            .select("app_id", F.col("m.description").alias("description"),
                    F.col("m.tags").alias("tags_raw")))


def enrich(catalogue: DataFrame, metadata: DataFrame) -> DataFrame:
    """Catalogue rows (one per app_id) with current description and tags;
    games without metadata get '' and []. Metadata of unknown games is
    ignored."""
    current = current_metadata(metadata)
    cat = catalogue.drop("description", "tags")
    return (cat.join(current, "app_id", "left")
            .select("app_id", "title", "user_reviews",
                    F.coalesce(F.col("description"), F.lit("")).alias("description"),
                    F.coalesce(normalize_tags("tags_raw"), empty_tags()).alias("tags")))


def content_features(enriched: DataFrame) -> DataFrame:
    """app_id and the content text of the game."""
    return enriched.select("app_id", content_text("description", "tags").alias("content"))


def cap_items(catalogue: DataFrame, max_items: int = 15000) -> DataFrame:
    """The ``max_items`` games with most store reviews (nulls last, ties by
    app_id), ranked 1..; a bounded global top-k."""
    order = [F.col("user_reviews").desc_nulls_last(), F.col("app_id").asc()]
    return (top_n(catalogue.select("app_id", "user_reviews"), order, max_items)
            .select("app_id", "user_reviews", F.col("rank").cast("int").alias("rank")))
