"""Readers for the stored source tables (one Parquet folder or file per table).

Each reader projects the requested columns before anything else so the
Parquet scan reads only those, and removes re-delivered copies by the
table's key where the feed is known to repeat rows verbatim (copies are
identical, so any one of them may be kept).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from ludex.schemas import SOURCE_KEYS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read a stored table as it is, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def _one_per_key(spark, data_dir, name, columns, chosen=None):
    key = SOURCE_KEYS[name]
    cols = None
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
    rows = read_table(spark, data_dir, name, cols)
    return (rows if chosen is None else rows.filter(chosen)).dropDuplicates([key])


def reviews(spark: SparkSession, data_dir: str,
            columns: Iterable[str] | None = None) -> DataFrame:
    """Reviews, one row per review_id (re-delivered copies dropped)."""
    return _one_per_key(spark, data_dir, "recommendations", columns)


def games(spark: SparkSession, data_dir: str,
          columns: Iterable[str] | None = None) -> DataFrame:
    """Catalogue, one row per app_id (repeated rows are identical)."""
    return _one_per_key(spark, data_dir, "games", columns)


def players(spark: SparkSession, data_dir: str,
            columns: Iterable[str] | None = None) -> DataFrame:
    """Player accounts (user_id is unique as stored)."""
    return read_table(spark, data_dir, "players", columns)


def game_metadata(spark: SparkSession, data_dir: str,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Metadata revisions as stored (several per app_id are legitimate)."""
    return read_table(spark, data_dir, "game_metadata", columns)


def feed_posts(spark: SparkSession, data_dir: str,
               columns: Iterable[str] | None = None, chosen: Column | None = None) -> DataFrame:
    """Ingest posts, one row per post_id (posts stored twice counted once).

    ``chosen`` is a condition on the posts. Copies are identical, so it is
    applied before they are removed, and Parquet skips what it rules out."""
    return _one_per_key(spark, data_dir, "feed_posts", columns, chosen)


def update_runs(spark: SparkSession, data_dir: str,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Model refresh log, one row per update_id."""
    return _one_per_key(spark, data_dir, "update_runs", columns)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English stop-word list (a small, fixed-size table)."""
    return read_table(spark, data_dir, "stop_words", ["word"])
