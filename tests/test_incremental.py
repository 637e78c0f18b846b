"""Folding changed games into the content model equals recomputing every
neighbour list over the updated item set with the same frozen idf."""

from pyspark.sql import functions as F

from ludex.operators import catalog as cat
from ludex.operators import tfidf
from ludex.operators.similarity import blocked_topk
from ludex.plans import content
from ludex.plans.feed import reenrich_changed
from ludex.session import new_work_dir
from ludex.sources import tables


def test_incremental_equals_rebuild(spark, mid_dir):
    model = content.build_content_model_tables(spark, mid_dir, new_work_dir(spark, "cm"))
    changed = cat.content_features(reenrich_changed(spark, mid_dir))
    stops = tfidf.stop_word_list(tables.stop_words(spark, mid_dir))
    out = content.incremental_update(spark, model, changed, stops, new_work_dir(spark, "cu"))
    ids = changed.select("app_id")
    weights = model["weights"].join(ids, "app_id", "left_anti").unionByName(out["weights"])
    items = model["items"].unionByName(ids).distinct()
    full = blocked_topk(weights, items, k=20, measure="dot", id_col="app_id",
                        feature_col="term", value_col="weight")

    def rows(df):
        return sorted((r["app_id"], r["rank"], r["other_id"], round(r["similarity"], 9))
                      for r in df.collect())

    assert rows(out["neighbours"]) == rows(full)
    assert out["changed"].select("app_id").distinct().count() == ids.distinct().count()
    assert out["changed"].filter(F.col("app_id") == F.col("other_id")).count() == 0


def test_refresh_checks_itself_against_a_rebuild(spark, mid_dir):
    out_dir = new_work_dir(spark, "refresh")
    table = content.content_neighbours_refresh(spark, mid_dir, out_dir)
    check = spark.read.parquet(f"{out_dir}/check").first()
    assert check.differing == 0 and check.rows == table.count() > 0
    changed = reenrich_changed(spark, mid_dir).select("app_id")
    one = content.tfidf_incremental(spark, mid_dir)
    assert content.differing_rows(table.join(changed, "app_id", "left_semi"), one) == 0
    assert content.differing_rows(table, table.withColumn("other_id", F.col("other_id") + 1)) == check.rows
