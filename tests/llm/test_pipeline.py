"""The corpus pipeline on stored tables: what each stage may and may not drop."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").filter("toxic = 1").collect()}
    kept, ids = docs, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir).checkpoint()
        now = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns and now <= ids and len(now) > 0.6 * len(ids), name
        ids = now
    assert len(ids & toxic) < 0.5 * len(toxic)
    mixed = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= ids


def test_one_row_stays_of_copies_with_the_same_or_no_id(spark):
    one, two = "oak pine elm fir yew birch", "cedar maple rowan hazel larch alder"
    rows = [(None, one), (5, one), (5, one), (3, one), (None, two), (None, two), (7, ""), (7, ""), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, one), (None, two), (7, ""), (8, None), (None, "")], key=str)
