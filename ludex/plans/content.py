"""Jobs of the text-similarity (TF-IDF) model, tag similarity and dense
vector neighbours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.tags import tag_set
from ludex.operators import catalog as cat
from ludex.operators import tfidf
from ludex.operators.ranking import order_desc_then_id, top_n_per_key
from ludex.operators.similarity import best_matches, blocked_topk
from ludex.plans.catalog import CAP_ITEMS_SQL, ENRICHED_CTE, enriched_catalogue
from ludex.session import new_work_dir, store_once
from ludex.sources import sinks, tables

MAX_ITEMS = 15000
MAX_FEATURES = 5000
MODEL_NEIGHBOURS = 20


@dataclass
class TextCorpus:
    """Per-item tokens and term counts, the vocabulary and the weights."""
    items: DataFrame      # app_id
    n_items: int
    tokens: DataFrame     # app_id, tokens
    tf: DataFrame         # app_id, term, tf
    vocab: DataFrame      # term, rank, cf, df, idf
    weights: DataFrame    # app_id, term, weight


def documents(spark: SparkSession, data_dir: str, capped: bool = True,
              max_items: int = MAX_ITEMS) -> DataFrame:
    """(app_id, content) of the model's items: the capped set or all games."""
    docs = cat.content_features(enriched_catalogue(spark, data_dir))
    if capped:
        items = cat.cap_items(tables.games(spark, data_dir, ["app_id", "user_reviews"]),
                              max_items).select("app_id")
        docs = docs.join(items, "app_id")
    return docs


def text_corpus(spark: SparkSession, data_dir: str, capped: bool = True,
                max_items: int = MAX_ITEMS, max_features: int = MAX_FEATURES) -> TextCorpus:
    docs = documents(spark, data_dir, capped, max_items).transform(store_once)
    n_items = docs.count()
    stops = tfidf.stop_word_list(tables.stop_words(spark, data_dir))
    tokens = tfidf.tokenize(docs, stops)
    # the term counts feed both the vocabulary and the weights
    tf = tfidf.term_counts(tokens).transform(store_once)
    vocab = tfidf.vocabulary(tf, n_items, max_features)
    weights = tfidf.weights(tf, vocab)
    return TextCorpus(docs.select("app_id"), n_items, tokens, tf, vocab, weights)


def neighbours(corpus: TextCorpus, k: int) -> DataFrame:
    """(app_id, rank, other_id, similarity): top-k by sum of weight products."""
    return blocked_topk(corpus.weights, corpus.items, k=k, measure="dot",
                        id_col="app_id", feature_col="term", value_col="weight")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).tokens


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).tf


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).vocab


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).weights


def tfidf_cosine_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k text neighbours of every catalogue game (no cap)."""
    corpus = text_corpus(spark, data_dir, capped=False)
    return neighbours(corpus, k)


def build_content_model_tables(spark: SparkSession, data_dir: str, out_dir: str,
                               k: int = MODEL_NEIGHBOURS) -> dict[str, DataFrame]:
    """Build and store the content model: vocabulary, weights, neighbours."""
    corpus = text_corpus(spark, data_dir)
    vocab = sinks.write_parquet(corpus.vocab, f"{out_dir}/vocabulary")
    weights = sinks.write_parquet(corpus.weights, f"{out_dir}/weights")
    stored = TextCorpus(corpus.items, corpus.n_items, corpus.tokens, corpus.tf, vocab, weights)
    neigh = sinks.write_parquet(neighbours(stored, k), f"{out_dir}/neighbours")
    items = sinks.write_parquet(corpus.items, f"{out_dir}/items")
    return {"vocabulary": vocab, "weights": weights, "neighbours": neigh, "items": items}


def load_content_model(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of a stored content model."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in ("vocabulary", "weights", "neighbours", "items")}


def build_content_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "content_model")
    return build_content_model_tables(spark, data_dir, out_dir)["neighbours"]


def similar_to(neigh: DataFrame, seeds: DataFrame, titles: DataFrame,
               n: int = 10) -> DataFrame:
    """Neighbours (rank <= n) of the seed ids, with the neighbour's title."""
    picked = (neigh.filter(F.col("rank") <= n)
              .join(seeds.select("app_id"), "app_id", "left_semi")
              .select("rank", F.col("other_id").alias("app_id"),
                      F.col("similarity").alias("similarity_score")))
    named = picked.join(titles.select("app_id", "title"), "app_id", "left")
    return (named.dropDuplicates(["rank"])
            .select("rank", "app_id", "title", "similarity_score"))


def top_cap_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game with most store reviews (rank 1 of the cap)."""
    games = tables.games(spark, data_dir, ["app_id", "user_reviews"])
    return cat.cap_items(games, 1).select("app_id")


def similar_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n games most text-similar to the most-reviewed game."""
    model = build_content_model_tables(spark, data_dir, new_work_dir(spark, "content_model"))
    titles = tables.read_table(spark, data_dir, "games", ["app_id", "title"])
    return similar_to(model["neighbours"], top_cap_item(spark, data_dir), titles, n)


def tag_jaccard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each tagged game's k nearest tagged games by Jaccard index."""
    enriched = enriched_catalogue(spark, data_dir)
    tagged = (enriched.select("app_id", tag_set("tags").alias("tags"))
              .filter(F.size("tags") > 0)).transform(store_once)
    entries = tagged.select("app_id", F.explode("tags").alias("tag"),
                            F.lit(1.0).alias("value"))
    return blocked_topk(entries, tagged.select("app_id"), k=k, measure="jaccard",
                        id_col="app_id", feature_col="tag", value_col="value")


def dense_cosine_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k cosine neighbours of every stored embedding vector."""
    vec = tables.read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    e = F.col("embedding")
    usable = (vec.filter(e.isNotNull())
              .filter(~F.exists(e, lambda x: x.isNull() | F.isnan(x)))
              .filter(F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x * x) > 0)
              .select(F.col("vec_id").alias("id"), F.size(e).alias("dim"), F.lit(None).cast("array<long>").alias("features"),
                      e.cast("array<double>").alias("values"))).transform(store_once)
    return best_matches(usable, usable, k, "cosine", groups=["dim"]).withColumnRenamed("id", "vec_id")


# ---- reference SQL (DuckDB) for the text pipeline, brute force ----------

def _text_sql(capped: bool, max_features: int = MAX_FEATURES) -> str:
    cap = (f"cap AS ({CAP_ITEMS_SQL}), " if capped else "")
    where = "WHERE app_id IN (SELECT app_id FROM cap)" if capped else ""
    return f"""
{ENRICHED_CTE}, {cap}
docs AS (SELECT app_id, description || ' ' || array_to_string(tags, ' ') AS content
         FROM enriched {where}),
split AS (SELECT app_id, regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks FROM docs),
raw AS (SELECT app_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM split),
kept AS (SELECT * FROM raw WHERE tok NOT IN (SELECT word FROM stop_words)),
tokens AS (SELECT d.app_id, coalesce(list(k.tok ORDER BY k.pos) FILTER (WHERE k.tok IS NOT NULL), []::VARCHAR[]) AS tokens
           FROM docs d LEFT JOIN kept k ON k.app_id = d.app_id GROUP BY d.app_id),
terms AS (SELECT app_id, tok AS term FROM kept
          UNION ALL
          SELECT app_id, tok || ' ' || nxt FROM (
            SELECT app_id, tok, lead(tok) OVER (PARTITION BY app_id ORDER BY pos) AS nxt FROM kept)
          WHERE nxt IS NOT NULL),
tf AS (SELECT app_id, term, count(*) AS tf FROM terms GROUP BY app_id, term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY cf DESC, term) AS INTEGER) AS rank, cf, df,
                 ln((1 + (SELECT count(*) FROM docs)) / (1 + df)) + 1 AS idf
          FROM (SELECT term, CAST(sum(tf) AS BIGINT) AS cf, count(*) AS df FROM tf GROUP BY term)
          QUALIFY rank <= {max_features}),
weights AS (SELECT app_id, term, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY app_id)) AS weight
            FROM tf JOIN vocab USING (term))
"""


def _topk_sql(k: int) -> str:
    return f"""
dots AS (SELECT a.app_id, b.app_id AS other_id, sum(a.weight * b.weight) AS sim
         FROM weights a JOIN weights b ON a.term = b.term AND a.app_id <> b.app_id
         GROUP BY a.app_id, b.app_id),
pairs AS (SELECT x.app_id, y.app_id AS other_id, coalesce(d.sim, 0.0) AS similarity
          FROM docs x JOIN docs y ON x.app_id <> y.app_id
          LEFT JOIN dots d ON d.app_id = x.app_id AND d.other_id = y.app_id)
SELECT app_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY round(similarity, 9) DESC, other_id) AS rank
  FROM pairs) WHERE rank <= {k}
"""


TOKENIZE_SQL = f"WITH {_text_sql(True)} SELECT app_id, tokens FROM tokens"
NGRAMS_SQL = f"WITH {_text_sql(True)} SELECT app_id, term, tf FROM tf"
VOCABULARY_SQL = f"WITH {_text_sql(True)} SELECT term, rank, cf, df, idf FROM vocab"
TFIDF_WEIGHTS_SQL = f"WITH {_text_sql(True)} SELECT app_id, term, weight FROM weights"
TFIDF_COSINE_TOPK_SQL = f"WITH {_text_sql(False)}, {_topk_sql(10)}"
BUILD_CONTENT_MODEL_SQL = f"WITH {_text_sql(True)}, {_topk_sql(MODEL_NEIGHBOURS)}"


TAG_JACCARD_SQL = f"""
WITH {ENRICHED_CTE},
tagged AS (SELECT app_id, list_distinct(tags) AS tags FROM enriched WHERE len(list_distinct(tags)) > 0),
pairs AS (SELECT a.app_id, b.app_id AS other_id,
                 len(list_intersect(a.tags, b.tags)) / len(list_distinct(list_concat(a.tags, b.tags))) AS similarity
          FROM tagged a JOIN tagged b ON a.app_id <> b.app_id)
SELECT app_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY round(similarity, 9) DESC, other_id) AS rank
  FROM pairs) WHERE rank <= 10
"""

DENSE_COSINE_TOPK_SQL = """
WITH usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
    AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x)) > 0),
pairs AS (SELECT a.vec_id, b.vec_id AS other_id, list_cosine_similarity(a.v, b.v) AS similarity
          FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND len(a.v) = len(b.v))
SELECT vec_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, other_id) AS rank
  FROM pairs) WHERE rank <= 10
"""


def content_model_cte(k: int = MODEL_NEIGHBOURS) -> str:
    """CTE text ending in ``neigh(app_id, rank, other_id, similarity)``:
    the capped content model's neighbour table, brute force."""
    body = _topk_sql(k)
    head, select = body.split("SELECT app_id, CAST(rank", 1)
    return f"{_text_sql(True)}, {head.rstrip().rstrip(',')}, neigh AS (SELECT app_id, CAST(rank{select})"


def similar_items_lsh(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most text-similar games of every catalogue game, as rows of
    (app_id, rank, other_id, similarity).

    No term and no game is left out of the search: blocks of games are compared
    as dense products, which is faster up to tens of thousands of games than
    looking up candidates by shared terms."""
    return neighbours(text_corpus(spark, data_dir, capped=False), k)


def tag_jaccard_minhash(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of tagged games whose tag sets have Jaccard index >= threshold,
    found through MinHash banding (exact index on the returned pairs).

    Equal tag sets are compared with others once, however many games have
    them; the games are put in afterwards."""
    from ludex.operators.approximate import minhash_pairs
    tagged = enriched_catalogue(spark, data_dir).select("app_id", F.array_sort(tag_set("tags")).alias("tags")).filter(F.size("tags") > 0)
    tagged = tagged.transform(store_once)
    sets = tagged.groupBy("tags").agg(F.min("app_id").alias("set_id"))
    members = tagged.join(sets, "tags").select("app_id", "set_id").transform(store_once)
    others = members.select(F.col("app_id").alias("other_id"), F.col("set_id").alias("other_set"))
    pairs = minhash_pairs(sets, threshold, id_col="set_id").select("set_id", F.col("other_id").alias("other_set"), "similarity")
    near = members.join(pairs, "set_id").join(others, "other_set")
    equal = members.join(others, F.col("set_id") == F.col("other_set")).filter("app_id < other_id").withColumn("similarity", F.lit(1.0))
    return near.select(F.least("app_id", "other_id").alias("app_id"), F.greatest("app_id", "other_id").alias("other_id"),
                       "similarity").unionByName(equal.select("app_id", "other_id", "similarity"))


def incremental_update(spark: SparkSession, model: dict[str, DataFrame], changed_docs: DataFrame,
                       stop_words: list[str], out_dir: str,
                       k: int = MODEL_NEIGHBOURS) -> dict[str, DataFrame]:
    """Fold changed documents (app_id, content) into a stored content model
    without a rebuild: weights against the frozen vocabulary and idf, the
    changed items' top-k over the updated item set, and the other items'
    lists patched where a changed item enters or leaves them.

    Unchanged items keep their pairwise similarities (their weights and the
    idf are frozen), so an item whose old list holds no changed item only
    has to merge its old list with its similarities to the changed items;
    an item whose old list holds a changed item is recomputed.
    """
    from ludex.operators.similarity import query_topk
    changed_docs = changed_docs.transform(store_once)
    changed_ids = changed_docs.select("app_id")
    tokens = tfidf.tokenize(changed_docs, stop_words)
    new_w = sinks.write_parquet(
        tfidf.weights(tfidf.term_counts(tokens), model["vocabulary"]), f"{out_dir}/changed_weights")
    weights = (model["weights"].join(changed_ids, "app_id", "left_anti").unionByName(new_w)
               .select(F.col("app_id").alias("id"), F.col("term").alias("feature"),
                       F.col("weight").alias("value"))).transform(store_once)
    items = (model["items"].select("app_id").unionByName(changed_ids).distinct()
             .select(F.col("app_id").alias("id"))).transform(store_once)
    q_entries = weights.join(changed_ids.select(F.col("app_id").alias("id")), "id", "left_semi")
    q_ids = changed_ids.select(F.col("app_id").alias("id"))
    changed_top = query_topk(q_entries, q_ids, weights, items, k=k)

    old = model["neighbours"]
    changed_set = changed_ids.select(F.col("app_id").alias("other_id"))
    touched = (old.join(changed_set, "other_id", "left_semi").select("app_id").distinct()
               .join(changed_ids, "app_id", "left_anti"))
    touched_ids = touched.select(F.col("app_id").alias("id")).transform(store_once)
    recomputed = query_topk(weights.join(touched_ids, "id", "left_semi"), touched_ids,
                            weights, items, k=k)
    keep = (old.join(changed_ids, "app_id", "left_anti").join(touched, "app_id", "left_anti")
            .select("app_id", "other_id", "similarity"))
    # of the changed items only an item's k nearest can enter its list
    others = (items.join(q_ids, "id", "left_anti").join(touched_ids, "id", "left_anti")).transform(store_once)
    incoming = query_topk(weights.join(others, "id", "left_semi"), others, q_entries, q_ids, k=k).select(
        F.col("id").alias("app_id"), "other_id", "similarity")
    merged = top_n_per_key(keep.unionByName(incoming), "app_id",
                           order_desc_then_id("similarity", "other_id"), k)
    fresh = [merged.select("app_id", F.col("rank").cast("int").alias("rank"), "other_id",
                           "similarity")]
    for part in (recomputed, changed_top):
        fresh.append(part.select(F.col("id").alias("app_id"), "rank", "other_id", "similarity"))
    table = fresh[0].unionByName(fresh[1]).unionByName(fresh[2])
    stored = sinks.write_parquet(table, f"{out_dir}/neighbours")
    return {"neighbours": stored, "changed": stored.join(changed_ids, "app_id", "left_semi"),
            "weights": new_w, "all_weights": weights, "items": items}


def refresh_neighbours(spark: SparkSession, data_dir: str, model: dict[str, DataFrame],
                       out_dir: str) -> dict[str, DataFrame]:
    """Fold all games changed through the feed into a stored content model."""
    from ludex.plans.feed import reenrich_changed
    changed = cat.content_features(reenrich_changed(spark, data_dir))
    stops = tfidf.stop_word_list(tables.stop_words(spark, data_dir))
    return incremental_update(spark, model, changed, stops, out_dir)


def differing_rows(table: DataFrame, rebuilt: DataFrame) -> int:
    """How many (app_id, rank) of two neighbour tables name another game or
    another similarity (at 9 decimals), or are in one only."""
    theirs = rebuilt.select("app_id", "rank", F.col("other_id").alias("_id"), F.col("similarity").alias("_similarity"))
    same = F.col("other_id").eqNullSafe(F.col("_id")) & (F.abs(F.col("similarity") - F.col("_similarity")) < 1e-9)
    return table.join(theirs, ["app_id", "rank"], "full").filter(~F.coalesce(same, F.lit(False))).count()


def content_neighbours_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole neighbour table after the feed, proved equal to comparing all
    items anew with the same vocabulary.

    ``out_dir`` then holds the table and, under ``check``, how many rows the two
    have and in how many they differ. A difference is an error.
    """
    out_dir = out_dir or new_work_dir(spark, "content_refresh")
    model = build_content_model_tables(spark, data_dir, new_work_dir(spark, "content_model"))
    out = refresh_neighbours(spark, data_dir, model, out_dir)
    rebuilt = blocked_topk(out["all_weights"], out["items"], k=MODEL_NEIGHBOURS, measure="dot").withColumnRenamed("id", "app_id")
    differing = differing_rows(out["neighbours"], rebuilt)
    sinks.write_parquet(spark.createDataFrame([(out["neighbours"].count(), differing)], "rows long, differing long"), f"{out_dir}/check")
    if differing:
        raise ValueError(f"{differing} rows differ from a rebuild at the same vocabulary; see {out_dir}")
    return out["neighbours"]


def tfidf_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of the games changed through the feed, folded into the
    stored content model against its frozen vocabulary."""
    model = build_content_model_tables(spark, data_dir, new_work_dir(spark, "content_model"))
    out = refresh_neighbours(spark, data_dir, model, new_work_dir(spark, "content_update"))
    return out["changed"]


SIMILAR_ITEMS_SQL = f"""
WITH {content_model_cte()},
seed AS (SELECT app_id FROM cap WHERE rank = 1)
SELECT n.rank, n.other_id AS app_id, g.title, n.similarity AS similarity_score
FROM neigh n JOIN seed s ON s.app_id = n.app_id
LEFT JOIN (SELECT DISTINCT app_id, title FROM games) g ON g.app_id = n.other_id
WHERE n.rank <= 10
"""
