"""TF-IDF content model as DataFrame operators.

Pipeline per item: tokens -> stop words removed (JVM-side
``StopWordsRemover``, order kept) -> unigrams + adjacent bigrams -> term
counts. Corpus side: cf/df per term, the ``max_features`` terms by cf
(ties by term) and idf = ln((1 + n) / (1 + df)) + 1. Weights are
tf x idf scaled to unit length per item.

The vocabulary is bounded by ``max_features``, so joining it is a
broadcast join whose size is fixed by a parameter, not by the data.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.text import unigrams_and_bigrams, word_tokens
from ludex.operators.ranking import top_n

# A stop-word list is a small parameter table; refuse anything that is not.
MAX_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The stop words as a list, after checking the table is small."""
    rows = stop_words.select("word").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError("stop-word table is larger than a word list can be")
    return sorted({r["word"] for r in rows if r["word"] is not None})


def tokenize(docs: DataFrame, stop_words: list[str], text_col: str = "content",
             id_col: str = "app_id") -> DataFrame:
    """(id, tokens): lower-case word tokens with stop words removed."""
    raw = docs.select(id_col, word_tokens(text_col).alias("raw_tokens"))
    remover = StopWordsRemover(inputCol="raw_tokens", outputCol="tokens",
                               stopWords=stop_words, caseSensitive=True)
    return remover.transform(raw).select(id_col, "tokens")


def term_counts(tokens: DataFrame, id_col: str = "app_id") -> DataFrame:
    """(id, term, tf) over unigrams and adjacent bigrams.

    Rows are clustered by id before counting, so the per-item window of
    ``weights`` reuses this partitioning instead of shuffling again.
    """
    terms = tokens.select(id_col, F.explode(unigrams_and_bigrams("tokens")).alias("term"))
    return (terms.repartition(id_col)
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def vocabulary(tf: DataFrame, n_items: int, max_features: int = 5000,
               id_col: str = "app_id") -> DataFrame:
    """(term, rank, cf, df, idf) for the ``max_features`` terms with largest
    corpus count; ties by term in code-point order."""
    corpus = tf.groupBy("term").agg(F.sum("tf").alias("cf"),
                                    F.count(id_col).alias("df"))
    kept = top_n(corpus, [F.col("cf").desc(), F.col("term").asc()], max_features)
    idf = F.log((F.lit(1.0) + F.lit(float(n_items))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return kept.select("term", F.col("rank").cast("int").alias("rank"),
                       F.col("cf").cast("long").alias("cf"),
                       F.col("df").cast("long").alias("df"), idf.alias("idf"))


def weights(tf: DataFrame, vocab: DataFrame, id_col: str = "app_id") -> DataFrame:
    """(id, term, weight): tf x idf over vocabulary terms, unit length per id."""
    raw = (tf.join(F.broadcast(vocab.select("term", "idf")), "term")
           .select(id_col, "term", (F.col("tf") * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))
