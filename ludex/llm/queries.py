"""The operators applied to the stored tables, with production settings.

Every job takes (spark, data_dir), covers its whole table, and returns rows
that name documents by doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (chat_views, decontamination, language_model, licences, mixing, near_dedup, repeats,
                       secrets, simhash, toxicity, vector_graph)
from ludex.sources.tables import read_table


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, by group."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), width=2, percent=80)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-like strings in the documents, and whether they are secrets."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Give each source one of four domains, the top level of the mix, unless
    the documents name theirs."""
    if "domain" in docs.columns:
        return docs
    return docs.withColumn("domain", F.concat(F.lit("domain"), F.crc32(
        F.coalesce("source", F.lit("")).cast("binary")) % 4))


#: Target weights of the training mix: of the domains, and of the languages in
#: each of them. What is not named weighs 1.
DOMAIN_WEIGHTS = {"domain0": 1.2, "domain1": 1.1, "domain2": 1.0, "domain3": 0.9}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 1.2, "fr": 1.2, "es": 1.0, "unknown": 0.5}


def target_weights(spark: SparkSession) -> DataFrame:
    """The target weights as a table of tree paths."""
    languages = [(f"{domain}/{lang}", weight) for domain in DOMAIN_WEIGHTS for lang, weight in LANGUAGE_WEIGHTS.items()]
    return spark.createDataFrame([*DOMAIN_WEIGHTS.items(), *languages], "path string, weight double")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and epochs that bring domains and languages to their target
    weights and balance the sources within."""
    docs = with_domain(read_table(spark, data_dir, "documents"))
    return mixing.mix_to_weights(docs, weights=target_weights(spark)).select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, by label."""
    found = licences.scan_licences(read_table(spark, data_dir, "documents"))
    named, quoted = F.col("phrases.label"), F.col("notices.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(best).alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return vector_graph.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log-probability, learned from six sevenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), fold(7) != 2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that the
    corpus holds more than once."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that has not seen a
    quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(fold(4) != 2),
                                  thresholds=False)
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), toxicity.toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its speakers sees it, with loss masks."""
    return chat_views.perspective_dialogues(read_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints of word quadruples differ in at most four bits, by group."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), width=4, radius=4)
