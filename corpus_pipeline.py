"""From raw documents to a training mix, in five stages.

Each stage works on all that the one before it kept, and its result is written
as Parquet before the next one reads it. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import decontamination, mixing, near_dedup, secrets, toxicity
from ludex.llm.queries import target_weights, with_domain
from ludex.session import new_work_dir
from ludex.sources.sinks import write_parquet
from ludex.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold of their language."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id of each near-duplicate group.

    Every row takes part under an id of its own, also a copy under the same
    doc_id and one without doc_id. Rows without words only repeat others of
    their doc_id.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = write_parquet(numbered, new_work_dir(spark, "rows"))  # stored, as ids may change when computed again
    found = near_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    groups = found.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row")
    wordless = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy(wordless, F.when(wordless.isNull(), F.col("component_id"))).agg(first.alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys and tokens in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains and languages to their target weights and balance the
    sources within; one row per document and epoch."""
    return mixing.mix_to_weights(with_domain(docs), weights=target_weights(spark))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{n}")
    return docs
