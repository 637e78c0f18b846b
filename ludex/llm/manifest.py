"""A signed-off state of a document table: one Merkle root, and for every
document a witness that leads from its digest to that root.

Digests are appended one by one. Complete subtrees stay open until their
sibling is complete; every digest below an open subtree has a partial witness,
which each sibling extends. Appending is aligned to blocks of equal size, so
blocks grow independently in Spark tasks, and their roots are appended in turn,
level by level, until each language has one root, and these have one together.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.text import row_function
from ludex.session import checkpoint_root

#: Nodes appended in one task; a power of two.
BLOCK = 4096
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
GROWN = "struct<root: string, witnesses: array<array<struct<before: string, after: string>>>>"


def leaf_digest() -> Column:
    """SHA-256 over the fields of a document, each as byte count and value, or
    ``-`` for null."""
    text = lambda field: F.col(field).cast("string")
    marked = [F.coalesce(F.concat(F.octet_length(text(f)).cast("string"), F.lit(":"), text(f)), F.lit("-")) for f in FIELDS]
    return F.sha2(F.concat(*marked), 256)


def append(digests: list[str], least: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append the digests of a block; its root and each digest's witness.

    A witness lists for every level what stands before and after the node when
    their parent is hashed. ``least`` is the least height of the root: the last
    block of several is lifted to the height of the others.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    subtrees: list[tuple[int, str, int]] = []  # height, root, first digest

    def parent(start: int, middle: int, end: int, left: str, right: str) -> str:
        for at in range(start, middle):
            witnesses[at].append(("", right))
        for at in range(middle, end):
            witnesses[at].append((left, ""))
        return sha256((left + right).encode()).hexdigest()

    for at, node in enumerate(digests):
        height, start = 0, at
        while subtrees and subtrees[-1][0] == height:
            _, left, first = subtrees.pop()
            node, start, height = parent(first, start, at + 1, left, node), first, height + 1
        subtrees.append((height, node, start))
    height, node, start = subtrees.pop()
    while subtrees or height < least:  # what has no sibling is hashed alone
        if subtrees and subtrees[-1][0] == height:
            _, left, first = subtrees.pop()
            node, start = parent(first, start, len(digests), left, node), first
        else:
            node = parent(start, start, len(digests), "", node)
        height += 1
    return node, witnesses


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order`` (place), and count them (total)."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id())
                   .withColumn("slice", F.shiftright("at", 33)).checkpoint())
    slices = sorted_rows.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    slices = slices.select("tree", "slice", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (sorted_rows.join(slices, ["tree", "slice"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "slice", "shift"))


def witnessed(nodes: DataFrame, size: int) -> DataFrame:
    """Grow the trees of ``nodes`` (tree, place, total, digest, doc_id): tree,
    place, doc_id, digest, root and witness of every node. ``size`` is that of a block."""
    grow = row_function(append, GROWN)
    block, least = F.floor(F.col("place") / size), F.when(F.col("total") > size, size.bit_length() - 1).otherwise(0)
    grown = (nodes.groupBy("tree", block.alias("block"))
             .agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "doc_id", "digest"))).alias("nodes"))
             .withColumn("grown", grow("nodes.digest", least))
             .select("tree", "block", "total", "nodes", "grown.*").checkpoint())
    largest = grown.agg(F.max("total")).first()[0] or 0
    upper = F.array().cast("array<struct<before: string, after: string>>")
    if largest > size:
        roots = witnessed(grown.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"),
                                       F.col("root").alias("digest"), F.lit(None).cast("bigint").alias("doc_id")), size)
        grown = grown.drop("root").join(roots.select("tree", F.col("place").alias("block"), "root", F.col("witness").alias("upper")),
                                        ["tree", "block"])
        upper = F.col("upper")
    return (grown.select("tree", "root", upper.alias("upper"), F.explode(F.arrays_zip("nodes", "witnesses")).alias("node"))
            .select("tree", "node.nodes.*", "root", F.concat("node.witnesses", "upper").alias("witness")))


def build_manifest(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Digest, witness and roots of every document (doc_id, source, lang, n_chars, text).

    Documents of a language stand by doc_id, languages by name, those without
    first. Returns doc_id, leaf (the document's digest), subroot (its
    language's), root and witness. Rows that share or lack a doc_id have an
    entry each; a table without rows has none. ``block`` (a power of two) bounds
    the work of a task and changes no result.
    """
    checkpoint_root(docs.sparkSession)
    # "-" stands before all marked names, as null does before all languages
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest")).checkpoint()
    entries = witnessed(placed(leaves, ["doc_id", "digest"]), block)
    subroots = entries.groupBy("tree").agg(F.min("root").alias("digest")).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.lit(None).cast("bigint").alias("doc_id")).checkpoint()
    names = placed(subroots, ["name"]).checkpoint()
    tops = names.select("place", F.col("name").alias("tree")).join(
        witnessed(names, block).select("place", F.col("root").alias("top"), F.col("witness").alias("upper")), "place").drop("place")
    return entries.join(tops, "tree").select("doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                                             F.col("top").alias("root"), F.concat("witness", "upper").alias("witness"))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a digest leads to along a witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(witness: Column) -> Column:
    """SHA-256 over all siblings in a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verify(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Check the documents as they are now against a manifest.

    Adds to each entry folded_root, the root that the document of its doc_id
    leads to, and verified, whether that is the manifest's. Of several
    documents with one doc_id the unchanged one counts, else that with the
    smallest digest; where there is none, folded_root is null.
    """
    known = F.coalesce(F.col("doc_id").cast("string"), F.lit("-")).alias("key")
    now = docs.select(known, leaf_digest().alias("leaf")).distinct()
    entries = manifest.select(known, "leaf").distinct()
    changed = now.join(entries, ["key", "leaf"], "left_anti").groupBy("key").agg(F.min("leaf").alias("changed"))
    seen = (entries.join(now.withColumn("same", F.lit(True)), ["key", "leaf"], "left").join(changed, "key", "left")
            .select("key", "leaf", F.when(F.col("same"), F.col("leaf")).otherwise(F.col("changed")).alias("seen")))
    checked = manifest.withColumn("key", known).join(seen, ["key", "leaf"]).withColumn(
        "folded_root", fold(F.col("seen"), F.col("witness")))
    return checked.select(*manifest.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
