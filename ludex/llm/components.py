"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    its smallest node.

    Each pass hangs the larger neighbours of every node below its smallest
    one, then the smaller ones, so paths shrink fast and edges never multiply.
    Minima are combined before they are shuffled, and a node with very many
    neighbours is a skewed join that Spark splits. Passes end when no edge
    moves; loops and repeated edges change nothing.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    pairs, before = pairs.filter("node > low").distinct().checkpoint(), None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = pairs.unionAll(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        hung = (both.join(least, "node").filter("low > node")
                .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct())
        least = hung.groupBy("node").agg(F.min("low").alias("root"))
        moved = hung.join(least, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        pairs = (moved.unionAll(least.select("node", F.col("root").alias("low")))
                 .filter("node > low").distinct().checkpoint())
    roots = pairs.select(F.col("low").alias("node")).distinct()
    return pairs.select("node", F.col("low").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
