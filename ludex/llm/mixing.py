"""Mixing sources to target weights over a tree such as domain, language, source.

A token budget flows from the root to the leaves in proportion to the weights.
A node that cannot use its share passes the rest to its siblings; only when
all of them are full does the rest reach other branches. Each leaf then takes
documents in a seeded order, epoch after epoch, until its tokens are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import new_work_dir, store_once
from ludex.sources.sinks import write_parquet

#: Slices of a leaf's seeded order; only the slice at the cut is ranked.
SLICES = 4096


def count_words(text: str) -> Column:
    """Words between ASCII white space; null counts as empty."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def share_budget(nodes: DataFrame, parents: Sequence[str], budget: Column) -> DataFrame:
    """Split each parent's ``budget`` among its children (weight, capacity).

    A child gets its weight's share but no more than its capacity; what it
    leaves goes to its siblings by weight. Children are filled in the order of
    capacity over weight, so running sums find who is full without a loop.
    """
    group = Window.partitionBy(F.lit(0), *parents)
    order = group.orderBy(F.col("capacity") / F.col("weight"), *[c for c in nodes.columns if c not in parents])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = nodes.withColumns({
        "_budget": budget,
        "_used": F.coalesce(F.sum("capacity").over(before), F.lit(0.0)),
        "_left": F.sum("weight").over(after)})
    full = F.col("_used") + F.col("capacity") / F.col("weight") * F.col("_left") <= F.col("_budget")
    level = ranked.withColumn("_full", full).withColumns({
        "_taken": F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0.0)).over(group),
        "_open": F.sum(F.when(~F.col("_full"), F.col("weight")).otherwise(0.0)).over(group)})
    share = F.when(F.col("_full"), F.col("capacity")).otherwise(
        F.least(F.col("capacity"), (F.col("_budget") - F.col("_taken")) * F.col("weight") / F.col("_open")))
    return level.withColumn("share", share).drop("_budget", "_used", "_left", "_full", "_taken", "_open")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: DataFrame | None,
                 budget: float | None, max_epochs: int) -> DataFrame:
    """Tokens for each leaf. ``leaves`` has the level columns and ``tokens``.

    ``weights`` has one row per weighted node: ``path`` (the level values
    joined by '/') and ``weight``, relative to its siblings; other nodes weigh
    1, and a weight of 0 leaves the branch out. Without a ``budget`` the mix is as large as the corpus.
    """
    given = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double")
    plan = given.withColumn("share", total)
    for depth in range(1, len(levels) + 1):
        parents, path = list(levels[:depth - 1]), list(levels[:depth])
        nodes = plan.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first("share").alias("_above"))
        nodes = nodes.withColumn("path", F.concat_ws("/", *path))
        if weights is None:
            nodes = nodes.withColumn("weight", F.lit(1.0))
        else:
            own = weights.groupBy("path").agg(F.max("weight").cast("double").alias("weight"))
            nodes = nodes.join(own, "path", "left").fillna(1.0, ["weight"]).filter("weight > 0")
        shared = share_budget(nodes, parents, F.col("_above")).select(*path, "share")
        # each level reads the one above twice, so it is stored rather than planned again
        plan = store_once(plan.drop("share").join(shared, path))
    return plan.drop("capacity")


def mix_to_weights(docs: DataFrame, levels: Sequence[str] = ("domain", "lang", "source"),
                   weights: DataFrame | None = None, budget: float | None = None,
                   max_epochs: int = 4, seed: int = 42) -> DataFrame:
    """The documents of the mix, one row for each document and epoch.

    Adds n_tokens and epoch (from 0) to the columns of ``docs``, which needs
    doc_id, text and the level columns; columns of these names are replaced. A leaf's documents follow a seeded
    order; whole epochs take all of them, and the last takes the first ones
    whose tokens fit the rest of the leaf's budget, so the mix never exceeds a
    budget and falls short of it by less than one document per leaf.

    Null levels form a branch named ``unknown``; texts without words carry no
    tokens and are left out; rows that share or lack a doc_id, repeated ones
    too, count as further documents; an empty table gives an empty mix.
    """
    keys = [f"level_{depth}" for depth in range(len(levels))]
    known = [F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(k) for c, k in zip(levels, keys)]
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    # Stored once, so that words are counted once and every row keeps a number
    # of its own, which tells repeated rows apart.
    counted = write_parquet(docs.select(
        F.struct(*[c for c in docs.columns if c not in ("n_tokens", "epoch")]).alias("doc"), *known,
        count_words("text").alias("n_tokens"), place.alias("_place"), F.monotonically_increasing_id().alias("_row"),
        F.pmod(F.shiftrightunsigned(place, 20), F.lit(SLICES)).alias("_slice")).filter("n_tokens > 0"),
        new_work_dir(docs.sparkSession, "mix"))
    sizes = counted.drop("doc")
    # Token sums by slice tell who fits, and in which slice a leaf is cut.
    slices = store_once(sizes.groupBy(*keys, "_slice").agg(F.sum("n_tokens").alias("_sum")))
    leaves = slices.groupBy(*keys).agg(F.sum("_sum").alias("tokens"))
    plan = (leaf_budgets(leaves, keys, weights, budget, max_epochs)
            .withColumn("_epochs", F.floor(F.col("share") / F.col("tokens") + F.lit(1e-9)))
            .withColumn("_rest", F.greatest(F.lit(0.0), F.col("share") - F.col("_epochs") * F.col("tokens")))
            .select(*keys, "_epochs", "_rest"))
    running = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (slices.withColumn("_before", F.coalesce(F.sum("_sum").over(running), F.lit(0)))
            .join(plan, keys)
            .select(*keys, "_slice", "_epochs", (F.col("_rest") - F.col("_before")).alias("_room"),
                    (F.col("_before") + F.col("_sum") <= F.col("_rest")).alias("_whole")))

    # Only rows of the slice at the cut are ranked, without their texts.
    small = sizes.join(
        cuts.filter("not _whole and _room > 0"), [*keys, "_slice"])
    order = Window.partitionBy(*keys, "_slice").orderBy("_place", "_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = (small.withColumn("_fits", F.sum("n_tokens").over(order) <= F.col("_room"))
            .filter("_fits").groupBy(*keys, "_slice").agg(F.max(F.struct("_place", "_row")).alias("_last")))
    plan = cuts.join(last, [*keys, "_slice"], "left").select(*keys, "_slice", "_epochs", "_whole", "_last")

    extra = F.when(F.col("_whole") | (F.struct("_place", "_row") <= F.col("_last")), 1).otherwise(0)
    return (counted.join(plan, [*keys, "_slice"])
            .withColumn("_copies", (F.col("_epochs") + extra).cast("int")).filter("_copies > 0")
            .select("doc.*", "n_tokens", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("epoch")))
