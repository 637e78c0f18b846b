"""Near duplicates by SimHash fingerprints, linked through BK-trees.

Every text becomes one 64-bit fingerprint, and texts whose fingerprints differ
in few bits are linked. Equal fingerprints are one from the start. The others
are dealt into shards by the bits that a linked pair must share: cut into
``radius + 2`` pieces, two such fingerprints agree on at least two of them.
Each shard is a BK-tree, whose nodes keep their children by the distance to
them, and a search follows only the distances within the radius of its own. A
large shard is cut into several trees, and each is sent to every block of the
shard's fingerprints, so no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ludex.llm.components import components
from ludex.llm.text import text_function
from ludex.session import checkpoint_root

BITS, SEED = 64, 42
#: Fingerprints of one tree, rows of one task, and tree nodes compared at a time.
TREE, TASK_ROWS, STEP = 16_384, 1_000_000, 1_000_000


def fingerprint(text: bytes, width: int) -> int:
    """The bits that over half of the text's ``width``-word shingles have in
    their XXH64, as a signed number; a text without words has none."""
    words = text.lower().split()
    if not words:
        return 0
    line, starts = b" ".join(words), [0, *accumulate(len(word) + 1 for word in words)]
    spans = zip(starts, starts[min(width, len(words)):])
    hashes = np.fromiter((xxh64_intdigest(line[a:b - 1], SEED) for a, b in spans), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 4096))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def shard_masks(radius: int) -> np.ndarray:
    """For each two of ``radius + 2`` pieces of a fingerprint, their bits."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return np.array([a | b for a, b in combinations(pieces, 2)], np.uint64)


class BkForest:
    """BK-trees of unsigned fingerprints, one for each number in ``trees`` (sorted)."""

    def __init__(self, trees: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.trees, self.roots = np.unique(trees, return_index=True)
        above = np.repeat(self.roots, np.diff(np.append(self.roots, len(trees))))
        waiting = np.flatnonzero(above != np.arange(len(trees)))
        above, nodes, slots = above[waiting], [], []
        while len(waiting):
            # the first to come at a distance becomes the child there; the rest go on below it
            slot = above * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[above])
            taken, first, at = np.unique(slot, return_index=True, return_inverse=True)
            nodes.append(waiting[first])
            slots.append(taken)
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            above, waiting = waiting[first][at][rest], waiting[rest]
        self.slots = np.concatenate([np.zeros(0, np.int64), *slots])
        order = np.argsort(self.slots)
        self.slots, self.nodes = self.slots[order], np.concatenate([np.zeros(0, np.int64), *nodes])[order]

    def links(self, trees: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of (a given fingerprint, a node of its tree) within ``radius``.

        What hangs below a node at a distance within the radius is linked with
        that node. Whoever is linked with the node too need not look there: the
        links found connect the same fingerprints as all links would.
        """
        root = np.minimum(np.searchsorted(self.trees, trees), max(len(self.trees) - 1, 0))
        known = np.flatnonzero(self.trees[root] == trees) if len(self.trees) else np.zeros(0, np.int64)
        open_searches = [(known, self.roots[root[known]])]
        while open_searches:
            asked, node = open_searches.pop()
            if len(asked) > STEP:
                half = len(asked) // 2
                open_searches += [(asked[:half], node[:half]), (asked[half:], node[half:])]
                continue
            apart = np.bitwise_count(prints[asked] ^ self.prints[node]).astype(np.int64)
            near = apart <= radius
            yield asked[near], node[near]
            low = np.maximum(apart - radius, np.where(near, radius + 1, 0))
            first = np.searchsorted(self.slots, node * (BITS + 1) + low)
            last = np.searchsorted(self.slots, node * (BITS + 1) + np.minimum(apart + radius, BITS), "right")
            many = np.maximum(last - first, 0)
            if many.any():
                child = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
                open_searches.append((np.repeat(asked, many), self.nodes[child]))


def shard_links(rows: DataFrame, radius: int, tasks: int) -> DataFrame:
    """Links (a, b) between the class_ids of near fingerprints in ``rows``
    (shard, bits, tree, block, fingerprint, class_id, planted, asks)."""
    masks = shard_masks(radius)
    keys = ["shard", "bits", "tree", "block"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found) if (found := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([(key, "ascending") for key in [*keys, "fingerprint"]])
        column = {name: table[name].to_numpy() for name in table.column_names}
        turns = np.any([np.diff(column[key]) != 0 for key in keys], axis=0)
        unit = np.concatenate([[0], np.cumsum(turns)])
        planted, asks = np.flatnonzero(column["planted"]), np.flatnonzero(column["asks"])
        prints, ids, shard = column["fingerprint"].view(np.uint64), column["class_id"], column["shard"]
        forest = BkForest(unit[planted], prints[planted])
        for one, two in forest.links(unit[asks], prints[asks], radius):
            one, two = asks[one], planted[two]
            # a pair that shares the bits of several shards is reported by the first
            earlier = ((prints[one] ^ prints[two])[:, None] & masks) == 0
            keep = (ids[one] != ids[two]) & (earlier.argmax(axis=1) == shard[one])
            yield pa.RecordBatch.from_arrays([pa.array(ids[one[keep]]), pa.array(ids[two[keep]])], ["a", "b"])

    return rows.repartition(tasks, *keys).mapInArrow(link, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints differ in at most
    ``radius`` bits, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest
    doc_id of the group). Texts of fewer than ``width`` words are one shingle;
    null texts and those without words have the fingerprint zero and are linked
    like any other. Repeated rows are reported each time; rows without doc_id
    are left out.
    """
    checkpoint_root(docs.sparkSession)
    prints = (docs.filter("doc_id is not null")
              .select("doc_id", text_function(lambda text: fingerprint(text, width), "bigint")("text").alias("fingerprint"))
              .checkpoint())
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")).checkpoint()

    shards = F.array(*[F.struct(F.lit(n).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                       for n, mask in enumerate(shard_masks(radius).view(np.int64).tolist())])
    dealt = classes.select("*", F.inline(shards))
    shared = (dealt.groupBy("shard", "bits").agg(F.count("*").alias("n")).filter("n > 1")
              .select("shard", "bits", F.ceil(F.col("n") / TREE).cast("int").alias("trees")))
    dealt = dealt.join(shared, ["shard", "bits"]).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "trees").cast("int"))
    # own block against own tree, then each tree before it
    rows = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("other")).select(
        "shard", "bits", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("block"),
        "fingerprint", "class_id", (F.col("own") <= F.col("other")).alias("planted"), (F.col("own") >= F.col("other")).alias("asks"))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                len(shard_masks(radius)) * classes.count() // TASK_ROWS)
    groups = components(shard_links(rows, radius, tasks))

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "class_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
