"""Approximate similarity joins for catalogue-scale inputs.

* ``minhash_pairs``: pairs of tag sets with high Jaccard index. MinHash
  signatures (``rows x bands`` seeded hashes, in-row JVM expressions) are
  cut into bands; items sharing a band key are candidates. Common tags put
  many items under one key, so candidates are never listed as rows: the
  items of a key meet in blocks of bounded size, where the exact Jaccard
  index of all pairs is computed on bit sets, and only pairs that pass leave
  a block. A pair is emitted only by the first band in which it collides, so
  no de-duplication shuffle is needed. The probability that a pair with
  index J becomes a candidate is 1 - (1 - J^rows)^bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import store_once

#: Items of one key that meet the others at a time, and items that a task takes together.
PART, TASK_ROWS, LEAST_TASKS = 16_384, 65_536, 64
#: Words of the bit sets that are compared at a time.
WORDS = 2_000_000


def minhash_signature(tags, rows: int, bands: int):
    n = rows * bands
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.array_min(F.transform(tags, lambda t: F.xxhash64(t, i))))


def bit_sets(tags: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The size of each tag set, and its tags as bits. Tags of one row only
    have no bit, as they are shared with nobody."""
    sizes = np.diff(tags.offsets.to_numpy())
    _, codes, counts = np.unique(tags.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts > 1
    codes, rows = np.where(shared, np.cumsum(shared) - 1, -1)[codes], np.repeat(np.arange(len(sizes)), sizes)
    codes, rows = codes[codes >= 0], rows[codes >= 0]
    bits = np.zeros((len(sizes), max(1, -(-int(shared.sum()) // 64))), np.uint64)
    np.bitwise_or.at(bits, (rows, codes // 64), np.uint64(1) << (codes % 64).astype(np.uint64))
    return sizes, bits


def partners(blocks: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which later rows each row meets, as (first, number), for rows in order of
    ``blocks`` and, within one, of ``second``: a block with rows of both kinds
    compares the ones with the others, any other block all of its rows."""
    places = np.arange(len(blocks))
    starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
    lengths = np.diff([*starts, len(blocks)])
    others = np.repeat(np.add.reduceat(second.astype(np.int64), starts), lengths)
    ends = np.repeat(starts + lengths, lengths)
    first = np.where(others == 0, places + 1, np.where(second, ends, ends - others))
    return first, ends - first


def similar_rows(sizes: np.ndarray, bits: np.ndarray, first: np.ndarray, number: np.ndarray,
                 threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, other row, Jaccard index) of the pairs that reach ``threshold``."""
    before, most = np.cumsum(number) - number, max(1, WORDS // bits.shape[1])
    edges = np.flatnonzero(np.diff(before // most, prepend=-1))
    for start, stop in zip(edges, [*edges[1:], len(number)]):
        count = number[start:stop]
        left = np.repeat(np.arange(start, stop), count)
        right = np.arange(len(left)) + np.repeat(first[start:stop] - before[start:stop] + before[start], count)
        shared = np.bitwise_count(bits[left] & bits[right]).sum(axis=1, dtype=np.int64)
        index = shared / (sizes[left] + sizes[right] - shared)
        found = index >= threshold
        yield left[found], right[found], index[found]


def minhash_pairs(items: DataFrame, threshold: float, rows: int = 3, bands: int = 20,
                  id_col: str = "app_id", tags_col: str = "tags") -> DataFrame:
    """(id, other_id, similarity) with id < other_id and exact Jaccard >=
    ``threshold`` among MinHash candidates."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))
    signed = (items.filter(F.size(tags_col) > 0).repartition(LEAST_TASKS, id_col)  # few bytes, but slow to sign
              .select(F.col(id_col).cast("long").alias("id"), F.array_distinct(tags_col).alias("tags"))
              .select("id", F.transform("tags", lambda t: F.xxhash64(t)).alias("hashes"), minhash_signature(F.col("tags"), rows, bands).alias("sig"))
              .select(F.monotonically_increasing_id().alias("row"), "id", "hashes", keys.alias("keys")))
    signed = store_once(signed)
    members = signed.select("row", F.explode("keys").alias("key"))
    parts = F.ceil(F.col("n") / PART).cast("int")
    buckets = store_once(members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", "n", parts.alias("parts")))
    sent = buckets.agg(F.coalesce(F.sum(F.col("n") * F.col("parts")), F.lit(0))).first()[0]
    tasks = max(LEAST_TASKS, sent // TASK_ROWS)

    # every part of a bucket meets every other part, and itself
    met = (members.join(buckets, "key").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("row", "key", (F.col("part") > F.col("other")).alias("second"),
                   F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block")))
    met = met.join(signed, "row").withColumn("task", F.pmod("block", F.lit(tasks))).drop("row")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("second", "ascending")]).combine_chunks()
        ids, key, blocks, second = (table[name].to_numpy() for name in ("id", "key", "block", "second"))
        own_keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, bands)
        found = []
        for left, right, index in similar_rows(*bit_sets(table["hashes"].combine_chunks()), *partners(blocks, second), threshold):
            first_band = (own_keys[left] == own_keys[right]).argmax(axis=1)
            new = (own_keys[left, first_band] == key[left]) & (ids[left] != ids[right])
            one, two = ids[left[new]], ids[right[new]]
            found.append(pa.table({"id": np.minimum(one, two), "other_id": np.maximum(one, two), "similarity": index[new]}))
        return pa.concat_tables(found)

    pairs = met.repartition(tasks, "task").groupBy("task").applyInArrow(compare, "id long, other_id long, similarity double")
    return pairs.withColumnRenamed("id", id_col)
