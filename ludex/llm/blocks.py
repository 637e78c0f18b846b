"""Counting hashes over a whole corpus, with answers for every document.

Documents are packed into blocks. A block asks for the corpus totals of its
distinct hashes: it sends them sorted, dealt into parts by value, with the
counts it has itself. A part sees the same range of values from all blocks,
adds up, and answers each block in the order in which it asked, so an answer
carries no keys. No hash is ever the key of a shuffle, so a very frequent one
weighs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.text import distinct, row_function
from ludex.session import checkpoint_root

#: Bytes of text in a block, and hashes that a part counts.
BLOCK_BYTES, PART_KEYS = 24 << 20, 1_000_000
#: Partitions for blocks, by the usual number: a task passes all its blocks to
#: Python at once, so it should rarely have more than one.
SPREAD = 4
ASKED = "array<struct<part: int, keys: binary, counts: binary, size: bigint>>"
ANSWERED = "struct<first: bigint, second: bigint, replies: array<struct<block: bigint, counts: binary, size: bigint>>>"


def pack(docs: DataFrame, chosen: Column | None = None) -> DataFrame:
    """Blocks of the documents (doc_id, text): block, ids, chosen, sizes, texts.

    ``chosen`` is a flag that travels along; null counts as false. The blocks
    are checkpointed by their number, so answers join them without moving them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    schema = "ids array<bigint>, chosen array<boolean>, sizes array<bigint>, texts binary"
    kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]

    def block(rows: list[tuple]) -> pa.RecordBatch:
        ids, flags, texts = zip(*rows)
        values = [ids, flags, [len(t) for t in texts], pa.compress(b"".join(texts), codec="zstd", asbytes=True)]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          ["ids", "chosen", "sizes", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += len(row[2]) + 64
                if size >= BLOCK_BYTES:
                    yield block(rows)
                    rows, size = [], 0
        if rows:
            yield block(rows)

    flag = F.lit(True) if chosen is None else F.coalesce(chosen, F.lit(False))
    packed = docs.select("doc_id", flag.alias("chosen"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return checkpoint_in_place(
        packed.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())
        .repartition(SPREAD * int(spark.conf.get("spark.sql.shuffle.partitions")), "block"))


def checkpoint_in_place(frame: DataFrame) -> DataFrame:
    """Checkpoint a repartitioned frame so that joins on its key leave it where
    it is. An adaptive plan does not tell the checkpoint how its rows are
    partitioned, and every later join would shuffle them again."""
    conf = frame.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return frame.checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def unpack(sizes: list[int], texts: bytes) -> list[bytes]:
    """The texts of a block, in order."""
    total = sum(sizes)
    data = pa.decompress(texts, decompressed_size=total, codec="zstd", asbytes=True) if total else b""
    ends = np.cumsum(sizes).tolist()
    return [data[end - size:end] for size, end in zip(sizes, ends)]


def parts_for(blocks: DataFrame, bytes_per_key: int) -> int:
    """How many parts the hashes of all blocks need."""
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    return 1 + size // (bytes_per_key * PART_KEYS)


def squeeze(values: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes, the bytes of like weight together:
    small numbers leave long runs of zeros."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, size: int) -> np.ndarray:
    planes = pa.decompress(data, decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, size).T).view(np.uint64).ravel()


def question(keys: np.ndarray, counted: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes, int]]:
    """The distinct ``keys`` by part, as their differences, with how often each is in ``counted``."""
    keys, counted = distinct(keys), np.sort(counted)
    totals = (np.searchsorted(counted, keys, "right") - np.searchsorted(counted, keys)).astype(np.uint64)
    starts = np.array([2**64 * part // parts for part in range(1, parts)], np.uint64)
    bounds = [0, *np.searchsorted(keys, starts).tolist(), len(keys)]
    return [(part, squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), squeeze(totals[a:b]), b - a)
            for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]


def read_question(asked: dict) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys that a block asks about, and its own counts of them."""
    keys = np.cumsum(unsqueeze(asked["keys"], asked["size"]), dtype=np.uint64)
    return keys, unsqueeze(asked["counts"], asked["size"]).astype(np.int64)


def reply(block: int, totals: np.ndarray) -> tuple[int, bytes, int]:
    return block, squeeze(totals.astype(np.uint64)), len(totals)


def read_replies(replies: list[dict] | None) -> np.ndarray:
    """Corpus totals for the sorted distinct keys that a block asked about."""
    ordered = sorted(replies or [], key=lambda r: r["part"])
    return np.concatenate([np.zeros(0, np.int64)] + [unsqueeze(r["counts"], r["size"]).astype(np.int64) for r in ordered])


def answers(asked: DataFrame, answer: Callable[[list[dict]], dict]) -> DataFrame:
    """Run ``answer`` on the questions (block, part, keys, counts, size) of each part."""
    call = row_function(answer, ANSWERED)
    return (asked.groupBy("part").agg(F.collect_list(F.struct("block", "keys", "counts", "size")).alias("asked"))
            .select("part", call("asked").alias("answer")).select("part", "answer.*").checkpoint())


def by_block(answered: DataFrame, name: str) -> DataFrame:
    """The replies to each block, as column ``name``."""
    return (answered.select("part", F.explode("replies").alias("reply")).select("part", "reply.*")
            .groupBy("block").agg(F.collect_list(F.struct("part", "counts", "size")).alias(name)))
