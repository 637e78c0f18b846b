"""Near duplicates by MinHash, with sequential Bayesian verification.

Documents whose shingle sets are equal are one text from the start. Bands of
minima put similar texts into common buckets. Candidates are then compared
signature batch by signature batch, and a pair is dropped as soon as the
probability that it is similar enough falls below a chosen bound; survivors
are verified on their full sets.

Buckets can be large, so their pairs are never listed. First every text is
compared with the smallest of its bucket only, which connects most of them.
Texts that stay apart are then compared with the rest of their bucket, in
blocks of bounded size that leave only the pairs that pass.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import components
from ludex.llm.text import row_function, scramble, shingle_set, text_function
from ludex.session import checkpoint_root

#: Bands of minima: texts as similar as 0.8 miss all common buckets once in 14 000 pairs.
BANDS, ROWS = 24, 5
#: Minima per signature (a byte each), and how many are compared at a time.
MINIMA, BATCH = 384, 32
#: Texts of a bucket that meet in one task: those that stand apart, and others.
APART, OTHERS = 512, 512
_FACTORS = np.random.default_rng(5).integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SALTS = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40)


def sketch(text: bytes, width: int) -> dict:
    """Size, fingerprint, signature and band keys of a text's shingle set."""
    own = shingle_set(text, width)
    if not len(own):
        return {"size": 0, "low": 0, "high": 0, "signature": b"", "bands": []}
    short, minima = (own >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        minima = np.minimum(minima, (short[None, start:start + 2048] * _FACTORS[:, None]).min(axis=1))
    keys = _BAND_SALTS.copy()
    for row in range(ROWS):
        keys = scramble(keys ^ minima[row:BANDS * ROWS:ROWS].astype(np.uint64))
    low, high = own.sum(dtype=np.uint64), scramble(own).sum(dtype=np.uint64)
    return {"size": len(own), "low": int(low.astype(np.int64)), "high": int(high.astype(np.int64)),
            "signature": minima.astype(np.uint8).tobytes(), "bands": keys.astype(np.int64).tolist()}


def pruned_share(least: list[int], similarity: float) -> float:
    """How often a pair of this similarity is ruled out by any of the batches."""
    equal = similarity + (1 - similarity) / 256
    batch = np.array([math.comb(BATCH, k) * equal**k * (1 - equal)**(BATCH - k) for k in range(BATCH + 1)])
    alive, lost = np.ones(1), 0.0
    for needed in least:
        alive = np.convolve(alive, batch)
        lost += alive[:needed].sum()
        alive[:needed] = 0
    return float(lost)


@lru_cache
def least_matches(percent: int, miss: float) -> list[int]:
    """After each batch, the fewest equal minima that keep a pair.

    A pair is dropped when the posterior probability of a similarity of
    ``percent`` or more falls below a bound. The bound is the same for all
    batches, and so low that together they lose at most a share of ``miss`` of
    the pairs at the threshold.
    """
    similarity = np.linspace(0.0005, 0.9995, 1000)
    equal = similarity + (1 - similarity) / 256  # signatures keep one byte of a minimum
    above = []
    for n in range(BATCH, MINIMA + 1, BATCH):
        matches = np.arange(n + 1)[:, None]
        log = matches * np.log(equal) + (n - matches) * np.log(1 - equal)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        above.append(weight[:, similarity >= percent / 100].sum(axis=1) / weight.sum(axis=1))
    bound = miss
    while pruned_share(least := [int((share >= bound).argmax()) for share in above], percent / 100) > miss:
        bound /= 1.25
    return least


def surviving(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Places of the signature pairs (left[i], right[i]) that no batch rules out."""
    places, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for batch, needed in enumerate(least):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (left[places, part] == right[places, part]).sum(axis=1)
        places, matches = places[matches >= needed], matches[matches >= needed]
    return places


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group the documents (doc_id, text) whose sets of ``width``-word shingles
    overlap by ``percent`` or more, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether the document is that one). A text of fewer words
    is one shingle; texts without words are grouped with nothing. Repeated
    rows of a document are reported each time; rows without doc_id are left out.
    """
    checkpoint_root(docs.sparkSession)
    least = least_matches(percent, miss)
    known = docs.select("doc_id", "text").filter("doc_id is not null")
    kind = "struct<size: bigint, low: bigint, high: bigint, signature: binary, bands: array<bigint>>"
    sketches = (known.select("doc_id", text_function(lambda text: sketch(text, width), kind)("text").alias("own"))
                .select("doc_id", "own.*").checkpoint())

    # One representative for each distinct set.
    equal = ["size", "low", "high"]
    classes = sketches.filter("size > 0").groupBy(*equal).agg(F.min("doc_id").alias("class_id")).checkpoint()
    distinct = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    rows = distinct.select("doc_id", F.explode("bands").alias("key"))
    centres = rows.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("_last"))
    buckets = rows.join(centres.filter("centre < _last").drop("_last"), "key").checkpoint()
    members = buckets.select("doc_id").distinct()
    signatures = distinct.select("doc_id", "signature", "bands").join(members, "doc_id", "left_semi").checkpoint()
    texts = known.join(members, "doc_id", "left_semi").checkpoint()

    stars = buckets.filter("centre < doc_id").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = verified(screened(stars, signatures, least), texts, width, percent).checkpoint()
    groups = components(links)
    more = apart_links(buckets, groups, signatures.join(texts, "doc_id"), least, width, percent)
    groups = components(more.unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    labelled = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        *equal, F.coalesce("component", "class_id").alias("component_id"))
    return (sketches.select("doc_id", *equal).join(labelled, equal, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


@lru_cache(maxsize=64)
def cached_set(text: bytes, width: int) -> np.ndarray:
    """A text's shingle set; the centre of a bucket comes up again and again."""
    return shingle_set(text, width)


def with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of both documents of each pair (a, b) as left and right."""
    left = table.select(F.col("doc_id").alias("a"), F.col(value).alias("left"))
    right = table.select(F.col("doc_id").alias("b"), F.col(value).alias("right"))
    return pairs.join(right, "b").join(left, "a")


def screened(pairs: DataFrame, signatures: DataFrame, least: list[int]) -> DataFrame:
    """The pairs (a, b) that their signatures do not rule out."""
    def similar(left: bytes, right: bytes) -> bool:
        one, two = (np.frombuffer(x, np.uint8)[None, :] for x in (left, right))
        return bool(len(surviving(one, two, least)))

    both = with_both(pairs, signatures, "signature")
    return both.select("a", "b", text_function(similar, "boolean")("left", "right").alias("similar")).filter(
        "similar").select("a", "b")


def overlap(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` of their union."""
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def linked(left: bytes, right: bytes) -> bool:
        return overlap(cached_set(left, width), cached_set(right, width), percent)

    both = with_both(pairs, texts, "text")
    return both.select("a", "b", text_function(linked, "boolean")("left", "right").alias("linked")).filter(
        "linked").select("a", "b")


def apart_links(buckets: DataFrame, groups: DataFrame, members: DataFrame, least: list[int], width: int,
                percent: int) -> DataFrame:
    """Links (a, b) between texts of one bucket that are in different groups,
    leaving out those with the bucket's centre, which are decided.

    Texts outside the centre's group meet all others of the bucket. Both sides
    are dealt into parts, and one task compares a part with a part: signatures
    first, then, where no earlier bucket has the pair too, the full sets. Only
    links leave the task.
    """
    grouped = (buckets.join(groups, F.col("doc_id") == F.col("node"), "left")
               .select("key", "doc_id", "centre", F.coalesce("component", "doc_id").alias("label")))
    mixed = grouped.groupBy("key").agg(
        F.min_by("label", "doc_id").alias("main"), F.count("*").alias("n"), F.min("label").alias("_first"),
        F.max("label").alias("_last")).filter("_first < _last and n > 2").drop("_first", "_last")
    rows = grouped.join(mixed, "key").filter("doc_id <> centre").withColumn("apart", F.col("label") != F.col("main"))
    outside = rows.groupBy("key").agg(F.count_if("apart").alias("n_apart")).filter("n_apart > 0")
    rows = rows.join(outside, "key").join(members, "doc_id")
    left, right = F.ceil(F.col("n_apart") / APART).cast("int"), F.ceil(F.col("n") / OTHERS).cast("int")
    place = F.xxhash64("doc_id")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = rows.select("*", F.pmod(place, right).alias("part"), every(left).alias("turn")).withColumn("side", F.lit(False))
    dealt = dealt.unionAll(rows.filter("apart").select("*", every(right).alias("part"), F.pmod(place, left).alias("turn"))
                           .withColumn("side", F.lit(True)))

    def compare(key: int, block: list[dict]) -> list[tuple[int, int]]:
        labels, sides = (np.array([row[c] for row in block]) for c in ("label", "side"))
        signatures = np.frombuffer(b"".join(row["signature"] for row in block), np.uint8).reshape(len(block), MINIMA)
        bands = np.array([row["bands"] for row in block])
        one, two = np.flatnonzero(sides), np.flatnonzero(~sides)
        i, j = np.repeat(one, len(two)), np.tile(two, len(one))
        i, j = i[different := labels[i] != labels[j]], j[different]
        i, j = i[found := surviving(signatures[i], signatures[j], least)], j[found]
        first = (bands[i] == bands[j]).argmax(axis=1)
        i, j = i[here := bands[i, first] == key], j[here]
        sets = {n: shingle_set(block[n]["text"].encode(), width) for n in {*i.tolist(), *j.tolist()}}
        return [(block[a]["doc_id"], block[b]["doc_id"]) for a, b in zip(i.tolist(), j.tolist())
                if overlap(sets[a], sets[b], percent)]

    pairs = row_function(compare, "array<struct<a: bigint, b: bigint>>")
    return (dealt.groupBy("key", "turn", "part")
            .agg(F.collect_list(F.struct("doc_id", "label", "side", "signature", "bands", "text")).alias("block"))
            .select(F.explode(pairs("key", "block")).alias("pair")).select("pair.*").distinct())
