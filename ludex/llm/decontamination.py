"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item shares next to nothing with a long document as a whole, so
items are partitioned by size, and documents are compared with an item window
by window: for items of up to u shingles, windows of 2u that start every u.
A passage of u shingles lies inside one of them whole, which puts the
similarity of item and window above 0.19 at a containment of 0.8; with 64
minima the chance to see none agree is about one in a million.

Windows are not hashed one by one. A minimum can only agree where the
document holds the very shingle that is the item's minimum, so those places
are looked up first, and the minimum is checked in their windows alone.
Documents that pass are verified by exact shingle containment.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.text import distinct, scramble, shingles, text_function, word_hashes

#: Minima per item.
MINIMA = 64
#: Bytes of test items that one pass over the documents takes along.
BLOCK_BYTES = 32 << 20
_SALTS = np.random.default_rng(11).integers(1, 2**63, MINIMA, dtype=np.uint64)
_SLOTS = 1 << 20


class ItemIndex:
    """The minima of test items, kept by the shingle that has them."""

    def __init__(self, items: list[tuple[int, bytes]], width: int, percent: int):
        self.width, self.percent = width, percent
        self.ids, self.sets, self.spans = [], [], []
        self.holders: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = word_hashes(text)
            if not len(words):
                continue
            own = distinct(runs := shingles(words, width))
            n, self.ids, self.sets = len(self.ids), [*self.ids, item_id], [*self.sets, own]
            self.spans.append(1 << (len(runs) - 1).bit_length())
            minima = scramble(own[None, :] ^ _SALTS[:, None]).argmin(axis=1)
            for k, shingle in enumerate(own[minima].tolist()):
                self.holders[min(width, len(words))][shingle].append((n, k))
        self.holders = {w: dict(found) for w, found in self.holders.items()}
        self.slots = {}
        for w, found in self.holders.items():
            self.slots[w] = np.zeros(_SLOTS, bool)
            self.slots[w][np.fromiter(found, np.uint64, len(found)) % np.uint64(_SLOTS)] = True

    def search(self, text: bytes) -> list[tuple[int, float]]:
        """Items held by ``text``, with the share of their shingles in it."""
        words, found = word_hashes(text), []
        for width, holders in self.holders.items():
            if len(words) < width:
                continue
            runs = shingles(words, width)
            places = np.flatnonzero(self.slots[width][runs % np.uint64(_SLOTS)])
            candidates: set[int] = set()
            for place in places.tolist():
                for n, k in holders.get(int(runs[place]), ()):
                    if n not in candidates and self._is_minimum(runs, place, k, self.spans[n]):
                        candidates.add(n)
            if candidates:
                whole = distinct(runs)
                for n in candidates:
                    shared = int(np.isin(self.sets[n], whole, assume_unique=True).sum())
                    if 100 * shared >= self.percent * len(self.sets[n]):
                        found.append((self.ids[n], shared / len(self.sets[n])))
        return sorted(found)

    @staticmethod
    def _is_minimum(runs: np.ndarray, place: int, k: int, span: int) -> bool:
        """Whether the shingle at ``place`` has minimum k in a window around it."""
        least = scramble(runs[place:place + 1] ^ _SALTS[k])[0]
        first = place // span * span
        return any(scramble(runs[start:start + 2 * span] ^ _SALTS[k]).min() == least
                   for start in {max(0, first - span), first})


def leaked_items(benchmark: DataFrame, width: int = 5, percent: int = 80) -> list[Column]:
    """Columns that list the test items found in ``text``, one for each block
    of the benchmark (item_id, text); each is an array of (item_id, containment).

    An item counts as found when at least ``percent`` of its distinct shingles
    of ``width`` words are in the document; an item of fewer words is one
    shingle. Items without words or id are skipped; repeated items are found
    alike. The benchmark travels to the tasks in blocks of bounded size, so a
    large one costs more passes, not more memory.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind = "array<struct<item_id: bigint, containment: double>>"
    columns = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = ItemIndex([(row[0], bytes(row[1])) for row in part.distinct().toLocalIterator()], width, percent)
        columns.append(text_function(index.search, kind)("text"))
    return columns


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for every test item inside a document.

    Null and empty texts hold nothing; an empty table on either side gives an
    empty result; documents that repeat are reported each time.
    """
    found = F.concat(*leaked_items(benchmark, width, percent))
    return (docs.select("doc_id", found.alias("found"))
            .select("doc_id", F.explode("found").alias("leak")).select("doc_id", "leak.*"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that hold no test item."""
    found = F.concat(*leaked_items(benchmark, width, percent))
    kept = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).filter(F.size("found") == 0)
    return kept.select("doc.*")
