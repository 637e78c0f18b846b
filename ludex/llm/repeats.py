"""Removing long repeated passages with a family of suffix arrays.

Each block of documents is a batch with a suffix array of its own. The arrays
are sparse: of every ``length`` bytes in a row, the place whose next bytes have
the smallest fingerprint is kept, so equal passages keep equal places, and
suffixes are ordered by these fingerprints. Batches enter the family one by
one; arrays of like size are merged, so that few levels of growing size
remain, and every batch is scanned against all of them.

A passage around a kept place that repeats as a whole is settled by that.
Where only the place repeats, a long match may begin or end there; the strings
of ``length`` bytes around it are then looked up one by one the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.blocks import (ASKED, answers, by_block, pack, parts_for, question, read_question, read_replies, reply,
                              unpack)
from ludex.llm.text import base_powers, distinct, prefix_hashes, row_function, scramble, span_hashes

_ONE = np.uint64(1)


class Levels:
    """Sorted arrays of fingerprints with counts, each much larger than the next."""

    def __init__(self) -> None:
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Enter a sorted array, merging levels that it has caught up with."""
        while self.arrays and len(self.arrays[-1][0]) < 2 * len(keys):
            more, others = self.arrays.pop()
            merged = distinct(np.concatenate([keys, more]))
            totals = np.zeros(len(merged), np.int64)
            totals[np.searchsorted(merged, keys)] += counts
            totals[np.searchsorted(merged, more)] += others
            keys, counts = merged, totals
        self.arrays.append((keys, counts))

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """How often each of the sorted ``keys`` occurs in all levels."""
        totals = np.zeros(len(keys), np.int64)
        for level, counts in self.arrays:
            places = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            totals += np.where(level[places] == keys, counts[places], 0)
        return totals


def answer(asked: list[dict]) -> dict:
    """Enter all batches of a part, then scan each against the levels."""
    levels, batches = Levels(), [read_question(row) for row in asked]
    for keys, counts in batches:
        levels.add(keys, counts)
    return {"first": 0, "second": 0,
            "replies": [reply(row["block"], levels.scan(keys)) for row, (keys, _) in zip(asked, batches)]}


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` values in a row, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values, reach = choose(values[:-reach], values[reach:]), 2 * reach
    return choose(values[:reach - width], values[width - reach:]) if reach < width else values


class Passages:
    """A text of at least ``length`` bytes, cut by its kept places.

    Every start of a ``length``-byte string belongs to the kept place inside
    it; ``starts`` are where a new place takes over.
    """

    def __init__(self, text: bytes, length: int):
        data, self.text, self.length, first = np.frombuffer(text, np.uint8), text, length, length // 2
        sums = prefix_hashes(data)
        prints = (sums[first:] - sums[:-first]) * base_powers(len(sums))[1][:len(data) - first + 1]
        prints = (prints ^ (prints >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        width = length - first + 1
        least = sliding(prints, width, np.minimum)
        self.starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        self.ends = np.append(self.starts[1:], len(least))
        # Minima crowd at small values; scrambled, they spread over all parts.
        self.places = scramble(least[self.starts]) & ~_ONE
        self.wholes = span_hashes(sums, self.starts, self.ends - 1 + length) | _ONE
        # A place may stand twice in one passage, as in text that repeats at once.
        edge = np.zeros(width - 1, np.uint64)
        self.kept = scramble(prints[prints == sliding(np.concatenate([edge, least, edge]), width, np.maximum)]) & ~_ONE

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of all strings in the chosen passages. The
        running sums are made again here: few texts need them, and keeping
        those of a whole block would take eight times its size."""
        starts = np.flatnonzero(np.repeat(chosen, self.ends - self.starts))
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        return starts, span_hashes(prefix_hashes(np.frombuffer(self.text, np.uint8)), starts, starts + self.length)


def passages_of(sizes: list[int], texts: bytes, length: int) -> list[Passages | None]:
    return [Passages(text, length) if len(text) >= length else None for text in unpack(sizes, texts)]


def keys_of(passages: list[Passages | None]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64)] + [x for p in passages if p for x in (p.kept, p.wholes)])


def settled(passages: list[Passages | None], replies: list[dict]) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """For each text: which passages repeat whole, and which need a closer look."""
    keys, totals = distinct(keys_of(passages)), read_replies(replies)
    found = []
    for own in passages:
        if own:
            places, wholes = (totals[np.searchsorted(keys, x)] for x in (own.places, own.wholes))
            found.append((wholes > 1, (places > 1) & (wholes < places)))
        else:
            found.append(None)
    return found


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also
    starts anywhere else in the corpus, in the same document or another.

    Returns doc_id, n_bytes, spans (start and length of each removed run, in
    bytes) and kept (the remaining bytes) for each document (doc_id, text).
    All copies are cut, the first included; strings are judged on the texts as
    given. Null texts are empty, texts shorter than ``length`` stay whole, and
    rows that repeat a document are copies of its text like any other.
    """
    blocks = pack(docs)

    def ask_places(parts: int):
        def run(sizes: list[int], texts: bytes) -> list[tuple]:
            keys = keys_of(passages_of(sizes, texts, length))
            return question(keys, keys, parts)

        return row_function(run, ASKED)

    def ask_strings(parts: int):
        def run(sizes: list[int], texts: bytes, replies: list[dict]) -> list[tuple]:
            passages = passages_of(sizes, texts, length)
            keys = np.concatenate([np.zeros(0, np.uint64)] + [
                p.strings(state[1])[1] for p, state in zip(passages, settled(passages, replies)) if p])
            return question(keys, keys, parts)

        return row_function(run, ASKED)

    def cut(ids: list[int], sizes: list[int], texts: bytes, replies: list[dict], closer: list[dict] | None) -> list[dict]:
        passages = passages_of(sizes, texts, length)
        states, totals = settled(passages, replies), read_replies(closer)
        strings = [p.strings(state[1]) if p else None for p, state in zip(passages, states)]
        keys = distinct(np.concatenate([np.zeros(0, np.uint64)] + [s[1] for s in strings if s]))
        rows = []
        for doc_id, text, own, state, string in zip(ids, unpack(sizes, texts), passages, states, strings):
            gone = np.zeros(len(text) + 1, np.int32)
            if own:
                starts = string[0][totals[np.searchsorted(keys, string[1])] > 1]
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + length, -1)
                np.add.at(gone, own.starts[state[0]], 1)
                np.add.at(gone, own.ends[state[0]] - 1 + length, -1)
            gone = np.cumsum(gone[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            rows.append({"doc_id": doc_id, "n_bytes": len(text), "kept": np.frombuffer(text, np.uint8)[~gone].tobytes(),
                         "spans": [(a, b - a) for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())]})
        return rows

    def questions(table: DataFrame, asking, *columns: str) -> DataFrame:
        return table.select("block", F.explode(asking(*columns)).alias("asked")).select("block", "asked.*")

    places = answers(questions(blocks, ask_places(parts_for(blocks, 20)), "sizes", "texts"), answer)
    known = blocks.join(by_block(places, "replies"), "block", "left")
    strings = answers(questions(known, ask_strings(parts_for(blocks, 10)), "sizes", "texts", "replies"), answer)
    known = known.join(by_block(strings, "closer"), "block", "left")
    kind = "array<struct<doc_id: bigint, n_bytes: bigint, spans: array<struct<start: bigint, length: bigint>>, kept: binary>>"
    return (known.select(F.explode(row_function(cut, kind)("ids", "sizes", "texts", "replies", "closer")).alias("row"))
            .select("row.*"))
