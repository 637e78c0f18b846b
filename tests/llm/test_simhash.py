"""SimHash groups against a comparison of all pairs, on small made-up rows."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ludex.llm import simhash

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()


def plain_fingerprint(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = min(width, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i:i + n]), seed=42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: long ones with slowly changing copies, and odd ones."""
    pick, texts = random.Random(3), [None, "", " \t\n", "one", "ONE", "two three", "É Ü é", "a b c d", "A b C d"]
    for _ in range(12):
        words = [pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(pick.choice([30, 300, 2000]))]
        for _ in range(pick.randrange(1, 12)):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = pick.choice(WORDS)
    texts.append("oak " * 150_000)
    return [(i * 3 + 1, text, i) for i, text in enumerate(texts)]


@pytest.mark.parametrize("tree", [simhash.TREE, 8])
def test_groups_equal_all_pairs(spark, rows, tree, monkeypatch):
    monkeypatch.setattr(simhash, "TREE", tree)
    docs = spark.createDataFrame([*rows, rows[5], (None, "one", 0)], "doc_id long, text string, fingerprint int")
    found = simhash.simhash_groups(docs).collect()
    prints = {i: plain_fingerprint(text, 4) for i, text, _ in rows}
    groups = plain_groups(prints, 4)
    assert len(found) == len(rows) + 1
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{prints[i]:016x}", groups[i]) for i in prints}
    assert 5 < len(set(groups.values())) < len(groups)


def test_crowded_fingerprints_stay_connected(spark):
    """Fingerprints around a few centres, many of them at the very radius, in
    one tree and cut into many."""
    draw = np.random.default_rng(5)
    centres, prints = draw.integers(0, 2**63, 6).tolist(), set()
    for centre in centres:
        for _ in range(120):
            flips = draw.choice(64, draw.integers(0, 6), replace=False).tolist()
            prints.add(centre ^ sum(1 << bit for bit in flips))
    prints = dict(enumerate(sorted(prints)))
    groups = plain_groups(prints, 4)
    values = np.array(list(prints.values()), np.uint64)
    tree = simhash.BkForest(np.zeros(len(values), np.int64), values)
    found = {i: i for i in prints}
    for one, two in tree.links(np.zeros(len(values), np.int64), values, 4):
        for a, b in zip(one.tolist(), two.tolist()):
            assert (prints[a] ^ prints[b]).bit_count() <= 4
            old, new = max(found[a], found[b]), min(found[a], found[b])
            found = {i: new if g == old else g for i, g in found.items()} if old != new else found
    assert found == groups


def test_tables_without_rows_or_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).collect() == []
    blank = spark.createDataFrame([(4, ""), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.simhash_groups(blank).collect()} == {(4, "0" * 16, 2), (2, "0" * 16, 2)}
