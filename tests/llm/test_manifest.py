"""The Merkle manifest against a plain recursion over all documents."""

from hashlib import sha256

import pytest

from ludex.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = [row[0], row[3], row[2], row[4], row[1]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes):
    """Root of the nodes, and for each the siblings on its way, from below."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                ways[i].append(nodes[place ^ 1])
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], ways


def plain_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((r[0] if r[0] is not None else -1, leaf(r)) for r in rows if r[2] == lang) for lang in langs}
    grown = {lang: climb([d for _, d in tree]) for lang, tree in trees.items()}
    root, upper = climb([grown[lang][0] for lang in langs])
    return sorted((-1 if i is None else i, d, grown[lang][0], root, digest(*way, *upper[n]))
                  for n, lang in enumerate(langs) for (i, d), way in zip(trees[lang], grown[lang][1]))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in trees of very different sizes."""
    sizes = {None: 3, "": 1, "de": 5, "en": 75, "fr": 64, "é": 17}
    rows = [(n * 1000 - i * 7, f"text {i} é", lang, f"s{i % 3}" if i % 4 else None, i if i % 5 else None, 0)
            for n, (lang, size) in enumerate(sizes.items(), 1) for i in range(size)]
    rows += [(1, None, "en", None, None, 0), (2, "", "en", "", 0, 0), (3, "long " * 100_000, "de", "s", 500_000, 0)]
    return [*rows, rows[9], (None, "no id", "en", "s", 1, 0)]


@pytest.mark.parametrize("block", [4, 4096])
def test_manifest_equals_plain_recursion(spark, rows, block):
    entries = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), block)
    found = entries.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(entries.witness),
                           manifest.fold(entries.leaf, entries.witness)).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:5]) for r in found) == plain_manifest(rows)
    assert all(r[5] == r.root for r in found)


def test_only_changed_documents_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    now = [(*r[:4], (r[4] or 0) + 1, 0) if r[0] in (5, 1000) or r[0] == rows[30][0] else r for r in rows if r[0] != 2]
    checked = manifest.verify(manifest.build_manifest(docs), spark.createDataFrame(now, SCHEMA)).collect()
    assert len(checked) == len(rows)
    assert {r.doc_id for r in checked if not r.verified} == {2, 1000, rows[30][0]}
    assert {r.doc_id for r in checked if r.folded_root is None} == {2}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(manifest.build_manifest(empty), empty).collect() == []
    one = spark.createDataFrame([(7, "a", None, None, None, 0)], SCHEMA)
    (entry,) = manifest.build_manifest(one).collect()
    assert entry.leaf == entry.subroot == entry.root and entry.witness == []
