"""Spelling forms against a comparison of all words, on made-up texts."""

import random
import re
from collections import Counter

from ludex.llm import spelling


def plain_forms(texts, min_length=5, min_count=3):
    lower = lambda run: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    mates = {w: [v for v in words if v != w and near(v, w)] for w in words}
    best = {w: min(m, key=lambda v: (-words[v], v.encode())) for w, m in mates.items() if m}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(mates[word]), words.get(form.get(word))))
    return rows


def test_forms_equal_all_pairs(spark):
    pick = random.Random(11)
    bases = ["hazel", "maple", "spruce", "willow", "aaaaa", "aaaaaa", "élégant", "ångström", "banana", "x" * 90, "ab" * 60]
    texts = [None, "", "12 34 ... --", "Ab cd"]
    for _ in range(300):
        word = pick.choice(bases)
        for _ in range(pick.choice([0, 0, 0, 1, 1, 2])):  # made-up typing errors
            at, new = pick.randrange(len(word) + 1), pick.choice("abeé")
            word = pick.choice([word[:at] + new + word[at:], word[:at] + word[at + 1:], word[:at] + new + word[at + 1:]])
        texts.append(" ".join([word.upper() if pick.random() < 0.2 and word.isascii() else word] * pick.choice([1, 3, 9, 40])))
    texts.append("hazel-hazle_hazel " * 50_000)
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], "doc_id long, text string, n int, word string")
    found = {tuple(r) for r in spelling.spelling_forms(docs).collect()}
    expected = plain_forms(texts)
    assert found == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_long_chains_end_at_the_root(spark):
    """Each made-up word is near the next, which is twice as frequent."""
    words = ["alder" + "abcdefghij"[:i] for i in range(10)]
    docs = spark.createDataFrame([(i, f"{word} " * 3 * 2**i) for i, word in enumerate(words)], "doc_id long, text string")
    rows = {r.word: r for r in spelling.spelling_forms(docs).collect()}
    assert {r.root for r in rows.values()} == {words[-1]} and rows[words[0]].form == words[1]
    assert rows[words[-1]].form is None and rows[words[4]].n_near == 2


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(empty).collect() == []
    assert spelling.spelling_forms(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).collect() == []
