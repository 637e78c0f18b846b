"""Corpus operators against plain-Python versions, on small made-up rows."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import (chat_views, decontamination, language_model, licences, mixing, near_dedup, repeats,
                       secrets, toxicity, vector_graph)
from ludex.llm.components import components

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a base with near and exact copies, odd ones, and others."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, " ".join(near), base.upper(), None, "", " \t ", "one", "one", prose(2, 3000), "é ü " + prose(3, 80)]
    texts += [prose(seed, 50) for seed in range(10, 30)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, key int")


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 3), (3, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}, 3: 3, 5: 3}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, width):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width).collect()}
    sets = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = (text or "").lower().split()
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_all_batches_together_keep_the_miss_probability():
    """Signatures drawn at random for pairs of similarity 0.8."""
    least, draw = near_dedup.least_matches(80, 1e-4), np.random.default_rng(1)
    equal = draw.random((100_000, near_dedup.MINIMA)) < 0.8 + 0.2 / 256
    matches = equal.cumsum(axis=1)[:, near_dedup.BATCH - 1::near_dedup.BATCH]
    assert (matches < least).any(axis=1).mean() < 4e-4 and near_dedup.pruned_share(least, 0.8) <= 1e-4


def test_bucket_mates_that_only_others_connect(spark):
    """A chain of slow change links texts that are far from the first."""
    words, rows = [f"w{i}" for i in range(200)], []
    for i in range(12):
        rows.append((i, " ".join(words)))
        words[i * 9:i * 9 + 9] = [f"x{i}_{j}" for j in range(9)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {r.component_id for r in found.collect()} == {0}


def test_repeats_equal_brute_force(docs, spark):
    shared = prose(77, 40)
    more = [(100, "ab" * 300), (101, "x" + shared + "y"), (102, prose(5, 30) + shared), (103, "z" * 200), (104, "z" * 199)]
    every = docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    texts = {i: (t or "").encode() for i, t in every.collect()}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in repeats.remove_repeats(every).collect():
        text, gone = texts[row.doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert sum(span.length for span in row.spans) == len(gone) and row.n_bytes == len(text)


def test_base_estimate_and_gain_of_the_language_model(docs):
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = {i: (t or "").lower().split() + [None] for i, t in docs.select("doc_id", "text").collect()}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held = [r for r in rows if r.held_out]
    assert len(held) == 6 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    item = prose(50, 40)
    changed = item.replace(item.split()[20], "other", 1)
    texts = [prose(1, 5000) + " " + item + " " + prose(2, 3000), prose(3, 900) + " " + changed, prose(4, 500), None, "", "x q r y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "q r"), (3, None), (4, ""), (5, prose(60, 30))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (5, 2)}
    assert {r.doc_id for r in decontamination.drop_leaked(docs, items).collect()} == {2, 3, 4}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = ["The MIT-License, mit license", "Licensed under the\nApache License, Version 2.0!", "cc by cc by-nc", None, "",
             "Released under a MIT License", "submit license"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(p.word, p.label) for p in r.phrases] for r in rows}
    assert found == {0: [(1, "mit"), (3, "mit")], 1: [(3, "apache")], 2: [(0, "cc-by"), (2, "cc-by")], 3: [], 4: [],
                     5: [(3, "mit")], 6: []}
    assert [(n.line, n.label, n.containment) for n in rows[5].notices] == [(0, "notice:mit", 0.8)]


def test_licence_notices_over_several_lines(spark):
    mit = licences.TEMPLATES["text:mit"].split()
    texts = ["# Part of a tool, licensed under the\n# Apache License, Version 2.0", "x\n\n" + "\n".join(
        " * " + " ".join(mit[i:i + 9]) for i in range(0, len(mit), 9)), "Released under\n" + "elm oak\n" * 20 + "the MIT License",
        "Released under the MIT License\nReleased under the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.line, n.label, n.containment) for n in r.notices] for r in licences.scan_licences(docs).collect()}
    assert found == {0: [(0, "notice:apache-2.0", 1.0)], 1: [(2, "text:mit", 1.0)], 2: [],
                     3: [(0, "notice:mit", 1.0), (1, "notice:mit", 1.0)]}


def test_each_licence_text_gets_its_own_label():
    join = licences.TemplateJoin(licences.TEMPLATES, {}, 80)
    for name, text in licences.TEMPLATES.items():
        wrapped = text.replace(" ", "\n").encode()
        assert [n[1:] for n in join.notices(wrapped, licences.words_of(wrapped))] == [(name, 1.0)]


def test_template_join_loses_no_block():
    pick = random.Random(4)
    templates = {f"t{i}": " ".join(pick.choices(WORDS, k=6)) for i in range(20)}
    join = licences.TemplateJoin(templates, {w.encode(): i for i, w in enumerate(WORDS)}, 80)
    for _ in range(500):
        block = set(pick.choices(WORDS, k=pick.randrange(1, 10)))
        shares = {n: len(set(t.split()) & block) / len(set(t.split())) for n, t in templates.items()}
        assert join.search(" ".join(block).encode()) == {n: s for n, s in shares.items() if s >= 0.8}


def test_secrets_are_told_from_lookalikes_and_masked(spark):
    """The keys are made up for this test."""
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'token = "{key}" and more', f"commit {key}", "see https://example.com/static/image-file-2024-01/index.html", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in secrets.find_secrets(docs).filter("is_secret").collect()} == {0}
    masked = dict(secrets.mask_secrets(docs).collect())
    assert masked == {**dict(enumerate(texts)), 0: 'token = "[SECRET]" and more'}
    unseen = secrets.example_findings(1000, seed=9)
    forest = secrets.SecretScanner().forest
    right = [(forest.score(secrets.features(*f[:3])) >= 0.5) == f[3] for f in unseen]
    assert np.mean(right) > 0.95


def test_assigned_passwords_are_masked_whatever_they_look_like():
    """The passwords and keys are made up for this test."""
    scanner, key = secrets.SecretScanner(), hashlib.sha1(b"made up").hexdigest()
    for text in ['password = "hunter2"', 'password = "correct-horse-battery-staple"', "x=1\nDB_PASSWORD=hunter2\ny=2",
                 f"AWS_SECRET_KEY={key}", "https://example.com/?token=hunter2&page=3", '{"password": "hunter2", "a": 1}',
                 f"Server=db;Password={key};Database=shop", "postgres://admin:s3cretPw99@db.example.com/app",
                 "password=hunter2...)", "the password is s3cretPw99 for now"]:
        value = next(v for v in ("hunter2", "s3cretPw99", "correct-horse-battery-staple", key) if v in text)
        assert scanner.mask(text.encode()).decode() == text.replace(value, "[SECRET]")
    for text in ["password = None", "password = get_password()", "The password: must be long", "token = os.environ['TOKEN']"]:
        assert scanner.mask(text.encode()).decode() == text


@pytest.mark.parametrize("line", ["." * 10**6, "," * 10**6, ")]}" * 350_000, "=" * 10**6, "a." * 500_000, "{[(" * 350_000,
                                  "password=" * 20_000, "://a:" * 200_000, "Ab1-" * 250_000])
def test_one_long_line_takes_no_longer_than_many(line):
    """Time grows with the length of an unbroken line, not with its square."""
    scanner = secrets.SecretScanner()
    start = time.process_time()
    assert scanner.mask(f"password={line}\npassword = 'hunter2'".encode()).endswith(b"password = '[SECRET]'")
    assert time.process_time() - start < 10


def test_toxicity_on_unseen_documents(spark):
    """Toxic texts hold a made-up insult in one of several forms."""
    rows = [(i, prose(i, 60) + (f" grumbok{i % 7} " if i % 4 == 0 else " ") + prose(i + 999, 40), "en") for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "en")], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 300, (F.col("doc_id") % 4 == 0).cast("int")).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(model)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and 0 <= scores[900] == scores[901] < 0.3
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} >= {900, 901, 301}
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(b"any") < 0.3


def test_documents_without_language_have_a_threshold_of_their_own(spark):
    """Texts with a made-up insult, and a column named like the label."""
    rows = [(i, prose(i, 20) + (" grumbok " if i % 4 == 0 else ""), "en" if i % 2 else None, "old") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, max_rows=300)
    assert set(model.thresholds) == {None, ""}
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(900) if i % 4}


def test_toxicity_thresholds_shuffle_no_texts(spark, capsys):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("en").alias("lang"))
    docs, labels = docs.localCheckpoint(), docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels.limit(0))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = toxicity.score_counts(model, docs, labels)
        counts.explain("formatted")
        assert [(r.lang, r.clean, r.toxic) for r in counts.collect()] == [("en", 30, 10)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"\) Exchange\nInput[^\n]*", capsys.readouterr().out)
    assert exchanges and not any("text#" in line for line in exchanges)


def test_toxicity_fits_the_share_of_all_labels(spark):
    """A small training sample holds more toxic texts than the corpus does."""
    rows = [(i, "oak pine elm", "fr" if i % 3 else "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 20 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, max_rows=90)
    assert model.score(b"oak pine elm") < 0.12 and set(model.thresholds) == {None, "en", "fr"}


def test_thresholds_weigh_documents_by_their_share():
    bins, toxic, clean = np.array([0, 40, 20]), np.array([0, 10, 10]), np.array([50, 0, 5])
    assert toxicity.best_threshold(bins, toxic, clean) == 10.5 / toxicity.BINS
    assert toxicity.best_threshold(bins, toxic, 20 * clean) == 30.5 / toxicity.BINS


def test_nearest_vectors_reach_their_recall(spark):
    made = np.random.default_rng(1).normal(size=(1500, 16)).round(3)
    made[200:260] = made[200]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_graph.nearest(vectors, F.col("vec_id") % 20 == 0, k=20).collect()
    hits = 0
    for query in range(0, 1500, 20):
        products = made @ made[query]
        best = [i for i in np.lexsort((np.arange(1500), -products)) if i != query][:20]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21)) and all(math.isclose(products[i], s) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 20 * 75 and {r.query_id for r in found} == set(range(0, 1500, 20))


def test_mix_follows_weights_and_passes_shortages_on(docs, spark):
    rows = [(i, "w " * 10, d, s) for i, (d, s) in enumerate([("a", "x")] * 100 + [("a", "y")] * 5 + [("b", "z")] * 200)]
    rows += [(1000, None, "b", "z"), (1001, "", "b", None)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "path string, weight double")
    mixed = mixing.mix_to_weights(corpus, ["domain", "source"], weights, budget=1600, max_epochs=2)
    tokens = {tuple(r[:2]): r[2] for r in mixed.groupBy("domain", "source").agg(F.sum("n_tokens")).collect()}
    # a gets 1200 of 1600; y can give 100 of its 600, so its sibling x takes 1100.
    assert tokens == {("a", "y"): 100, ("a", "x"): 1100, ("b", "z"): 400}
    assert mixed.columns == [*corpus.columns, "n_tokens", "epoch"]
    assert mixing.mix_to_weights(corpus.limit(0), ["domain"]).count() == 0
    assert mixing.mix_to_weights(docs.withColumn("epoch", F.lit("old")), ["lang", "source"]).schema["epoch"].dataType.typeName() == "integer"


@pytest.mark.parametrize("ids", [range(120), [7] * 120, [None] * 120, [3, 3, None] * 40])
@pytest.mark.parametrize("same_text", [True, False])
def test_mix_keeps_its_budget_whatever_the_ids(spark, ids, same_text):
    """Whole epochs, then documents until one more would exceed the budget."""
    rows = [(i, "w " * 9 + ("w" if same_text else f"w{n}"), "a") for n, i in enumerate(ids)]
    mixed = mixing.mix_to_weights(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source"], budget=1555)
    epochs = Counter((r.epoch, r.n_tokens) for r in mixed.collect())
    assert epochs == {(0, 10): 120, (1, 10): 35}


def perspectives(spark, rows):
    """Whole dialogues and their trained parts, by (conv_id, perspective)."""
    found = chat_views.perspective_dialogues(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    views = {}
    for r in found.orderBy("chunk").collect():
        text, trained = views.get((r.conv_id, r.perspective), ("", []))
        views[r.conv_id, r.perspective] = text + r.text, trained + [r.text[s.start:s.start + s.length] for s in r.trained]
    return views


def test_each_speaker_gets_the_dialogue(spark):
    """Chat turns made up for this test."""
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello<|im_end|>"), (1, 3, None, None), (None, 0, "x", "y")]
    views = perspectives(spark, rows)
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "unknown")}
    assert views[1, "ann"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\nHello<\u200b|im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n", ["Hi<|im_end|>\n"])
    assert views[1, "bob"][1] == ["Hello<\u200b|im_end|><|im_end|>\n"]
    assert views[1, "unknown"][1] == ["<|im_end|>\n"]
    assert perspectives(spark, [(None, None, None, None)]) == {}


def test_long_dialogues_equal_plain_python(spark):
    """Chat turns made up for this test: hundreds of turns, repeated rows, and
    names that differ only in a blank."""
    people = ["a b", "a_b", "a%20b", "Zoë"]
    rows = [(c, t, people[(t * t + c) % 4], f"{c} says {t} é" * (t % 5)) for c in (1, 2) for t in range(300)]
    rows += [(3, 7, "ann", "again")] * 200
    views = perspectives(spark, rows[::-1])
    names = {"a b": "a%20b", "a_b": "a_b", "a%20b": "a%2520b", "Zoë": "Zoë"}
    for conv in (1, 2):
        own = [r for r in rows if r[0] == conv]
        for person in {r[2] for r in own}:
            turns = [("assistant" if r[2] == person else f"user name={names[r[2]]}", r[3]) for r in own]
            assert views[conv, person] == (
                "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
                [f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"])
    assert views[3, "ann"] == ("<|im_start|>assistant\nagain<|im_end|>\n" * 200, ["again<|im_end|>\n"] * 200)


def test_regular_words_are_told_apart(spark):
    """Two words of 2048 letters whose sums agree modulo a power of two."""
    turns = "".join("ab"[bin(n).count("1") % 2] for n in range(2048))
    rows = [(1, turns), (2, turns.translate(str.maketrans("ab", "ba"))), (3, turns)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("run", [
    near_dedup.near_duplicates, repeats.remove_repeats, secrets.find_secrets, licences.scan_licences,
    lambda d: language_model.score_texts(d, F.lit(True))])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0
