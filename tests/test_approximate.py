"""Approximate queries within their stated error, against exact answers."""

import os
import itertools
import math

import pytest
from pyspark.sql import functions as F

from ludex.operators import approximate
from ludex.plans import content, explore, splits
from ludex.plans.catalog import enriched_catalogue
from ludex.sources import tables


def test_sparsity_estimates_within_five_percent(spark, mid_dir):
    est = explore.sparsity_approx(spark, mid_dir).first()
    exact = explore.sparsity(spark, mid_dir).first()
    assert abs(est["users_est"] - exact["users"]) <= 0.05 * exact["users"]
    assert abs(est["games_est"] - exact["games"]) <= 0.05 * exact["games"]
    assert est["interactions"] == exact["interactions"]


def test_percentiles_within_rank_error(spark, mid_dir):
    r = tables.reviews(spark, mid_dir, ["is_recommended", "hours"]).collect()
    for row in explore.hours_quantiles_approx(spark, mid_dir).collect():
        xs = sorted(x["hours"] for x in r
                    if x["is_recommended"] == row["is_recommended"] and x["hours"] is not None)
        n = len(xs)
        assert row["n"] == n
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, name
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, name


def test_row_split_share_and_determinism(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = splits.row_random_split(spark, d)
    share = a.filter(F.col("split") == "validation").count() / a.count()
    assert abs(share - 0.2) <= 0.01
    b = splits.row_random_split(spark, d)
    assert a.exceptAll(b).count() == 0


def test_lsh_neighbours_recall(spark, mid_dir):
    exact = content.tfidf_cosine_topk(spark, mid_dir).collect()
    approx = content.similar_items_lsh(spark, mid_dir).collect()
    truth, sims = {}, {}
    for r in exact:
        if r["similarity"] > 0:
            truth.setdefault(r["app_id"], set()).add(r["other_id"])
    corpus = content.text_corpus(spark, mid_dir, capped=False)
    w = {}
    for r in corpus.weights.collect():
        w.setdefault(r["app_id"], {})[r["term"]] = r["weight"]
    got = {}
    for r in approx:
        got.setdefault(r["app_id"], set()).add(r["other_id"])
        a, b = w.get(r["app_id"], {}), w.get(r["other_id"], {})
        assert r["similarity"] == pytest.approx(sum(v * b.get(t, 0.0) for t, v in a.items()),
                                                abs=1e-6)
        assert r["app_id"] != r["other_id"]
    recall = sum(len(truth[a] & got.get(a, set())) / len(truth[a]) for a in truth) / len(truth)
    assert recall >= 0.8


def test_minhash_pairs(spark, mid_dir):
    pairs = content.tag_jaccard_minhash(spark, mid_dir).collect()
    tags = {r["app_id"]: set(r["tags"]) for r in enriched_catalogue(spark, mid_dir).collect()
            if r["tags"]}
    target = {(a, b) for a, b in itertools.combinations(sorted(tags), 2)
              if len(tags[a] & tags[b]) / len(tags[a] | tags[b]) >= 0.6}
    got = {(r["app_id"], r["other_id"]) for r in pairs}
    assert all(r["app_id"] < r["other_id"] and r["similarity"] >= 0.5 for r in pairs)
    assert len(target & got) >= 0.9 * len(target)


def test_equal_tag_sets_are_expanded_to_their_games(spark, data_root):
    """Every pair is named once, with its exact index."""
    data_dir = os.path.join(data_root, "odd")
    tags = {r.app_id: set(r.tags) for r in enriched_catalogue(spark, data_dir).collect() if r.tags}
    exact = {(a, b): len(tags[a] & tags[b]) / len(tags[a] | tags[b]) for a in tags for b in tags if a < b}
    rows = content.tag_jaccard_minhash(spark, data_dir).collect()
    found = {(r.app_id, r.other_id): r.similarity for r in rows}
    assert len(rows) == len(found) and all(abs(exact[pair] - s) < 1e-12 for pair, s in found.items())
    wanted = {pair for pair, s in exact.items() if s >= 0.6}
    assert len(wanted & found.keys()) >= 0.9 * len(wanted) and {p for p, s in exact.items() if s == 1} <= found.keys()


def test_items_of_a_common_tag_meet_in_blocks(spark, monkeypatch):
    """Under a key that many items have, each pair is found once, whatever the blocks."""
    monkeypatch.setattr(approximate, "PART", 8)
    monkeypatch.setattr(approximate, "WORDS", 100)
    tags = {n: {"common", f"a{n % 3}", f"b{n % 5}", f"c{n}"} - ({f"c{n}"} if n % 2 else set()) for n in range(60)}
    items = spark.createDataFrame([(n, sorted(own)) for n, own in tags.items()], "app_id long, tags array<string>")
    rows = approximate.minhash_pairs(items, 0.5, rows=1, bands=30).collect()
    exact = {(a, b): len(tags[a] & tags[b]) / len(tags[a] | tags[b]) for a, b in itertools.combinations(tags, 2)}
    assert {(r.app_id, r.other_id): r.similarity for r in rows} == {pair: s for pair, s in exact.items() if s >= 0.5}
    assert len(rows) == len({(r.app_id, r.other_id) for r in rows})
