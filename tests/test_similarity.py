"""The blocked top-k operator against a brute-force computation, with
several blocks, duplicate vectors, empty vectors and ties."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludex.operators import similarity
from ludex.operators.similarity import blocked_topk


def brute_force(vectors: dict, k: int, measure: str):
    ids = sorted(vectors)
    out = {}
    for a in ids:
        scores = []
        for b in ids:
            if a == b:
                continue
            va, vb = vectors[a], vectors[b]
            if measure == "cosine":
                na, nb = np.linalg.norm(va), np.linalg.norm(vb)
                s = float(va @ vb / (na * nb)) if na > 0 and nb > 0 else 0.0
            else:
                s = float(va @ vb)
            scores.append((-round(s, 9), b, s))
        scores.sort()
        out[a] = [(b, s) for _, b, s in scores[:k]]
    return out


@pytest.mark.parametrize("measure", ["dot", "cosine"])
def test_matches_brute_force(spark, measure):
    rng = np.random.default_rng(7)
    dim = 12
    vectors = {i: rng.random(dim) * (rng.random(dim) < 0.3) for i in range(1, 90)}
    vectors[90] = vectors[5].copy()        # an exact duplicate
    vectors[91] = np.zeros(dim)            # an empty vector
    vectors[92] = vectors[7] * 3.0         # same direction, other length
    rows = [(i, f"f{j}", float(v[j])) for i, v in vectors.items() for j in range(dim) if v[j] != 0]
    entries = spark.createDataFrame(rows, "id long, feature string, value double")
    items = spark.createDataFrame([(i,) for i in vectors], "id long")
    got = blocked_topk(entries, items, k=5, measure=measure, block_size=16)
    expected = brute_force(vectors, 5, measure)
    result = {}
    for r in got.orderBy("id", "rank").collect():
        result.setdefault(r["id"], []).append((r["other_id"], r["similarity"]))
    assert set(result) == set(expected)
    for i, exp in expected.items():
        assert [b for b, _ in result[i]] == [b for b, _ in exp], i
        assert np.allclose([s for _, s in result[i]], [s for _, s in exp], atol=1e-9)


def test_dense_vectors_grouped_by_length(spark, tmp_path):
    """Made-up embeddings: two lengths, a zero vector, a NaN and a null."""
    from ludex.plans import content
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(1, 13)]
    rows += [(i, [float(x) for x in rng.normal(size=6)]) for i in range(13, 20)]
    rows += [(20, [0.0] * 4), (21, [1.0, float("nan"), 0.0, 1.0]), (22, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df.write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
    got = content.dense_cosine_topk(spark, str(tmp_path), k=3).collect()
    vecs = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows[:19]}
    ids = {r["vec_id"] for r in got}
    assert ids == set(range(1, 20))
    for r in got:
        a, b = vecs[r["vec_id"]], vecs[r["other_id"]]
        assert len(a) == len(b) and r["vec_id"] != r["other_id"]
        assert r["similarity"] == pytest.approx(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
    for i in range(1, 20):
        same = [j for j in vecs if j != i and len(vecs[j]) == len(vecs[i])]
        exp = sorted(same, key=lambda j: (-round(float(vecs[i] @ vecs[j] / (
            np.linalg.norm(vecs[i]) * np.linalg.norm(vecs[j]))), 9), j))[:3]
        assert [r["other_id"] for r in sorted((r for r in got if r["vec_id"] == i),
                                              key=lambda r: r["rank"])] == exp


@pytest.mark.parametrize("measure", ["dot", "cosine", "jaccard"])
def test_many_tiles_keep_the_best(measure):
    """More items than one tile holds, with common and rare features, copies and ties."""
    rng = np.random.default_rng(3)
    n, k = 2 * similarity.OFFERED_TILE + 500, 6
    matrix = np.zeros((n, 80))
    for row in matrix:
        picked = np.unique((80 * rng.random(6) ** 3).astype(int))
        row[picked] = 1.0 if measure == "jaccard" else rng.integers(1, 4, len(picked))
    matrix[n - 40:] = matrix[:40]
    matrix[7] = 0.0
    ids = rng.permutation(n) + 10
    rows = pa.table({"id": ids, "features": pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int64())),
                     "values": pa.array([row[row != 0] for row in matrix], pa.list_(pa.float64()))})
    asked, offered = similarity.Side(rows.slice(0, 300)), similarity.Side(rows)
    itself = np.arange(len(asked.ids)), np.searchsorted(offered.ids, asked.ids)
    found = similarity.best_of_group(asked, offered, k, measure, itself).to_pandas()

    scores = matrix[:300] @ matrix.T
    if measure == "cosine":
        norm = np.maximum(np.linalg.norm(matrix, axis=1), 1e-30)
        scores = scores / norm[:300, None] / norm
    if measure == "jaccard":
        union = matrix[:300].sum(axis=1)[:, None] + matrix.sum(axis=1) - scores
        scores = scores / np.maximum(union, 1)
    scores[np.arange(300), np.arange(300)] = -1
    lists = {item: list(zip(part["other_id"], part["similarity"])) for item, part in found.groupby("id")}
    for i in range(300):
        best = np.lexsort((ids, -np.round(scores[i], 9)))[:k]
        assert [other for other, _ in lists[ids[i]]] == ids[best].tolist()
        assert np.allclose([score for _, score in lists[ids[i]]], scores[i][best])


def test_rows_are_sent_a_bounded_number_of_times():
    """Ten times the items are not sent ten times as often."""
    for rows in (30_000, 300_000, 900_000):
        asks, offers = similarity.blocks_of((rows, 140 * rows), (rows, 140 * rows), 10, None)
        assert asks + offers <= 24
    asks, offers = similarity.blocks_of((1_700_000, 34_000_000), (300_000, 6_000_000), 20, None)
    assert offers <= 2 and asks <= 64


def test_items_compared_with_each_other_are_sent_once_a_block(spark):
    """A block answers another where both lie, so that no row is sent for either direction."""
    for rows in (3_000, 30_000, 300_000):
        asks, offers = similarity.blocks_of((rows, 140 * rows), (rows, 140 * rows), 10, None)
        assert similarity.mutual_blocks(rows, 140 * rows, None) <= max(asks, offers)
    items = spark.range(60).select("id", F.array(F.lit(1), F.col("id") % 7 + 2).alias("features"),
                                   F.array(F.lit(1.0), F.col("id") % 5 + 1.0).alias("values"))
    copy = items.select("*")
    together = similarity.best_matches(items, items, 4, "cosine", block_size=9).collect()
    apart = similarity.best_matches(items, copy, 4, "cosine", block_size=9).collect()
    places = lambda found: sorted((r.id, r.rank, r.other_id, round(r.similarity, 9)) for r in found)
    assert len(together) == 240 and places(together) == places(apart)
