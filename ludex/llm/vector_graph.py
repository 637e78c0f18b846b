"""Approximate nearest neighbours by inner product, with pruned graphs.

Vectors are dealt into shards, and each shard gets a directed graph: a greedy
search proposes neighbours for every vector, and pruning keeps those that are
not much closer to an already kept one than to the vector itself, so edges
point into all directions. Queries walk every shard's graph with a beam.

Vectors get one more coordinate that makes them equally long. Nearest by
distance and largest by inner product are then the same, and queries, whose
extra coordinate is 0, keep their products. Searches run for many queries in
step, as array operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.text import row_function
from ludex.session import checkpoint_root

#: Most vectors in a shard, and most queries that meet a shard in one task.
SHARD, QUERIES = 8192, 4096
#: Edges per vector, beam while building, beam while searching, and by how
#: much a kept edge must be closer to rule out another.
EDGES, BUILD_BEAM, SEARCH_BEAM, SLACK = 32, 64, 160, 1.2
_STEP, _CHUNK = 4, 1024


def level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a coordinate that gives all of them the same length."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))]).astype(np.float32)


def walk(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray,
         beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search for all ``queries`` in step: the nearest points found, best
    first, and their inner products; missing ones are -1."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    seen[:, starts] = True
    ids = np.tile(starts, (len(queries), 1))
    products = queries @ points[starts].T
    done = np.zeros(ids.shape, bool)
    while True:
        order = np.argsort(-products, axis=1, kind="stable")[:, :beam]
        ids, products, done = ids[rows, order], products[rows, order], done[rows, order]
        waiting = np.argsort(done, axis=1, kind="stable")[:, :_STEP]
        fresh = ~done[rows, waiting] & (ids[rows, waiting] >= 0)
        if not fresh.any():
            return ids, products
        done[rows, waiting] = True
        near = np.where(fresh[:, :, None], edges[ids[rows, waiting]], -1).reshape(len(queries), -1)
        near[seen[rows, near]] = -1
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        seen[rows, near] = True
        found = np.einsum("qrd,qd->qr", points[near], queries, optimize=False)
        found[near < 0] = -np.inf
        ids, products = np.hstack([ids, near]), np.hstack([products, found])
        done = np.hstack([done, near < 0])


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, slack: float) -> np.ndarray:
    """Up to ``EDGES`` diverse neighbours for each of ``own`` among ``near``
    (-1: none): the closest stays, and those closer to it, by ``slack``, go."""
    length = float(points[0] @ points[0])
    vectors = points[near]
    far = 2 * (length - np.einsum("ncd,nd->nc", vectors, points[own]))
    near = near.copy()
    order = np.argsort(near, axis=1, kind="stable")
    ranked = np.take_along_axis(near, order, 1)
    again = np.zeros(near.shape, bool)
    np.put_along_axis(again, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
    far[(near < 0) | again | (near == own[:, None])] = np.inf
    between = 2 * (length - vectors @ vectors.transpose(0, 2, 1))
    kept = np.full((len(own), EDGES), -1, np.int32)
    rows = np.arange(len(own))
    left = far.copy()
    for k in range(EDGES):
        best = left.argmin(axis=1)
        alive = np.isfinite(left[rows, best])
        if not alive.any():
            break
        kept[alive, k] = near[rows, best][alive]
        left[slack * slack * between[rows, best] <= far] = np.inf
        left[rows, best] = np.inf
    return kept


def build(points: np.ndarray, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every point (-1: none), and the points where searches start."""
    random, n = np.random.default_rng(seed), len(points)
    edges = random.integers(0, n, (n, EDGES), dtype=np.int32)
    starts = random.choice(n, min(n, 32), replace=False).astype(np.int32)
    order = random.permutation(n)
    for begin in range(0, n, _CHUNK):
        own = order[begin:begin + _CHUNK]
        found, _ = walk(points, edges, starts, points[own], BUILD_BEAM)
        edges[own] = prune(points, own, np.hstack([found.astype(np.int32), edges[own]]), SLACK)
        # The new neighbours point back; where that is too much, they are pruned too.
        heads, tails = edges[own].ravel(), np.repeat(own, EDGES).astype(np.int32)
        heads, tails = heads[real := heads >= 0], tails[real]
        sort = np.argsort(heads, kind="stable")
        heads, tails = heads[sort], tails[sort]
        changed, first, count = np.unique(heads, return_index=True, return_counts=True)
        place = np.arange(len(heads)) - np.repeat(first, count)
        for part in range(0, int(count.max(initial=0)), EDGES):
            chosen = (place >= part) & (place < part + EDGES)
            back = np.full((len(changed), EDGES), -1, np.int32)
            back[np.searchsorted(changed, heads[chosen]), place[chosen] - part] = tails[chosen]
            more = (back >= 0).any(axis=1)
            for cut in np.array_split(np.flatnonzero(more), 1 + int(more.sum()) // _CHUNK):
                if len(cut):
                    edges[changed[cut]] = prune(points, changed[cut], np.hstack([edges[changed[cut]], back[cut]]), SLACK)
    return edges, starts


def usable(vector: str) -> Column:
    """Whether a vector can be compared: no null or non-finite part, not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    them, and every other row is a candidate. Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id, and fewer than ``k`` candidates are all returned.

    Null, zero and non-finite vectors take no part, and vectors of different
    lengths are not compared. Equal vectors are one point of a graph that
    stands for the k + 1 smallest of their ids, the only ones a result can hold.
    """
    checkpoint_root(vectors.sparkSession)
    known = (vectors.filter(F.col("vec_id").isNotNull() & usable("embedding"))
             .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asked")))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    points = (known.select("vec_id", "embedding").distinct().withColumn("_n", F.row_number().over(first))
              .filter(F.col("_n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
              .select("embedding", "ids", F.size("embedding").alias("size"), F.xxhash64(F.col("ids")[0]).alias("_place"))
              .checkpoint())
    shards = points.groupBy("size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = points.join(shards, "size").withColumn("shard", F.pmod("_place", "shards"))

    def graph_of(rows: list[dict]) -> dict:
        original = np.array([row["embedding"] for row in rows])
        edges, starts = build(level(original))
        return {"vectors": original.tobytes(), "edges": edges.tobytes(), "starts": starts.tobytes(),
                "ids": [row["ids"] for row in rows]}

    graph = row_function(graph_of, "struct<vectors: binary, edges: binary, starts: binary, ids: array<array<bigint>>>")
    graphs = (dealt.groupBy("size", "shard").agg(F.collect_list(F.struct("embedding", "ids")).alias("rows"))
              .repartition("size", "shard").select("size", "shard", graph("rows").alias("graph")).checkpoint())

    asked = known.filter("asked").select("vec_id", "embedding", F.size("embedding").alias("size")).distinct()
    blocks = asked.groupBy("size").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks")).join(shards, "size")
    blocks = (asked.join(blocks, "size").groupBy("size", "shards", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
              .select("size", "block", "queries", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")))

    def search(queries: list[dict], graph: dict) -> list[tuple[int, int, float]]:
        ids = graph["ids"]
        original = np.frombuffer(graph["vectors"]).reshape(len(ids), -1)
        edges = np.frombuffer(graph["edges"], np.int32).reshape(len(ids), EDGES)
        points, starts = level(original), np.frombuffer(graph["starts"], np.int32)
        found = []
        for begin in range(0, len(queries), _CHUNK):
            part = queries[begin:begin + _CHUNK]
            exact = np.array([row["embedding"] for row in part])
            near, _ = walk(points, edges, starts, np.column_stack([exact, np.zeros(len(part))]).astype(np.float32),
                           max(SEARCH_BEAM, 2 * k))
            for row, own, vector in zip(part, near, exact):
                own = own[own >= 0][:2 * k]
                ranked = sorted((-score, vec_id) for score, n in zip((original[own] @ vector).tolist(), own.tolist())
                                for vec_id in ids[n] if vec_id != row["vec_id"])
                found += [(row["vec_id"], vec_id, -score) for score, vec_id in ranked[:k]]
        return found

    hits = row_function(search, "array<struct<query_id: bigint, vec_id: bigint, score: double>>")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (blocks.join(graphs, ["size", "shard"]).select(F.explode(hits("queries", "graph")).alias("hit")).select("hit.*")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
