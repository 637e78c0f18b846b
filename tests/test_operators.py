"""Scale-safe operators against plain Python on small tables built here,
with one key holding a third of the rows, ties, nulls and repeats (all
values are made up for the test)."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.operators import profile
from ludex.operators.ranking import global_rank
from ludex.operators.splits import holdout_latest, smallest_by_hash
from ludex.plans.hybrid import dominant_tags


def _md5(i):
    return hashlib.md5(f"{i}#42".encode()).hexdigest()


def test_smallest_by_hash(spark):
    keys = spark.createDataFrame([(i,) for i in range(1, 3001)], "user_id long")
    got = {r["user_id"] for r in smallest_by_hash(keys, "user_id", 600, prefix=2).collect()}
    exp = set(sorted(range(1, 3001), key=_md5)[:600])
    assert got == exp


def test_holdout_latest_with_a_hot_user(spark):
    base = dt.datetime(2025, 1, 1)
    rows, rid = [], 0
    for user, n in [(1, 900), (2, 7), (3, 4), (4, 1), (5, 5)] + [(u, 30) for u in range(6, 66)]:
        for j in range(n):
            rid += 1
            # many rows share a received_at: the review id breaks the tie
            rows.append((rid, user, base + dt.timedelta(minutes=(j // 3) * 17)))
    df = spark.createDataFrame(rows, "review_id long, user_id long, received_at timestamp")
    got = {r["review_id"]: r["split"] for r in holdout_latest(df, 0.2, 5).collect()}
    exp = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, rs in by_user.items():
        rs = sorted(rs, key=lambda r: (r[2], r[0]))
        n = len(rs)
        take = max(1, int(0.2 * n)) if n >= 5 else 0
        for i, r in enumerate(rs):
            exp[r[0]] = "test" if i >= n - take else "train"
    assert got == exp


def test_global_rank(spark):
    rng = np.random.default_rng(3)
    vals = [(i, float(rng.integers(0, 50))) for i in range(1, 2001)]
    df = spark.createDataFrame(vals, "app_id long, score double")
    ranked = global_rank(df, [F.col("score").desc(), F.col("app_id").asc()], "pos", partitions=7)
    got = {r["app_id"]: r["pos"] for r in ranked.collect()}
    exp = {a: i + 1 for i, (a, _) in enumerate(sorted(vals, key=lambda v: (-v[1], v[0])))}
    assert got == exp


def test_exact_quartiles_with_a_hot_group(spark):
    rng = np.random.default_rng(5)
    rows = [(True, float(v)) for v in rng.integers(0, 40, 3000)]
    rows += [(False, float(v)) for v in rng.exponential(10, 200).round(1)]
    rows += [(False, 5000.0), (True, None), (False, None)]
    df = spark.createDataFrame(rows, "g boolean, v double")
    got = {r["g"]: r for r in profile.exact_quartiles(df, "g", "v").collect()}
    for g in (True, False):
        x = np.array([v for k, v in rows if k == g and v is not None])
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        iqr = q3 - q1
        lo, hi = x[x >= q1 - 1.5 * iqr].min(), x[x <= q3 + 1.5 * iqr].max()
        out = int(((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr)).sum())
        r = got[g]
        assert (r["n"], r["outliers"]) == (len(x), out)
        assert [r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"]] == \
            pytest.approx([q1, med, q3, lo, hi])


def test_tag_lists_move_to_their_player_before_they_are_counted(spark):
    rows = [(1, ["b", "a"]), (1, ["b", "a", "c"]), (2, ["z", "y", "z"]), (3, ["Ä", "a"]), *((u, ["hit", "hit", "b"]) for u in range(10, 300))]
    top = dominant_tags(spark.createDataFrame(rows, "user_id long, tags array<string>"))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate explode") < plan.index("Exchange")
    assert dict(top.collect()) == {1: "a", 2: "z", 3: "a"} | {u: "hit" for u in range(10, 300)}
