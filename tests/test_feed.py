"""Feed parsing, validation and the refresh schedule against plain-Python
readings of the same posts."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from ludex.plans import feed

KINDS = ("recommendations", "users", "games", "metadata")
ID_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


def _posts(data_dir):
    table = pq.read_table(os.path.join(data_dir, "feed_posts.parquet")).to_pylist()
    seen, out = set(), []
    for row in sorted(table, key=lambda r: (r["received_at"], r["post_id"])):
        if row["post_id"] not in seen:
            seen.add(row["post_id"])
            out.append(row)
    return out


def _body(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _valid_id(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value)
    if isinstance(value, str) and ID_TEXT.match(value):
        return int(value.strip())
    return None


def expected_records(data_dir):
    out = []
    for p in _posts(data_dir):
        body = _body(p["body"])
        if body is None:
            continue
        for kind in KINDS:
            items = body.get(kind)
            if isinstance(items, list):
                out.extend((p["post_id"], kind, pos, item) for pos, item in enumerate(items))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_records_by_kind(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {(r["post_id"], r["kind"], r["pos"]): json.loads(r["record"])
           for r in feed.stream_ingest_explode(spark, d).collect()}
    exp = {(p, k, i): item for p, k, i, item in expected_records(d)}
    assert got == exp


def test_accepted_reviews(spark, mid_dir):
    exp = {}
    for post_id, kind, pos, rec in expected_records(mid_dir):
        if kind != "recommendations" or not isinstance(rec, dict):
            continue
        uid, aid = _valid_id(rec.get("user_id")), _valid_id(rec.get("app_id"))
        if uid is not None and aid is not None:
            exp[(post_id, pos)] = (uid, aid)
    got = {(r["post_id"], r["pos"]): (r["user_id"], r["app_id"])
           for r in feed.validate_records(spark, mid_dir).collect()}
    assert got == exp


def test_refresh_schedule(spark, mid_dir):
    pending, last, fired = 0, None, []
    for p in _posts(mid_dir):
        body = _body(p["body"]) or {}
        for kind in ("recommendations", "games"):
            if isinstance(body.get(kind), list):
                pending += len(body[kind])
        t = p["received_at"]
        if pending > 0 and (pending >= 100 or last is None or (t - last).total_seconds() >= 300):
            reason = "size" if pending >= 100 else ("first" if last is None else "age")
            fired.append((p["post_id"], pending, reason))
            pending, last = 0, t
    got = sorted((r["post_id"], r["pending_total"], r["reason"])
                 for r in feed.refresh_due(spark, mid_dir).collect())
    assert got == sorted(fired)


def test_pending_counts_total(spark, mid_dir):
    row = feed.pending_counts(spark, mid_dir).first()
    assert row["total"] == row["recommendations"] + row["games"]


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_current_players(spark, mid_dir):
    base = pq.read_table(os.path.join(mid_dir, "players.parquet")).to_pylist()
    state = {r["user_id"]: (r["products"], r["reviews"], "base") for r in base}
    for post_id, kind, pos, rec in expected_records(mid_dir):
        if kind != "users" or not isinstance(rec, dict):
            continue
        uid = _valid_id(rec.get("user_id"))
        if uid is None:
            continue
        state[uid] = (_int_or_none(rec.get("products")), _int_or_none(rec.get("reviews")), "feed")
    got = {r["user_id"]: (r["products"], r["reviews"], r["origin"])
           for r in feed.upsert_latest(spark, mid_dir).collect()}
    assert got == state


def test_pending_after_cutoff(spark, mid_dir):
    import datetime as dt
    cut = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    posts = {p["post_id"]: p["received_at"] for p in _posts(mid_dir)}
    exp = {(p, k, i) for p, k, i, _ in expected_records(mid_dir)
           if posts[p].replace(tzinfo=dt.timezone.utc) >= cut}
    got = {(r["post_id"], r["kind"], r["pos"]) for r in feed.pending_rows(spark, mid_dir).collect()}
    assert got == exp
    counts = feed.pending_counts(spark, mid_dir).first()
    for k in KINDS:
        assert counts[k] == sum(1 for _, kind, _ in exp if kind == k)


def _norm_tags(raw):
    """The tag rule in plain Python (NaN and Infinity count as JSON numbers)."""
    if raw is None or raw.strip() == "":
        return []
    try:
        value = json.loads(raw.strip())
    except ValueError:
        return [raw]
    if isinstance(value, list):
        return [v if isinstance(v, str) else json.dumps(v, separators=(",", ":")) for v in value]
    return []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reenriched_games(spark, data_root, scale):
    mid_dir = os.path.join(data_root, scale)
    games = {}
    for r in pq.read_table(os.path.join(mid_dir, "games.parquet")).to_pylist():
        games[r["app_id"]] = r["title"]
    meta = {}
    for r in pq.read_table(os.path.join(mid_dir, "game_metadata.parquet")).to_pylist():
        key = (r["updated_at"], (r["description"] is not None, r["description"] or ""),
               (r["tags"] is not None, r["tags"] or ""))
        if r["app_id"] not in meta or key > meta[r["app_id"]][0]:
            meta[r["app_id"]] = (key, r["description"], _norm_tags(r["tags"]))
    current_meta = {k: (v[1], v[2]) for k, v in meta.items()}
    changed = set()
    for post_id, kind, pos, rec in expected_records(mid_dir):
        if kind not in ("games", "metadata") or not isinstance(rec, dict):
            continue
        app = _valid_id(rec.get("app_id"))
        if app is None:
            continue
        changed.add(app)
        if kind == "games":
            title = rec.get("title")
            games[app] = title if isinstance(title, str) else None
        else:
            desc = rec.get("description")
            tags = rec.get("tags")
            if isinstance(tags, list):
                tags = [t if isinstance(t, str) else json.dumps(t) for t in tags]
            elif isinstance(tags, str):
                tags = _norm_tags(tags)
            else:
                tags = []
            current_meta[app] = (desc if isinstance(desc, str) else None, tags)
    exp = {a: (games.get(a), (current_meta.get(a, (None, []))[0] or ""),
               current_meta.get(a, (None, []))[1]) for a in changed}
    got = {r["app_id"]: (r["title"], r["description"], list(r["tags"]))
           for r in feed.reenrich_changed(spark, mid_dir).collect()}
    assert got == exp


def test_update_metrics(spark, mid_dir):
    games = {r["app_id"] for r in pq.read_table(os.path.join(mid_dir, "games.parquet")).to_pylist()}
    users = {r["user_id"] for r in pq.read_table(os.path.join(mid_dir, "players.parquet")).to_pylist()}
    reviews = {r["review_id"] for r in
               pq.read_table(os.path.join(mid_dir, "recommendations.parquet")).to_pylist()}
    per_post = {}
    for post_id, kind, pos, rec in expected_records(mid_dir):
        acc = per_post.setdefault(post_id, {"c": 0, "s": 0, "g": 0, "u": 0, "gids": [], "uids": []})
        if kind in ("recommendations", "games"):
            acc["c"] += 1
        if kind == "games":
            acc["g"] += 1
            if isinstance(rec, dict) and _valid_id(rec.get("app_id")) is not None:
                acc["gids"].append(_valid_id(rec.get("app_id")))
        if kind == "users" and isinstance(rec, dict) and _valid_id(rec.get("user_id")) is not None:
            acc["u"] += 1
            acc["uids"].append(_valid_id(rec.get("user_id")))
        if (kind == "recommendations" and isinstance(rec, dict)
                and _valid_id(rec.get("user_id")) is not None
                and _valid_id(rec.get("app_id")) is not None):
            acc["s"] += 1
    exp, pending, last, accepted = [], None, None, 0
    window = {"s": 0, "g": 0, "u": 0}
    pending = 0
    for p in _posts(mid_dir):
        acc = per_post.get(p["post_id"], {"c": 0, "s": 0, "g": 0, "u": 0, "gids": [], "uids": []})
        pending += acc["c"]
        for k in window:
            window[k] += acc[k]
        accepted += acc["s"]
        games.update(acc["gids"])
        users.update(acc["uids"])
        t = p["received_at"]
        if pending > 0 and (pending >= 100 or last is None or (t - last).total_seconds() >= 300):
            exp.append((len(exp) + 1, p["post_id"], window["s"], window["g"], window["u"],
                        len(games), len(users), len(reviews) + accepted))
            pending, last, window = 0, t, {"s": 0, "g": 0, "u": 0}
    cols = ["update_id", "post_id", "num_samples", "num_new_games", "num_new_users",
            "total_games", "total_users", "total_recommendations"]
    got = sorted(tuple(r) for r in feed.update_metrics(spark, mid_dir).select(*cols).collect())
    assert got == sorted(exp)
