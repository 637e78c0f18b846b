"""Exact top-k similarity between rows of features, computed block by block.

An inverted-index self-join on features costs the sum over features of
df^2 output rows; a feature carried by most items (a common word, a
popular tag) turns that into n^2 rows in a single join key. The operators
below avoid both the hot key and the row explosion:

1. an item travels as one row with all its features. Those that ask and those
   on offer are hashed into blocks, as few as their size allows, and every
   block that asks meets every block on offer in one ``applyInArrow`` group.
   Where rows are compared with each other, two blocks answer each other there;
2. within a group, tiles of both sides are multiplied: features that many items
   have as dense matrices (BLAS), rare ones through their own short lists. Only
   scores that beat the k-th best so far are looked at again;
3. a group keeps k rows for each item that asks, and the global top-k per item
   is cut from these with ``row_number``.

The memory of a group is bounded by the block and tile sizes, not by the data.
How often a row is sent depends on the number of blocks, which stays the same
until a block reaches ``BLOCK_VALUES``. Ordering is similarity desc at 9
decimals, then other id asc; items with no shared feature fill short lists with
similarity 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.ranking import order_desc_then_id, top_n_per_key
from ludex.session import store_once

MEASURES = ("dot", "cosine", "jaccard")
#: Most numbers that a block of one side holds, and the groups that keep a cluster busy.
BLOCK_VALUES, GROUPS, LEAST_BLOCK = 16_000_000, 64, 2048
#: Rows that are multiplied at a time. The first columns only set the bar for the others.
ASKED_TILE, OFFERED_TILE, FIRST_TILE = 256, 2048, 256
#: Features that more than this share of the items have are multiplied as dense columns.
COMMON_SHARE = 0.05


class Side:
    """One side of a group: ids in ascending order and their features."""

    def __init__(self, rows: pa.Table):
        ids = rows["id"].to_numpy()
        values = rows["values"].combine_chunks()
        lengths = np.diff(values.offsets.to_numpy()) if len(ids) else np.zeros(0, np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64) if len(ids) else lengths
        self.ids, order = np.unique(ids, return_index=True)
        self.lengths = lengths[order].astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        taken = np.repeat(starts[order] - self.bounds[:-1], self.lengths) + np.arange(self.bounds[-1])
        self.values = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)[taken]
        features = rows["features"].combine_chunks()
        self.dense = features.null_count == len(ids)
        self.features = None if self.dense else features.flatten().to_numpy(zero_copy_only=False)[taken]

    def rows_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), self.lengths)


class Tile:
    """Some rows of a side: common features as a matrix, rare ones by feature."""

    def __init__(self, side: Side, start: int, stop: int, n_common: int):
        low, high = side.bounds[start], side.bounds[stop]
        values, self.n, self.rare = side.values[low:high], stop - start, None
        if side.dense:
            self.matrix = values.reshape(self.n, -1)
            return
        codes, rows = side.features[low:high], np.repeat(np.arange(self.n), side.lengths[start:stop])
        common = codes < n_common
        places = rows[common] * n_common + codes[common]
        self.matrix = np.bincount(places, values[common], self.n * n_common).reshape(self.n, n_common)
        order = np.flatnonzero(~common)
        order = order[np.argsort(codes[order], kind="stable")]
        self.rare = codes[order], rows[order], values[order]


def encode(asked: Side, offered: Side) -> int:
    """Number the features of both sides, common ones first; returns how many are common."""
    if asked.dense or offered.dense:
        return 0
    names, counts = np.unique(offered.features, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(names) + 1, np.int64)
    number[order], number[-1] = np.arange(len(names)), len(names)
    for side in (asked, offered):
        place = np.searchsorted(names, side.features)
        there = place < len(names)
        there[there] = names[place[there]] == side.features[there]
        side.features = number[np.where(there, place, len(names))]
    return int((counts > COMMON_SHARE * len(offered.ids)).sum())


def products(asked: Tile, offered: Tile, room: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two tiles, written to ``room``."""
    scores = np.matmul(asked.matrix, offered.matrix.T, out=room[:asked.n * offered.n].reshape(asked.n, offered.n))
    if asked.rare is None or not len(asked.rare[0]) or not len(offered.rare[0]):
        return scores
    (codes, rows, values), (names, columns, weights) = asked.rare, offered.rare
    first = np.searchsorted(names, codes)
    count = np.searchsorted(names, codes, "right") - first
    ends = np.cumsum(count)
    met = np.repeat(first - ends + count, count) + np.arange(ends[-1])
    places = np.repeat(rows * offered.n, count) + columns[met]
    np.add.at(scores.reshape(-1), places, np.repeat(values, count) * weights[met])
    return scores


def best_of_group(asked: Side, offered: Side, k: int, measure: str, barred: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """The k best offered rows for each row that asks, without the ``barred`` pairs of places."""
    n_common = encode(asked, offered)
    totals = []
    for side in (asked, offered):
        squares = side.values * side.values if measure == "cosine" else side.values
        totals.append(np.bincount(side.rows_of_values(), squares, len(side.ids)))
        if measure == "cosine":
            norm = np.sqrt(totals[-1])
            side.values = side.values / np.repeat(np.where(norm > 0, norm, 1.0), side.lengths)
    order = np.argsort(barred[0], kind="stable")
    barred_rows, barred_columns = barred[0][order], barred[1][order]

    first = min(len(offered.ids), max(FIRST_TILE, k))
    edges = [0, *range(first, len(offered.ids), OFFERED_TILE), len(offered.ids)]
    tiles = [(a, Tile(offered, a, b, n_common)) for a, b in zip(edges, edges[1:]) if a < b]
    out, room, above = [], np.empty(ASKED_TILE * max(first, OFFERED_TILE)), np.empty(ASKED_TILE * OFFERED_TILE, bool)
    for start in range(0, len(asked.ids), ASKED_TILE):
        stop = min(start + ASKED_TILE, len(asked.ids))
        mine = Tile(asked, start, stop, n_common)
        here = slice(*np.searchsorted(barred_rows, (start, stop)))
        out_rows, out_columns = barred_rows[here] - start, barred_columns[here]
        for left, tile in tiles:
            found = products(mine, tile, room)
            if measure == "jaccard":
                union = totals[0][start:stop, None] + totals[1][None, left:left + tile.n] - found
                found = np.divide(found, union, out=np.zeros_like(found), where=union > 0)
            inside = (out_columns >= left) & (out_columns < left + tile.n)
            found[out_rows[inside], out_columns[inside] - left] = -np.inf
            if left == 0:
                columns = np.argsort(-np.round(found, 9), axis=1, kind="stable")[:, :k]
                best = [(np.repeat(np.arange(mine.n), columns.shape[1]), columns.ravel(), np.take_along_axis(found, columns, axis=1).ravel())]
            else:
                # later columns have larger ids, so that equal scores change nothing
                places = true_places(np.greater(found, bar, out=above[:found.size].reshape(found.shape)).reshape(-1), above)
                if not len(places):
                    continue
                best.append((places // tile.n, places % tile.n + left, found.reshape(-1)[places]))
                if sum(len(part[0]) for part in best[1:]) < k * mine.n / 2:
                    continue
                best = [leading(best, k)]
            bar = bar_of(best[0], k, mine.n)
        rows, columns, scores = leading(best, k)
        known = np.isfinite(scores)
        out.append(pa.table({"id": asked.ids[rows[known] + start], "other_id": offered.ids[columns[known]], "similarity": scores[known]}))
    return pa.concat_tables(out)


def true_places(flags: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Where the first flags of ``room`` are set; they are rare, so eight are looked at together."""
    eights = np.flatnonzero(room[:len(flags) // 8 * 8].view(np.uint64))
    places = (eights[:, None] * 8 + np.arange(8)).reshape(-1)
    rest = np.arange(len(flags) // 8 * 8, len(flags))
    return np.concatenate([places[flags[places]], rest[flags[rest]]])


def leading(found: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (row, column, score) of each row, in order."""
    rows, columns, scores = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((columns, -np.round(scores, 9), rows))
    rows = rows[order]
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return tuple(np.concatenate(part)[order] for part in zip(*found))


def bar_of(best: tuple, k: int, n: int) -> np.ndarray:
    """What a later score must exceed to be among the k best of each of n rows."""
    rows, _, scores = best
    last = np.searchsorted(rows, np.arange(n), "right") - 1
    return np.where(np.bincount(rows, minlength=n) >= k, np.round(scores[last], 9) + 4e-10, -np.inf)[:, None]


def blocks_of(asked: tuple[int, int], offered: tuple[int, int], k: int, block_size: int | None) -> tuple[int, int]:
    """In how many blocks each side is dealt, from its (rows, numbers).

    Every row is sent to all blocks of the other side, and every block on offer
    answers with k rows, so the two are balanced to move the least.
    """
    if block_size:
        return tuple(max(1, math.ceil(rows / block_size)) for rows, _ in (asked, offered))
    sizes = [values + 8 * rows for rows, values in (asked, offered)]
    least = [max(1, math.ceil(size / BLOCK_VALUES)) for size in sizes]
    most = [max(1, math.ceil(rows / LEAST_BLOCK)) for rows, _ in (asked, offered)]
    answers = sizes[0] + 3 * k * asked[0]
    offers = min(most[1], max(least[1], round(math.sqrt(GROUPS * sizes[1] / max(1, answers)))))
    return min(most[0], max(least[0], math.ceil(GROUPS / offers))), offers


def mutual_blocks(rows: int, values: int, block_size: int | None) -> int:
    """In how many blocks rows are dealt that are compared with each other.

    Every two blocks meet once and answer each other, so a row is sent once for
    each block, where two sides would send it twice.
    """
    if block_size:
        return max(1, math.ceil(rows / block_size))
    least, most = math.ceil((values + 8 * rows) / BLOCK_VALUES), math.ceil(rows / LEAST_BLOCK)
    return max(1, least, min(most, math.isqrt(GROUPS)))


def best_matches(asked: DataFrame, offered: DataFrame, k: int, measure: str = "dot", groups: Sequence[str] = (),
                 barred: DataFrame | None = None, block_size: int | None = None, same_ids: bool = True) -> DataFrame:
    """(id, rank, other_id, similarity): the k most similar ``offered`` rows for
    each row of ``asked`` but itself (without ``same_ids``, equal ids mean
    nothing).

    Both have id, features and values. Where all have the same features, these
    are null and the values are in the same order. Pairs (id, other_id) in
    ``barred`` are left out, and only rows equal in ``groups`` are compared.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    sizes = [tuple(side.agg(F.count("*"), F.coalesce(F.sum(F.size("values") * F.when(F.col("features").isNull(), 1).otherwise(2)), F.lit(0))).first())
             for side in ([asked] if asked is offered else [asked, offered])]
    asks, offers = blocks_of(sizes[0], sizes[-1], k, block_size)

    mutual = asked is offered and barred is None and same_ids
    if mutual:
        asks = offers = mutual_blocks(*sizes[0], block_size)

    def place(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    columns = [*groups, "id", "features", "values"]
    no_pair = F.lit(None).cast("long").alias("other_id")
    if mutual:
        own, other = F.col("own"), F.col("other")
        met = asked.select(*columns, no_pair, place("id", asks).alias("own"), every(asks).alias("other")).select(
            *columns, "other_id", (own > other).cast("int").alias("side"), F.least(own, other).alias("ask"), F.greatest(own, other).alias("offer"))
    else:
        met = asked.select(*columns, no_pair, F.lit(0).alias("side"), place("id", asks).alias("ask"), every(offers).alias("offer")).unionAll(
            offered.select(*columns, no_pair, F.lit(1).alias("side"), every(asks).alias("ask"), place("id", offers).alias("offer")))
    if barred is not None:
        met = met.unionAll(barred.select(
            *[F.lit(None) for _ in groups], "id", F.lit(None), F.lit(None), "other_id", F.lit(2), place("id", asks), place("other_id", offers)))

    def best(rows: pa.Table) -> pa.Table:
        side = rows["side"].to_numpy()
        first, second, pairs = (rows.filter(pa.array(side == s)) for s in (0, 1, 2))
        if not mutual:
            return answers(first, second, pairs)
        if rows["ask"][0] == rows["offer"][0]:
            return answers(first, first, pairs)
        return pa.concat_tables([answers(first, second, pairs), answers(second, first, pairs)])

    def answers(asking: pa.Table, offering: pa.Table, pairs: pa.Table) -> pa.Table:
        mine, theirs = Side(asking), Side(offering)
        if not len(mine.ids) or not len(theirs.ids):
            return pa.table({"id": pa.array([], "int64"), "other_id": pa.array([], "int64"), "similarity": pa.array([], "float64")})
        own = mine.ids[:len(mine.ids) * same_ids]
        left, right = (np.concatenate([own, pairs[name].to_numpy()]) for name in ("id", "other_id"))
        places = [np.minimum(np.searchsorted(s.ids, ids), len(s.ids) - 1) for s, ids in ((mine, left), (theirs, right))]
        there = (mine.ids[places[0]] == left) & (theirs.ids[places[1]] == right)
        return best_of_group(mine, theirs, k, measure, (places[0][there], places[1][there]))

    # a group is heavy for its few bytes, so groups are dealt by number and not joined by size
    met = met.repartition(2 * asks * offers, *groups, "ask", "offer")
    found = met.groupBy(*groups, "ask", "offer").applyInArrow(best, "id long, other_id long, similarity double")
    ranked = top_n_per_key(found, "id", order_desc_then_id("similarity", "other_id"), k)
    return ranked.select("id", F.col("rank").cast("int").alias("rank"), "other_id", "similarity")


def feature_rows(entries: DataFrame, items: DataFrame) -> DataFrame:
    """(id, features, values) of every item, from sparse ``entries`` (id, feature, value)."""
    entry = F.struct(F.xxhash64(F.col("feature").cast("string")).alias("feature"), F.col("value").cast("double").alias("value"))
    found = entries.select("id", entry.alias("entry")).unionAll(items.select("id", F.lit(None)))
    packed = found.groupBy("id").agg(F.collect_list("entry").alias("entries"))
    return store_once(packed.select("id", F.col("entries.feature").alias("features"), F.col("entries.value").alias("values")))


def blocked_topk(entries: DataFrame, items: DataFrame, *, k: int, measure: str = "dot", block_size: int | None = None,
                 id_col: str = "id", feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Top-k most similar other items for every item.

    ``entries``: sparse rows (id, feature, value); ``items``: every item
    id taking part (items without entries still get lists and fill
    others' lists with 0). Returns (id, rank, other_id, similarity).
    """
    rows = feature_rows(entries.select(F.col(id_col).alias("id"), F.col(feature_col).alias("feature"), F.col(value_col).alias("value")),
                        items.select(F.col(id_col).alias("id")))
    return best_matches(rows, rows, k, measure, block_size=block_size).withColumnRenamed("id", id_col)


def query_topk(query_entries: DataFrame, queries: DataFrame, entries: DataFrame, items: DataFrame, *, k: int,
               measure: str = "dot", block_size: int | None = None) -> DataFrame:
    """Top-k of ``items`` for each of the ``queries`` only.
    Columns (id, feature, value) / (id)."""
    return best_matches(feature_rows(query_entries, queries), feature_rows(entries, items), k, measure, block_size=block_size)
