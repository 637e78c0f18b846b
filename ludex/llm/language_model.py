"""Language-model scores by deleted interpolation.

The probability of a word mixes its share after the word before it, its share
overall and a uniform share. How much each counts depends on how often the
context was seen: contexts fall into buckets by frequency, and each bucket has
weights of its own, found by expectation-maximisation on counts from which the
occurrence at hand has been deleted.

Counts of words and word pairs cover the whole corpus and never sit on one
machine; ``blocks`` says how documents get those that they need.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.blocks import (ASKED, answers, by_block, pack, parts_for, question, read_question, read_replies, reply,
                              unpack)
from ludex.llm.text import distinct, row_function, scramble, word_hashes

#: Frequency buckets of contexts, one for each power of two.
BUCKETS = 32
_END = np.uint64(0x5E4D0FD0C5A11E00)


def tokens_of(sizes: list[int], texts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens of a block, keys of the pairs they end, and the
    number of tokens of each document. Every text closes with an end token,
    which is also the context of the first word. Pair keys are odd, others even."""
    words = [np.append(word_hashes(text), _END) for text in unpack(sizes, texts)]
    tokens, counts = np.concatenate(words) & ~np.uint64(1), np.array([len(w) for w in words])
    before = np.roll(tokens, 1)
    before[0] = _END
    return tokens, scramble(before * np.uint64(3) + tokens) | np.uint64(1), counts


def ask(parts: int):
    """Ask for all tokens and pairs of a block; only training documents count."""
    def run(training: list[bool], sizes: list[int], texts: bytes) -> list[tuple]:
        tokens, pairs, counts = tokens_of(sizes, texts)
        used = np.repeat(np.array(training), counts)
        return question(np.concatenate([tokens, pairs]), np.concatenate([tokens[used], pairs[used]]), parts)

    return run


def answer(asked: list[dict]) -> dict:
    """Totals over all blocks; first and second are the distinct training
    words among them and the training tokens."""
    read = [read_question(row) for row in asked]
    every = distinct(np.concatenate([keys for keys, _ in read]))
    totals = np.zeros(len(every), np.int64)
    places = [np.searchsorted(every, keys) for keys, _ in read]
    for place, (_, counts) in zip(places, read):
        totals[place] += counts
    single = totals[every % np.uint64(2) == 0]
    return {"first": int((single > 0).sum()), "second": int(single.sum()),
            "replies": [reply(row["block"], totals[place]) for row, place in zip(asked, places)]}


def counts_of(sizes: list[int], texts: bytes, replies: list[dict]) -> tuple[np.ndarray, ...]:
    """Corpus counts for each token of a block: of itself, of its context and
    of both in a row; and the number of tokens of each document."""
    tokens, pairs, counts = tokens_of(sizes, texts)
    keys, totals = distinct(np.concatenate([tokens, pairs])), read_replies(replies)
    own = totals[np.searchsorted(keys, tokens)]
    context = np.roll(own, 1)
    context[0] = totals[np.searchsorted(keys, _END)]
    return own, context, totals[np.searchsorted(keys, pairs)], counts


def bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(BUCKETS - 1, np.log2(context + 1).astype(int))


def fit_weights(table: np.ndarray, uniform: float, passes: int = 60) -> np.ndarray:
    """Weights (pair, word, uniform) of each bucket by expectation-maximisation.

    ``table`` has rows (bucket, pair share, word share, count); shares are
    halves of a power of two, or -1 for none.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    level, amounts = table[:, 0].astype(int), table[:, 3].astype(float)
    shares = np.where(table[:, 1:3] < 0, 0, 2.0 ** (-table[:, 1:3] / 2))
    shares = np.column_stack([shares, np.full(len(table), uniform)])
    for _ in range(passes):
        mixed = weights[level] * shares
        mixed *= (amounts / mixed.sum(axis=1))[:, None]
        total = np.full((BUCKETS, 3), 1e-3)
        np.add.at(total, level, mixed)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all documents (doc_id, text).

    ``training`` marks the rows that the model learns from. Words are parted
    by ASCII white space, A-Z counts as a-z, and every text ends with an end
    token. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one estimates of single tokens)
    and score (the interpolated model). Null and empty texts are an end token
    alone; repeated rows count and are scored each time; without training rows
    nothing is known and every token gets the uniform share.
    """
    blocks = pack(docs, training)
    asking = row_function(ask(parts_for(blocks, 8)), ASKED)
    asked = blocks.select("block", F.explode(asking("chosen", "sizes", "texts")).alias("asked")).select("block", "asked.*")
    answered = answers(asked, answer)
    known = blocks.join(by_block(answered, "replies"), "block")
    words, tokens = (n or 0 for n in answered.agg(F.sum("first"), F.sum("second")).first())

    tallied = row_function(tally(tokens), "array<struct<bucket: int, pair: int, word: int, n: bigint>>")
    table = (known.select(F.explode(tallied("chosen", "sizes", "texts", "replies")).alias("row")).select("row.*")
             .groupBy("bucket", "pair", "word").agg(F.sum("n")))
    weights = fit_weights(np.array(table.collect(), float).reshape(-1, 4), 1 / (words + 1))

    scored = row_function(score(weights, words, tokens), "array<struct<doc_id: bigint, held_out: boolean, n_tokens: bigint, "
                                                         "n_known: bigint, base_score: double, score: double>>")
    return (known.select(F.explode(scored("ids", "chosen", "sizes", "texts", "replies")).alias("row")).select("row.*")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def tally(tokens: int):
    """Count the training tokens of a block by bucket and by their shares, each
    token with its own occurrence deleted from the counts. Shares are rounded
    to halves of a power of two, which bounds the table for any corpus."""
    def halves(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        share = np.maximum(part, 1) / np.maximum(whole, 1)
        return np.where(part > 0, np.round(-2 * np.log2(share)), -1).astype(int)

    def run(training: list[bool], sizes: list[int], texts: bytes, replies: list[dict]) -> list[tuple]:
        own, context, both, counts = counts_of(sizes, texts, replies)
        used = np.repeat(np.array(training), counts)
        own, context, both = own[used] - 1, context[used] - 1, both[used] - 1
        code = (bucket(context) * 256 + halves(both, context) + 1) * 256 + halves(own, tokens - 1) + 1
        return [(code >> 16, (code >> 8) % 256 - 1, code % 256 - 1, n)
                for code, n in enumerate(np.bincount(code).tolist()) if n]

    return run


def score(weights: np.ndarray, words: int, tokens: int):
    """Score the documents of a block under the model and the base estimate."""
    def run(ids: list[int], training: list[bool], sizes: list[int], texts: bytes, replies: list[dict]) -> list[tuple]:
        own, context, both, counts = counts_of(sizes, texts, replies)
        mix = weights[bucket(context)]
        chance = (mix[:, 0] * both / np.maximum(context, 1) + mix[:, 1] * own / max(tokens, 1) + mix[:, 2] / (words + 1))
        starts = np.append(0, np.cumsum(counts)[:-1])
        base = np.add.reduceat(np.log10((own + 1) / (tokens + words + 1)), starts)
        model, seen = np.add.reduceat(np.log10(chance), starts), np.add.reduceat((own > 0).astype(int), starts)
        return list(zip(ids, (not t for t in training), counts.tolist(), seen.tolist(), base.tolist(), model.tolist()))

    return run
