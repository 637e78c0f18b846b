"""Toxicity scores from a small convolutional text classifier.

Words become vectors through hashed tables: a word's vector is the sum of the
rows for the whole word and for its first bytes, so unseen forms of a known
stem are recognised. Filters over one, two and three words slide over the
whole text, each keeps its largest response, and a logistic layer turns these
into a score. The language is no input of the score; it only picks the
threshold above which a document is rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.text import PUNCTUATION, prefix_hashes, span_hashes, text_function, word_spans
from ludex.session import store_once

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 6, (1, 2, 3)
#: Lengths in bytes of the word beginnings that have rows of their own.
STEMS = (4, 6)
#: Steps per unit of log-odds in which scores are counted for the thresholds.
BINS = 20


def word_rows(text: bytes) -> np.ndarray:
    """Table rows of each word: the whole word, then its beginnings."""
    data = np.frombuffer(text.lower(), np.uint8)
    starts, ends = word_spans(data, PUNCTUATION)
    sums = prefix_hashes(data)
    parts = [span_hashes(sums, starts, np.minimum(ends, starts + n)) ^ np.uint64(n) for n in STEMS]
    rows = np.stack([span_hashes(sums, starts, ends), *parts], axis=1)
    return (rows % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """The trained network, and the threshold of each language."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter, where it stood, and the word vectors."""
        n = max(1, len(rows))
        vectors = np.zeros((n + WIDTHS[-1] - 1, SIZE), np.float32)
        for part in rows.T:
            vectors[:len(rows)] += self.words[part]
        responses = []
        for width, weights in zip(WIDTHS, self.filters):
            total = vectors[:n] @ weights[:SIZE]
            for k in range(1, width):
                total += vectors[k:k + n] @ weights[k * SIZE:(k + 1) * SIZE]
            responses.append(total)
        every = np.concatenate(responses, axis=1)
        places = every.argmax(axis=0)
        return np.maximum(0, every[places, np.arange(every.shape[1])] + self.bias), places, vectors

    def log_odds(self, text: bytes) -> float:
        largest = self.respond(word_rows(text))[0]
        return float(np.clip(largest @ self.output[:-1] + self.output[-1], -30, 30))

    def score(self, text: bytes) -> float:
        return 1 / (1 + math.exp(-self.log_odds(text)))


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 0.05,
          seed: int = 42) -> ToxicityModel:
    """Fit the network to documents given as ``word_rows``.

    The first coordinate of a table row starts as the log-odds of its bucket
    among toxic and other documents, and the first filter reads it, so the
    largest responses fall on telling words from the first step on.
    """
    random = np.random.default_rng(seed)
    counts = np.ones((2, BUCKETS))
    for rows, label in zip(texts, labels):
        counts[int(label), np.unique(rows)] += 1
    odds = np.log(counts[1] / (2 + labels.sum())) - np.log(counts[0] / (2 + (1 - labels).sum()))
    odds -= np.log(1 / (2 + labels.sum())) - np.log(1 / (2 + (1 - labels).sum()))
    words = random.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    words[:, 0] = np.clip(odds, -4, 8) / 4
    filters = [random.normal(0, 0.1, (width * SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[0, 0] = 1.0
    n = FILTERS * len(WIDTHS)
    output = np.concatenate([random.normal(0, 0.1, n), [-2.0]]).astype(np.float32)
    output[:n:FILTERS] = 1.0
    model = ToxicityModel(words, filters, np.zeros(n, np.float32), output)
    speed = [np.full(x.shape, 0.1, np.float32) for x in (*filters, model.bias, output)]
    word_speed = np.full(BUCKETS, 0.1, np.float32)

    def step(values: np.ndarray, gradient: np.ndarray, seen: np.ndarray) -> None:
        seen += gradient * gradient
        values -= rate * gradient / np.sqrt(seen)

    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            rows = texts[i]
            largest, places, vectors = model.respond(rows)
            wrong = 1 / (1 + np.exp(-np.clip(largest @ output[:-1] + output[-1], -30, 30))) - labels[i]
            if abs(wrong) < 1e-3:
                continue
            back = wrong * output[:-1] * (largest > 0)
            step(output, wrong * np.append(largest, 1).astype(np.float32), speed[-1])
            step(model.bias, back, speed[-2])
            pulls: dict[int, np.ndarray] = {}
            for w, width in enumerate(WIDTHS):
                gradient = np.zeros_like(filters[w])
                for f in np.flatnonzero(back[w * FILTERS:(w + 1) * FILTERS]):
                    place, pull = places[w * FILTERS + f], back[w * FILTERS + f]
                    gradient[:, f] = pull * vectors[place:place + width].ravel()
                    for k in range(min(width, len(rows) - place)):
                        own = pull * filters[w][k * SIZE:(k + 1) * SIZE, f]
                        pulls[place + k] = pulls.get(place + k, 0) + own
                step(filters[w], gradient, speed[w])
            for place, pull in pulls.items():
                word_speed[rows[place]] += float(pull @ pull)
                np.subtract.at(words, rows[place], rate * pull / np.sqrt(word_speed[rows[place]])[:, None])
    return model


def best_threshold(bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The log-odds with the highest F1, halfway between neighbouring bins.

    ``toxic`` and ``clean`` are how many documents score in each of ``bins``.
    """
    order = np.argsort(-bins)
    bins, hits = bins[order], np.cumsum(toxic[order])
    cut = int((2 * hits / (np.cumsum((toxic + clean)[order]) + toxic.sum())).argmax())
    below = bins[cut + 1] + 1 if cut + 1 < len(bins) else bins[cut]
    return float(bins[cut] + below) / 2 / BINS


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, least_per_language: int = 20,
                 thresholds: bool = True) -> ToxicityModel:
    """Train on labelled documents and calibrate a threshold for each language.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (0 or 1).
    At most ``max_rows`` labelled documents train the network, chosen by a
    hash of their id, toxic ones up to a third of them; the scores are then
    corrected for the share of toxic ones among all labels. All other labelled
    documents, a fifth at least, set the thresholds; a language with fewer
    than ``least_per_language`` toxic documents among them takes the common
    one. Documents without language count as one more. Where only scores are needed, ``thresholds`` can be left out. Null
    labels are skipped. Without labels of both kinds, nothing can be learned
    and every text gets the same low score.
    """
    known = store_once(labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("doc_id")
    open_rows = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(5)) > 0)
    chosen = store_once(open_rows.filter("toxic = 1").orderBy(order).limit(max_rows // 3).unionAll(
        open_rows.filter("toxic = 0").orderBy(order).limit(max_rows - max_rows // 3)))
    rows = text_function(lambda text: word_rows(text).tobytes(), "binary")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "toxic", rows("text").alias("rows")).toLocalIterator())
    found = sorted(((r.doc_id, r.toxic, bytes(r.rows)) for r in sample), key=lambda r: (r[0], r[2]))
    truth = np.array([r[1] for r in found], float)
    if len(set(truth)) < 2:
        zero = [np.zeros((w * SIZE, FILTERS), np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return ToxicityModel(np.zeros((BUCKETS, SIZE), np.float32), zero, np.zeros(n, np.float32),
                             np.append(np.zeros(n), -4).astype(np.float32))
    model = train([np.frombuffer(r[2], np.int32).reshape(-1, 1 + len(STEMS)) for r in found], truth)
    toxic, every = known.agg(F.sum("toxic"), F.count("*")).first()
    model.output[-1] += np.log(toxic / (every - toxic)) - np.log(truth.sum() / (len(truth) - truth.sum()))
    if thresholds:
        others = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
        set_thresholds(model, score_counts(model, docs, others), np.array([len(truth) - truth.sum(), truth.sum()]), least_per_language)
    return model


def language() -> Column:
    """The language of a document, empty where it has none."""
    return F.coalesce(F.col("lang"), F.lit(""))


def score_counts(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(lang, bin, clean, toxic): how many of the documents with ``labels``
    (doc_id, toxic) have a score in each bin.

    Texts are scored where they lie and only their scores meet the labels, as
    a join would otherwise send whole texts through a shuffle.
    """
    place = F.floor(text_function(model.log_odds, "double")("text") * BINS)
    scored = docs.select("doc_id", language().alias("lang"), place.alias("bin"))
    return scored.join(labels, "doc_id").groupBy("lang", "bin").agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))


def set_thresholds(model: ToxicityModel, scores: DataFrame, fitted: np.ndarray, least_per_language: int) -> None:
    """Set the thresholds from the ``score_counts`` of all labelled documents.

    ``fitted`` is how many clean and toxic documents were taken for training;
    the others of their kind stand for them, so the shares are those of all.
    """
    counts = scores.collect()
    if not sum(r.toxic for r in counts):
        return
    bins, numbers = np.array([r.bin for r in counts]), np.array([(r.clean, r.toxic) for r in counts], float)
    languages = np.array([r.lang for r in counts])
    weighted = numbers * (1 + fitted / np.maximum(1, numbers.sum(axis=0)))

    def threshold(own: np.ndarray) -> float:
        places, which = np.unique(bins[own], return_inverse=True)
        clean, toxic = (np.bincount(which, weighted[own, kind]) for kind in (0, 1))
        return float(1 / (1 + np.exp(-best_threshold(places, toxic, clean))))

    model.thresholds[None] = threshold(np.full(len(bins), True))
    for name in set(languages):
        own = languages == name
        if numbers[own, 1].sum() >= least_per_language:
            model.thresholds[name] = threshold(own)


def toxicity_score(model: ToxicityModel) -> Column:
    """The score of ``text`` from 0 to 1; null and empty texts get one too."""
    return text_function(model.score, "double")("text")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all columns, below their language's threshold."""
    own = [F.when(language() == name, limit) for name, limit in model.thresholds.items() if name is not None]
    limit = F.coalesce(*own, F.lit(model.thresholds[None]))
    scored = docs.select(F.struct(*docs.columns).alias("doc"), limit.alias("limit"), toxicity_score(model).alias("score"))
    return scored.filter("score < limit").select("doc.*")
