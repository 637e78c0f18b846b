"""Word and shingle hashes of texts, computed with numpy over UTF-8 bytes.

A word hash is a polynomial over the word's bytes, taken from one prefix sum
of the whole text, so a text costs a few array passes and no work per word in
Python. All hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: By byte: ASCII white space, and all ASCII characters but letters and digits.
WHITE_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
#: A second hash works modulo this prime: texts of a regular pattern can have
#: equal sums modulo a power of two.
_PRIME, _PRIME_BASE = 2**31 - 1, 1_220_703_125
_prime_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def base_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``length`` of each."""
    global _powers
    if len(_powers[0]) < length:
        size = max(2 * length, 1 << 16)
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * base_powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes."""
    return scramble((sums[ends] - sums[starts]) * base_powers(len(sums))[1][starts])


def word_spans(data: np.ndarray, parting: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without bytes that are set in ``parting``."""
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = parting[data]
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    return turns[::2], turns[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``, in order; A-Z and a-z count as equal."""
    data = np.frombuffer(text.lower(), np.uint8)
    starts, ends = word_spans(data)
    return span_hashes(prefix_hashes(data), starts, ends)


def prime_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``base_powers``, for the second hash."""
    global _prime_powers
    if len(_prime_powers[0]) < length:
        size, prime, grown = max(2 * length, 1 << 16), np.uint64(_PRIME), []
        for base in (_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)):
            powers = np.ones(1, np.uint64)
            while len(powers) < size:
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), _PRIME)) % prime])
            grown.append(powers)
        _prime_powers = grown[0], grown[1]
    return _prime_powers


def strong_word_hashes(text: bytes) -> np.ndarray:
    """``word_hashes`` joined with a second hash modulo a prime, for decisions
    that rest on the hashes alone."""
    data = np.frombuffer(text.lower(), np.uint8)
    starts, ends = word_spans(data)
    up, down = prime_powers(len(data) + 1)
    prime, sums = np.uint64(_PRIME), np.zeros(len(data) + 1, np.uint64)
    terms = (_BYTE_CODES >> np.uint64(33))[data] * up[:len(data)]
    np.cumsum((terms & prime) + (terms >> np.uint64(31)), out=sums[1:])
    second = (sums[ends] - sums[starts]) % prime * down[starts] % prime
    return scramble(span_hashes(prefix_hashes(data), starts, ends) + second * np.uint64(_BASE))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order; fewer words make one
    run of all of them, and no words make none."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + len(total)]
    return scramble(total + np.uint64(width))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values sorted, each once (a sort is faster here than np.unique)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return distinct(shingles(strong_word_hashes(text), width))


def row_function(function: Callable[..., object], returns: str) -> Callable[..., Column]:
    """A column function that applies ``function`` to the values of each row.

    Only the columns it is given leave the JVM, in Arrow batches, and the
    result is computed once however often it is used.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns))], kind)

    return F.arrow_udf(run, returns).asNondeterministic()


def text_function(function: Callable[..., object], returns: str) -> Callable[..., Column]:
    """Like ``row_function``, for text columns: their values arrive as UTF-8
    bytes, empty where they are null."""
    call = row_function(function, returns)
    return lambda *columns: call(*(F.coalesce(F.col(c).cast("binary"), F.lit(b"")) for c in columns))
