"""Text features as column expressions: word tokens and 1-2-gram terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, digits and underscore, at least two long.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Lower-cased (full Unicode) word tokens in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))),
                                F.lit(WORD_PATTERN), 0)


def unigrams_and_bigrams(tokens) -> Column:
    """Every token, then every adjacent pair joined by one blank."""
    t = _col(tokens)
    pairs = F.transform(F.sequence(F.lit(0), F.size(t) - 2),
                        lambda i: F.concat(t[i], F.lit(" "), t[i + 1]))
    return F.when(F.size(t) >= 2, F.concat(t, pairs)).otherwise(t)


def content_text(description, tags) -> Column:
    """description + ' ' + tags joined by blanks (the blank always kept)."""
    return F.concat(F.coalesce(_col(description), F.lit("")), F.lit(" "),
                    F.array_join(F.coalesce(_col(tags), F.array().cast("array<string>")), " "))
