"""Telling texts that are exactly one JSON value from those that only start
with one."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Stands behind the text inside an array; it is only read back as the second
#: element when the text before it is a single value.
_END = "\u0001end"
#: Number words that lenient JSON readers accept as values.
NUMBER_WORDS = ["NaN", "Infinity", "-Infinity"]


def whole_json(text: Column) -> Column:
    """The text as VARIANT if it is one JSON value and nothing else but blanks,
    otherwise null. Of repeated keys in an object the last counts.

    Spark rejects repeated keys unless the session allows them, and asks when
    the query runs, so they stay allowed in this session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0001end"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole & ~F.trim(text).isin("", *NUMBER_WORDS), F.try_variant_get(pair, "$[0]", "variant"))
