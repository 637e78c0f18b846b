"""Tag-field normalization as a pure column expression.

Raw tag fields arrive as JSON array text, a bare word, blank, null or some
other JSON value. The rule:

* null, or blank after trimming      -> []
* JSON array                         -> its elements in order (strings as
  they are, other elements as their JSON text)
* any other JSON value               -> []
* not JSON at all                    -> [the raw text, untrimmed]
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.json_text import NUMBER_WORDS, whole_json


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Trim all leading and trailing white space of any script."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def number_texts(array: Column) -> Column:
    """A flat JSON array with its numbers as strings, so that they keep their
    spelling (1e5, 1.50). Arrays that hold others or objects stay as they are."""
    token = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
    outside = F.regexp_replace(array, r'"(?:[^"\\]|\\.)*+"', "")
    return F.when(outside.rlike(r"^\[[^\[{]*$"), F.regexp_replace(array, token, '$1"$2"')).otherwise(array)


def normalize_tags(raw="tags") -> Column:
    raw = _col(raw)
    text = trim_blanks(raw)
    parsed = whole_json(text)
    kind = F.schema_of_variant(parsed)
    empty = F.array().cast("array<string>")
    as_array = F.from_json(number_texts(text), "array<string>")
    as_array = F.transform(as_array, lambda e: F.coalesce(e, F.lit("null")))
    return (F.when(raw.isNull(), empty)
            .when(text == "", empty)
            .when(text.isin(*NUMBER_WORDS), empty)
            .when(parsed.isNull(), F.array(raw))
            .when(kind.startswith("ARRAY"), as_array)
            .otherwise(empty))


def tag_set(tags="tags") -> Column:
    """Distinct tags of a list (exact string comparison)."""
    return F.array_distinct(_col(tags))
