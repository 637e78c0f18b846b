"""Spelling variants: words of a corpus that differ by one letter, by permuterm
rotations.

Each word, closed by a terminator, is written down in all its rotations. Two
words that differ in one letter share the rotation that ends with it, up to
that letter; if one of them lacks the letter, the shared part is its whole
rotation. Sorted, all such words stand together, and as they differ in a single
letter, no group is larger than the alphabet. So pairs are found without
comparing words, however many there are or share a beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.ranking import global_rank
from ludex.session import checkpoint_root

LETTERS, END = "[A-Za-zÀ-ÿ]+", "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longer rotations are kept as their first letters and a digest of the whole.
LONGEST, HEAD = 63, 32


def word_counts(docs: DataFrame) -> DataFrame:
    """Runs of Latin letters in the texts (word, n); A-Z and a-z count as equal."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of (word, place): whole, and without their last letter.

    ``opens`` marks the first letter of each row of equal letters. Leaving out
    any of the row gives the same shorter word, so only the first counts.
    """
    part = lambda start, length: F.substring("word", start, length)
    size, at = F.length("word"), F.col("at")
    turned = words.select("word", "place", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    tail = F.concat(part(at + 1, size), F.lit(END))
    whole = F.struct(F.concat(tail, part(F.lit(1), at)).alias("rotation"), F.lit(True).alias("whole"), F.lit(False).alias("opens"))
    short = F.struct(F.concat(tail, part(F.lit(1), at - 1)).alias("rotation"), F.lit(False).alias("whole"),
                     ((at == 1) | (part(at, F.lit(1)) != part(at - 1, F.lit(1)))).alias("opens"))
    rows = turned.select("place", F.inline(F.when(at == 0, F.array(whole)).otherwise(F.array(whole, short))))
    long = F.concat(F.substring("rotation", 1, HEAD), F.md5("rotation"))
    return rows.withColumn("rotation", F.when(F.length("rotation") > LONGEST, long).otherwise(F.col("rotation")))


def near_words(words: DataFrame) -> DataFrame:
    """For each (word, place) with near words: place, n_near and the smallest
    place among them, best."""
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (rotations(words).repartitionByRange(parts, "rotation").groupBy("rotation")
              .agg(F.collect_list(F.struct("place", "whole", "opens")).alias("group")).filter(F.size("group") > 1))
    own = F.col("own")
    linked = lambda other: (other["place"] != own["place"]) & (
        (~other["whole"] & ~own["whole"]) | (other["whole"] & own["opens"]) | (own["whole"] & other["opens"]))
    near = (groups.select("group", F.explode("group").alias("own"))
            .select(own["place"].alias("place"), F.filter("group", linked).alias("near")).filter(F.size("near") > 0))
    return near.groupBy("place").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near.place")).alias("best"))


def chain_ends(forms: DataFrame) -> DataFrame:
    """Follow (place, form) to the last form of each place: place, root.

    Every pass doubles the steps taken, and a form is at least twice as
    frequent as its word, so a handful of passes reaches every end.
    """
    ends = forms.select("place", F.col("form").alias("root")).checkpoint()
    while True:
        further = ends.select(F.col("place").alias("root"), F.col("root").alias("next"))
        moved = ends.join(further, "root", "left").select(
            "place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ends = moved.select("place", "root")
        if moved.filter("moved").isEmpty():
            return ends


def spelling_forms(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The usual spelling of each word in the texts of ``docs``.

    Covers words of ``min_length`` letters and ``min_count`` occurrences. Words
    are near if one letter is replaced, added or missing. A word's form is its
    most frequent near word (of equals the first by code point), if that is at
    least twice as frequent; its root is where following forms ends. Returns
    word, form (or null), root (the word itself without form), n, n_near and
    form_n (or null). Null texts have no words.
    """
    checkpoint_root(docs.sparkSession)
    counted = word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    # a word's place orders by frequency, so the best near word is that of the smallest place
    words = global_rank(counted, [F.col("n").desc(), F.col("word")], "place").checkpoint()
    near = words.join(near_words(words), "place", "left")
    named = lambda place, word: words.select(F.col("place").alias(place), F.col("word").alias(word))
    usual = F.col("form_n") >= 2 * F.col("n")
    found = (near.join(words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n")),
                       "best", "left")
             .select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     *[F.when(usual, F.col(c)).alias(c) for c in ("best", "form", "form_n")]).checkpoint())
    ends = chain_ends(found.filter("best is not null").select("place", F.col("best").alias("form")))
    roots = ends.join(named("root", "name"), "root").select("place", "name")
    return found.join(roots, "place", "left").select(
        "word", "form", F.coalesce("name", "word").alias("root"), "n", "n_near", "form_n")
