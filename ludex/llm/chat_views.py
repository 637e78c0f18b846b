"""Chat formatting by perspective: one dialogue, rendered once for each speaker.

For every participant the whole dialogue is written with that speaker as the
assistant and everyone else as a named user; only the assistant's words and
the end mark after them are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import store_once

START, END = "<|im_start|>", "<|im_end|>"
#: Turns in a chunk, as a power of two.
CHUNK_BITS = 6


def user_name(speaker: Column) -> Column:
    """The speaker's name for a header. Names that could break it are written
    in percent codes, so different speakers never share a name."""
    coded = F.replace(F.url_encode(speaker), F.lit("+"), F.lit("%20"))
    return F.when(speaker.rlike(r"[\s<|>%]"), coded).otherwise(speaker)


def chunked_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, speaker, text) in order, as arrays of at most
    2^CHUNK_BITS: conv_id, chunk, turns. Chunk numbers rise through a dialogue.

    All turns are sorted together and cut by their place, so a very long
    dialogue, or one turn repeated very often, is spread over many tasks.
    """
    order = ["conv_id", "turn", "_tie", "_row"]
    numbered = store_once(turns.withColumn("_tie", F.xxhash64("speaker", "text")).withColumn("_row", F.monotonically_increasing_id()))
    placed = store_once(numbered.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("place", F.monotonically_increasing_id()))
    return placed.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns"))


def perspective_dialogues(turns: DataFrame, context_roles: tuple[str, ...] = ("system",)) -> DataFrame:
    """Every dialogue as each of its participants sees it, with loss masks.

    ``turns`` has conv_id, turn, role and text; ``role`` names the speaker.
    Returns conv_id, perspective, chunk, text and trained: the rendered
    dialogue of a (conv_id, perspective) is the text of its chunks, joined in
    the order of chunk. The loss covers the spans in ``trained`` (start and
    length in characters of the chunk's text) and nothing else.

    Speakers in ``context_roles`` set the scene: their turns keep their role,
    are never trained on, and get no perspective of their own. A null speaker
    is the participant ``unknown``; a null turn number sorts first; a null
    text is empty; rows without a conv_id belong to no dialogue and are left
    out; repeated rows are repeated turns and stay, and turns with one number
    follow each other in a fixed order. Markers inside a text are broken up
    with a zero-width space, so no text can open or close a turn.
    """
    marker = r"<\|(im_start|im_end)\|>"
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit("unknown")).alias("speaker"),
        F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), marker, "<​|$1|>").alias("text"))
    chunks = chunked_turns(said)
    people = (chunks.select("conv_id", F.explode(F.array_distinct("turns.speaker")).alias("perspective"))
              .filter(~F.col("perspective").isin(*context_roles)).distinct())

    def rendered(turn: Column) -> Column:
        speaker = turn["speaker"]
        own, context = speaker == F.col("perspective"), speaker.isin(*context_roles)
        role = F.when(context, speaker).when(own, "assistant").otherwise(F.concat(F.lit("user name="), user_name(speaker)))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
                        F.concat(turn["text"], F.lit(END + "\n")).alias("body"), own.alias("own"))

    def extended(state: Column, turn: Column) -> Column:
        start, length = state["end"] + F.length(turn["header"]), F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length).alias("end"),
                        F.when(turn["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return (chunks.join(people, "conv_id")
            .select("conv_id", "perspective", "chunk", F.transform("turns", rendered).alias("parts"))
            .select("conv_id", "perspective", "chunk",
                    F.array_join(F.transform("parts", lambda part: F.concat(part["header"], part["body"])), "").alias("text"),
                    F.aggregate("parts", none, extended)["spans"].alias("trained")))
