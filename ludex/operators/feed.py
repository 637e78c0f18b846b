"""The ingest feed: post bodies -> records by kind -> validated, typed rows,
and the "current state" views built from base tables plus feed versions.

Bodies are parsed once into Spark's VARIANT type, so records of any shape
(ids as numbers or numeric strings, hours as text, non-object elements)
are inspected with built-in expressions, JVM-side, without Python. A
post's records depend only on its body, so parsing is a narrow
(per-row) step; only the "last version wins" views aggregate, by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.json_text import whole_json
from ludex.functions.rating import implicit_rating
from ludex.functions.tags import normalize_tags

KINDS = ("recommendations", "users", "games", "metadata")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
ID_TEXT = r"^\s*[+-]?\d+\s*$"


def _kind_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(kind: Column) -> Column:
    cond = F.lit(False)
    for p in NUMERIC_PREFIXES:
        cond = cond | kind.startswith(p)
    return cond


def parsed_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``body_v``: the body as VARIANT when it is a JSON object,
    else null (cut-off text, arrays, scalars, empty text)."""
    v = whole_json(F.col("body"))
    return posts.withColumn(
        "body_v", F.when(_kind_of(v).startswith("OBJECT"), v))


def records(posts: DataFrame, kinds=KINDS) -> DataFrame:
    """One row per element of a known kind's array: post_id, received_at,
    kind, pos (0-based), rec (VARIANT). Non-array values yield nothing."""
    p = parsed_posts(posts)
    per_kind = F.array(*[F.struct(F.lit(k).alias("kind"),
                                  F.try_variant_get("body_v", f"$.{k}", "array<variant>").alias("items"))
                         for k in kinds])
    return (p.select("post_id", "received_at", F.explode(per_kind).alias("k"))
            .select("post_id", "received_at", F.col("k.kind").alias("kind"),
                    F.posexplode_outer("k.items").alias("pos", "rec"))
            .filter(F.col("pos").isNotNull()))


def valid_id(rec: Column, field: str) -> Column:
    """A JSON integer, a JSON number truncated toward zero, or a string of
    an optional sign and digits with surrounding blanks; else null."""
    v = F.try_variant_get(rec, f"$.{field}", "variant")
    kind = _kind_of(v)
    text = F.try_variant_get(rec, f"$.{field}", "string")
    from_text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return (F.when(_is_numeric(kind), F.try_variant_get(rec, f"$.{field}", "bigint"))
            .when((kind == "STRING") & text.rlike(ID_TEXT),
                  F.regexp_replace(from_text, r"^\+", "").try_cast("bigint")))


def integer_field(rec: Column, field: str) -> Column:
    """The field when it is a JSON integer, else null."""
    v = F.try_variant_get(rec, f"$.{field}", "variant")
    kind = _kind_of(v)
    cond = F.lit(False)
    for t in INTEGER_TYPES:
        cond = cond | (kind == t)
    return F.when(cond, F.try_variant_get(rec, f"$.{field}", "bigint"))


def number_field(rec: Column, field: str, allow_text: bool = False) -> Column:
    """The field as double when it is a JSON number (or numeric text)."""
    v = F.try_variant_get(rec, f"$.{field}", "variant")
    kind = _kind_of(v)
    out = F.when(_is_numeric(kind), F.try_variant_get(rec, f"$.{field}", "double"))
    if allow_text:
        text = F.regexp_replace(F.try_variant_get(rec, f"$.{field}", "string"), r"^\s+|\s+$", "")
        out = out.when((kind == "STRING") & text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return out


def validate_reviews(recs: DataFrame) -> DataFrame:
    """Review records with ``reason`` (null when accepted) and typed
    columns user_id, app_id, rating, event_time."""
    rec = F.col("rec")
    is_obj = _kind_of(rec).startswith("OBJECT")
    uid, aid = valid_id(rec, "user_id"), valid_id(rec, "app_id")
    flag_v = F.try_variant_get(rec, "$.is_recommended", "variant")
    flag_kind = _kind_of(flag_v)
    flag_true = (flag_kind == "BOOLEAN") & F.coalesce(
        F.try_variant_get(rec, "$.is_recommended", "boolean"), F.lit(False))
    hours = number_field(rec, "hours", allow_text=True)
    flag_present = flag_v.isNotNull() & (flag_kind != "VOID")
    derived = F.when(flag_present & hours.isNotNull(), implicit_rating(hours, flag_true))
    rating = F.coalesce(number_field(rec, "rating"), derived, F.lit(5.0))
    ts_text = F.try_variant_get(rec, "$.timestamp", "string")
    # times come without a zone and mean UTC, whatever the session's zone is
    event_time = F.coalesce(F.try_to_timestamp(F.concat(ts_text, F.lit("Z"))), F.try_to_timestamp(ts_text))
    reason = (F.when(~is_obj, F.lit("not an object"))
              .when(uid.isNull(), F.lit("invalid user_id"))
              .when(aid.isNull(), F.lit("invalid app_id")))
    return recs.select("post_id", "received_at", "pos", "rec",
                       uid.alias("user_id"), aid.alias("app_id"),
                       rating.alias("rating"), event_time.alias("event_time"),
                       reason.alias("reason"))


def quarantine(posts: DataFrame, checked: DataFrame) -> DataFrame:
    """Unparseable bodies and rejected review records, with a reason."""
    bad_bodies = (parsed_posts(posts).filter(F.col("body_v").isNull())
                  .select("post_id", F.lit(None).cast("int").alias("pos"),
                          F.lit("body is not a JSON object").alias("reason"),
                          F.col("body").alias("payload")))
    bad_records = (checked.filter(F.col("reason").isNotNull())
                   .select("post_id", "pos", "reason", F.to_json("rec").alias("payload")))
    return bad_bodies.unionByName(bad_records)


def quarantine_counts(posts: DataFrame) -> DataFrame:
    """How many bodies and records are unusable, by UTC day of arrival, kind
    and reason; each counts once, under the first reason that applies."""
    body = _kind_of(whole_json(F.col("body")))
    bodies = posts.select("received_at", F.lit("body").alias("kind"), (
        F.when(body.isNull(), "unparseable")
        .when(~body.startswith("OBJECT") | (body == "OBJECT<>"), "invalid_format")).alias("reason"))
    rec, kind = F.col("rec"), F.col("kind")
    bad_records = records(posts).select("received_at", "kind", (
        F.when(~F.coalesce(_kind_of(rec).startswith("OBJECT"), F.lit(False)), "not_object")
        .when(kind.isin("recommendations", "users") & valid_id(rec, "user_id").isNull(), "bad_user_id")
        .when((kind != "users") & valid_id(rec, "app_id").isNull(), "bad_app_id")).alias("reason"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return (bodies.unionByName(bad_records).filter("reason is not null")
            .groupBy(day.alias("day"), "kind", "reason").agg(F.count("*").alias("quarantined")))


def arrival_key(order: int) -> Column:
    """Version order: base rows (0) before feed records (1), feed records by
    post arrival (received_at, post_id) then array position."""
    if order == 0:
        return F.struct(F.lit(0).alias("o"), F.lit(None).cast("timestamp").alias("t"),
                        F.lit(None).cast("long").alias("p"), F.lit(None).cast("int").alias("i"))
    return F.struct(F.lit(1).alias("o"), F.col("received_at").alias("t"),
                    F.col("post_id").alias("p"), F.col("pos").alias("i"))


def latest_versions(base: DataFrame, feed: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key the last version (feed after base, later arrival wins whole),
    plus ``origin``: 'base' when only the base row exists, else 'feed'."""
    b = base.select(key, *cols, arrival_key(0).alias("_v"))
    f = feed.select(key, *cols, arrival_key(1).alias("_v"))
    last = F.max_by(F.struct(*cols), F.col("_v"))
    return (b.unionByName(f).groupBy(key)
            .agg(last.alias("_x"), F.max(F.col("_v.o")).alias("_o"))
            .select(key, *[F.col(f"_x.{c}").alias(c) for c in cols],
                    F.when(F.col("_o") == 1, F.lit("feed")).otherwise(F.lit("base")).alias("origin")))


def feed_users(recs: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return (recs.filter(F.col("kind") == "users")
            .select("post_id", "received_at", "pos", valid_id(rec, "user_id").alias("user_id"),
                    integer_field(rec, "products").alias("products"),
                    integer_field(rec, "reviews").alias("reviews"))
            .filter(F.col("user_id").isNotNull()))


def feed_games(recs: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return (recs.filter(F.col("kind") == "games")
            .select("post_id", "received_at", "pos", valid_id(rec, "app_id").alias("app_id"),
                    F.try_variant_get(rec, "$.title", "string").alias("title"))
            .filter(F.col("app_id").isNotNull()))


def feed_metadata(recs: DataFrame) -> DataFrame:
    """Metadata records: description and tags (an array value is taken
    whole; text goes through the tag-normalization rule)."""
    rec = F.col("rec")
    tags_v = F.try_variant_get(rec, "$.tags", "variant")
    as_array = F.try_variant_get(rec, "$.tags", "array<string>")
    as_text = F.try_variant_get(rec, "$.tags", "string")
    tags = (F.when(_kind_of(tags_v).startswith("ARRAY"), as_array)
            .when(_kind_of(tags_v) == "STRING", normalize_tags(as_text))
            .otherwise(F.array().cast("array<string>")))
    return (recs.filter(F.col("kind") == "metadata")
            .select("post_id", "received_at", "pos", valid_id(rec, "app_id").alias("app_id"),
                    F.try_variant_get(rec, "$.description", "string").alias("description"),
                    tags.alias("tags"))
            .filter(F.col("app_id").isNotNull()))
