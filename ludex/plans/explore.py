"""Exploration jobs: sparsity, value counts, histograms, platform shares,
box plots, recommendation rates, column profiles and table counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators import profile
from ludex.operators import ratings as rt
from ludex.operators.ranking import top_n
from ludex.plans.catalog import ENRICHED_CTE, enriched_catalogue
from ludex.plans.common_sql import CATALOGUE_CTE, RATED_CTE, RATING_EXPR, REVIEWS_CTE
from ludex.schemas import GAMES
from ludex.sources import tables


def sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - reviews / (distinct users x distinct games)."""
    r = tables.reviews(spark, data_dir, ["user_id", "app_id"])
    agg = r.agg(F.countDistinct("user_id").alias("users"),
                F.countDistinct("app_id").alias("games"),
                F.count(F.lit(1)).alias("interactions"))
    return agg.select("users", "games", "interactions",
                      F.when(F.col("interactions") > 0,
                             F.lit(1.0) - F.col("interactions")
                             / (F.col("users") * F.col("games"))).alias("sparsity"))


SPARSITY_SQL = f"""
WITH {REVIEWS_CTE}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT app_id) AS games, count(*) AS interactions,
       CASE WHEN count(*) > 0 THEN 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT app_id)) END AS sparsity
FROM reviews
"""


def sparsity_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sparsity from HyperLogLog++ distinct estimates (one pass, no
    distinct shuffle), the interaction count exact."""
    r = tables.reviews(spark, data_dir, ["user_id", "app_id"])
    agg = r.agg(F.approx_count_distinct("user_id", rsd).alias("users_est"),
                F.approx_count_distinct("app_id", rsd).alias("games_est"),
                F.count(F.lit(1)).alias("interactions"))
    return agg.select("users_est", "games_est", "interactions",
                      F.when(F.col("interactions") > 0,
                             F.lit(1.0) - F.col("interactions")
                             / (F.col("users_est") * F.col("games_est"))).alias("sparsity_est"))


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue games per release year (unparseable dates as null year)."""
    g = tables.games(spark, data_dir, ["date_release"])
    d = F.trim(F.col("date_release"))
    valid = d.rlike(r"^\d{4}-\d{2}-\d{2}$")
    year = F.when(valid, F.year(F.try_to_timestamp(d, F.lit("yyyy-MM-dd")))).cast("int")
    return (g.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("games"))
            .orderBy(F.col("year").asc_nulls_last()))


RELEASE_YEAR_COUNTS_SQL = """
WITH catalogue AS (SELECT DISTINCT * FROM games)
SELECT CAST(year(try_strptime(trim(date_release), '%Y-%m-%d')) AS INTEGER) AS year, count(*) AS games
FROM catalogue GROUP BY 1
"""


def recommend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per thumbs-up value (null included) and their share."""
    r = tables.reviews(spark, data_dir, ["is_recommended"])
    counts = r.groupBy("is_recommended").agg(F.count(F.lit(1)).alias("reviews"))
    # the window runs over the (at most three) grouped rows only
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select("is_recommended", "reviews", (F.col("reviews") / total).alias("share"))


RECOMMEND_SHARE_SQL = f"""
WITH {REVIEWS_CTE}
SELECT is_recommended, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM reviews GROUP BY is_recommended
"""


def tag_frequency(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most used tags of the enriched catalogue."""
    tags = enriched_catalogue(spark, data_dir).select(F.explode("tags").alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("games"))
    ranked = top_n(counts, [F.col("games").desc(), F.col("tag").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "tag", "games")


TAG_FREQUENCY_SQL = f"""
WITH {ENRICHED_CTE},
counts AS (SELECT tag, count(*) AS games FROM (SELECT unnest(tags) AS tag FROM enriched) GROUP BY tag)
SELECT CAST(rank AS INTEGER) AS rank, tag, games FROM (
  SELECT *, row_number() OVER (ORDER BY games DESC, tag) AS rank FROM counts) WHERE rank <= {20}
"""


def hist_positive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(spark, tables.games(spark, data_dir, ["positive_ratio"]),
                             "positive_ratio", 20)


def hist_desc_length(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_catalogue(spark, data_dir)
    return profile.histogram(spark, enriched.select(F.length("description").alias("len")),
                             "len", 50)


def hist_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(spark, tables.reviews(spark, data_dir, ["hours"]), "hours", 50)


def hist_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(spark, tables.players(spark, data_dir, ["products"]), "products", 50)


def hist_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(spark, tables.players(spark, data_dir, ["reviews"]), "reviews", 20)


def hist_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rt.with_rating(tables.reviews(spark, data_dir, ["rating", "hours", "is_recommended"]))
    return profile.histogram(spark, r, "rating", 20)


def histogram_sql(values_sql: str, bins: int) -> str:
    """Reference SQL: equal-width bins over [min, max] with empty bins."""
    return f"""
WITH vals AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM vals),
binned AS (SELECT CASE WHEN hi > lo THEN CAST(least(floor((x - lo) / (hi - lo) * {bins}), {bins - 1}) AS INTEGER)
                       ELSE 0 END AS bin FROM vals, rng),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * (hi - lo) / {bins} AS lower,
       lo + (b.range + 1) * (hi - lo) / {bins} AS upper, coalesce(c, 0) AS count
FROM range({bins}) b, rng LEFT JOIN counts ON counts.bin = b.range
WHERE lo IS NOT NULL
"""


HIST_POSITIVE_RATIO_SQL = histogram_sql("SELECT DISTINCT app_id, positive_ratio AS x FROM games", 20)
HIST_DESC_LENGTH_SQL = histogram_sql(
    f"WITH {ENRICHED_CTE} SELECT length(description) AS x FROM enriched", 50)
HIST_HOURS_SQL = histogram_sql(f"WITH {REVIEWS_CTE} SELECT hours AS x FROM reviews", 50)
HIST_PRODUCTS_SQL = histogram_sql("SELECT products AS x FROM players", 50)
HIST_REVIEWS_SQL = histogram_sql("SELECT reviews AS x FROM players", 20)
HIST_RATINGS_SQL = histogram_sql(f"WITH {REVIEWS_CTE} SELECT {RATING_EXPR} AS x FROM reviews", 20)


def platform_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per desktop platform flag and their share of the catalogue."""
    g = tables.games(spark, data_dir, ["win", "mac", "linux"])
    sums = g.agg(F.count(F.lit(1)).alias("total"),
                 *[F.sum(F.when(F.col(p) == 1, 1).otherwise(0)).alias(p)
                   for p in ("win", "mac", "linux")])
    long = sums.select("total", F.explode(F.array(
        *[F.struct(F.lit(p).alias("platform"), F.col(p).alias("games"))
          for p in ("win", "mac", "linux")])).alias("s"))
    return long.select(F.col("s.platform").alias("platform"),
                       F.col("s.games").cast("long").alias("games"),
                       (F.col("s.games") / F.col("total")).alias("share"))


PLATFORM_SUPPORT_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT 'win' AS platform, CAST(count(*) FILTER (WHERE win = 1) AS BIGINT) AS games, count(*) FILTER (WHERE win = 1) / count(*) AS share FROM catalogue
UNION ALL SELECT 'mac', CAST(count(*) FILTER (WHERE mac = 1) AS BIGINT), count(*) FILTER (WHERE mac = 1) / count(*) FROM catalogue
UNION ALL SELECT 'linux', CAST(count(*) FILTER (WHERE linux = 1) AS BIGINT), count(*) FILTER (WHERE linux = 1) / count(*) FROM catalogue
"""


def hours_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of hours by thumbs-up value."""
    r = tables.reviews(spark, data_dir, ["is_recommended", "hours"]).filter(
        F.col("is_recommended").isNotNull())
    return profile.exact_quartiles(r, "is_recommended", "hours")


HOURS_BOXPLOT_SQL = f"""
WITH {REVIEWS_CTE},
vals AS (SELECT is_recommended, hours FROM reviews WHERE is_recommended IS NOT NULL AND hours IS NOT NULL),
q AS (SELECT is_recommended, count(*) AS n, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median,
             quantile_cont(hours, 0.75) AS q3 FROM vals GROUP BY is_recommended)
SELECT q.is_recommended, n, q1, median, q3, q3 - q1 AS iqr,
       min(hours) FILTER (WHERE hours >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(hours) FILTER (WHERE hours <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE hours < q1 - 1.5 * (q3 - q1) OR hours > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN vals v ON v.is_recommended = q.is_recommended
GROUP BY q.is_recommended, n, q1, median, q3
"""


def hours_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hours percentiles per thumbs-up value (rank error far
    below 1% of n)."""
    r = tables.reviews(spark, data_dir, ["is_recommended", "hours"]).filter(
        F.col("is_recommended").isNotNull())
    return profile.approx_quantiles(r, "is_recommended", "hours",
                                    [0.25, 0.5, 0.75, 0.9, 0.99],
                                    ["p25", "p50", "p75", "p90", "p99"])


def recommend_rate_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thumbs-up rate per store rating category, with a 95% half-width.

    Reviews are first reduced to per-game (count, thumbs-up) sums, so the
    join with the catalogue sees one row per game instead of every review
    (a game holding a large share of reviews no longer skews the join).
    """
    r = tables.reviews(spark, data_dir, ["app_id", "is_recommended"]).filter(
        F.col("is_recommended").isNotNull())
    per_game = r.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.col("is_recommended").cast("long")).alias("up"))
    g = tables.games(spark, data_dir, ["rating"])
    joined = per_game.join(g, "app_id")
    agg = joined.groupBy(F.col("rating").alias("store_rating")).agg(
        F.sum("c").alias("reviews"), F.sum("up").alias("up"))
    n = F.col("reviews").cast("double")
    p = F.col("up") / n
    # sample variance of 0/1 values from their sums: (up - n p^2) / (n - 1)
    var = (F.col("up") - n * p * p) / (n - F.lit(1.0))
    return agg.select("store_rating", F.col("reviews").cast("long").alias("reviews"),
                      p.alias("recommended_rate"),
                      F.when(n >= 2, F.lit(1.96) * F.sqrt(F.greatest(var, F.lit(0.0))) / F.sqrt(n))
                      .alias("ci_half"))


RECOMMEND_RATE_BY_RATING_SQL = f"""
WITH {REVIEWS_CTE}, {CATALOGUE_CTE}
SELECT c.rating AS store_rating, count(*) AS reviews,
       avg(CASE WHEN is_recommended THEN 1.0 ELSE 0.0 END) AS recommended_rate,
       CASE WHEN count(*) >= 2 THEN 1.96 * stddev_samp(CASE WHEN is_recommended THEN 1.0 ELSE 0.0 END) / sqrt(count(*)) END AS ci_half
FROM reviews r JOIN catalogue c ON c.app_id = r.app_id
WHERE r.is_recommended IS NOT NULL
GROUP BY c.rating
"""

NUMERIC_TYPES = ("int", "bigint", "double")


def profile_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue column: counts, nulls, distinct values, most
    frequent value and (numeric columns) mean, std, min, max."""
    g = tables.read_table(spark, data_dir, "games")
    types = {f.name: f.dataType.simpleString() for f in GAMES.fields}
    cols = [f.name for f in GAMES.fields]
    melted = g.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("m")).select("m.*")
    freq = melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = freq.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    # most frequent value by aggregates only (a window per column would put
    # every distinct value of a column into one task): the highest count,
    # then the smallest value having it
    values = freq.filter(F.col("value").isNotNull())
    best = values.groupBy("column_name").agg(F.max("c").alias("top_freq"))
    top = (values.join(best, "column_name").filter(F.col("c") == F.col("top_freq"))
           .groupBy("column_name", "top_freq").agg(F.min("value").alias("top")))
    stats = g.agg(*[e for c in cols if types[c] in NUMERIC_TYPES for e in (
        F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
        F.min(F.col(c).cast("double")).alias(f"{c}__min"),
        F.max(F.col(c).cast("double")).alias(f"{c}__max"))])
    numeric = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"))
        for c in cols if types[c] in NUMERIC_TYPES])).alias("s")).select("s.*")
    doubles = [c for c in cols if types[c] == "double"]
    return (counts.join(top, "column_name", "left").join(numeric, "column_name", "left")
            .select("column_name", F.col("non_null").cast("long").alias("non_null"),
                    F.col("nulls").cast("long").alias("nulls"),
                    F.col("distinct_values").cast("long").alias("distinct_values"),
                    F.when(~F.col("column_name").isin(*doubles), F.col("top")).alias("top"),
                    F.col("top_freq").cast("long").alias("top_freq"),
                    "mean", "std", "min", "max"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct first-column keys of each source table as stored."""
    keyed = [("games", "app_id"), ("players", "user_id"), ("recommendations", "review_id"),
             ("game_metadata", "app_id"), ("feed_posts", "post_id")]
    parts = [tables.read_table(spark, data_dir, t, [k]).agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct(k).alias("distinct_keys")) for t, k in keyed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'games' AS table_name, count(*) AS rows, count(DISTINCT app_id) AS distinct_keys FROM games
UNION ALL SELECT 'players', count(*), count(DISTINCT user_id) FROM players
UNION ALL SELECT 'recommendations', count(*), count(DISTINCT review_id) FROM recommendations
UNION ALL SELECT 'game_metadata', count(*), count(DISTINCT app_id) FROM game_metadata
UNION ALL SELECT 'feed_posts', count(*), count(DISTINCT post_id) FROM feed_posts
"""


def review_game_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review of a catalogued game with the game's rating category and
    price."""
    r = tables.reviews(spark, data_dir, ["app_id", "is_recommended", "hours"])
    g = tables.games(spark, data_dir, ["rating", "price_final"])
    return r.join(g, "app_id").select("review_id", "app_id",
                                      F.col("rating").alias("store_rating"),
                                      "price_final", "is_recommended", "hours")


REVIEW_GAME_JOIN_SQL = f"""
WITH {REVIEWS_CTE}, {CATALOGUE_CTE}
SELECT r.review_id, r.app_id, c.rating AS store_rating, c.price_final, r.is_recommended, r.hours
FROM reviews r JOIN catalogue c ON c.app_id = r.app_id
"""


def utc_text(moment: str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(moment))).cast("string")


def display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of catalogued games with title, comma-joined tags and a
    readable posting time (UTC)."""
    r = tables.reviews(spark, data_dir, ["app_id", "posted_at"])
    e = enriched_catalogue(spark, data_dir).select("app_id", "title", "tags")
    return r.join(e, "app_id").select(
        "review_id", "app_id", "title", F.array_join("tags", ", ").alias("tags_str"),
        utc_text("posted_at").alias("posted"))


DISPLAY_ROWS_SQL = f"""
WITH {REVIEWS_CTE}, {ENRICHED_CTE}
SELECT r.review_id, r.app_id, e.title, array_to_string(e.tags, ', ') AS tags_str,
       strftime(r.posted_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS posted
FROM reviews r JOIN enriched e ON e.app_id = r.app_id
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's latest rating per game and the pair's review count."""
    from ludex.plans.popularity import load_rated
    return rt.user_history(load_rated(spark, data_dir))


USER_HISTORY_SQL = f"""
WITH {RATED_CTE}
SELECT user_id, app_id, arg_max(rating, (received_at, review_id)) AS rating, count(*) AS reviews
FROM rated GROUP BY user_id, app_id
"""


def user_history_games(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per reviewing player: review count and the titles of the first n
    catalogued games reviewed (smallest app_id first)."""
    r = tables.reviews(spark, data_dir, ["user_id", "app_id"])
    counts = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("history_count"))
    pairs = r.select("user_id", "app_id").distinct()
    titled = pairs.join(tables.games(spark, data_dir, ["title"]), "app_id")
    w = Window.partitionBy("user_id").orderBy("app_id")
    first = titled.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n)
    lists = first.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("app_id", "title"))).alias("s"))
    return (counts.join(lists, "user_id", "left")
            .select("user_id", F.col("history_count").cast("long").alias("history_count"),
                    F.coalesce(F.transform("s", lambda x: x["title"]),
                               F.array().cast("array<string>")).alias("titles")))


USER_HISTORY_GAMES_SQL = f"""
WITH {REVIEWS_CTE}, {CATALOGUE_CTE},
counts AS (SELECT user_id, count(*) AS history_count FROM reviews GROUP BY user_id),
pairs AS (SELECT DISTINCT r.user_id, r.app_id, c.title FROM reviews r JOIN catalogue c ON c.app_id = r.app_id),
firsts AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY app_id) <= 5),
lists AS (SELECT user_id, list(title ORDER BY app_id) AS titles FROM firsts GROUP BY user_id)
SELECT c.user_id, c.history_count, coalesce(l.titles, []::VARCHAR[]) AS titles
FROM counts c LEFT JOIN lists l ON l.user_id = c.user_id
"""


def explore_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration report as one long table (section, item, metric,
    value), stored: table counts, catalogue profile, sparsity, histograms,
    platform shares, hours box plot and thumbs-up rates by store rating."""
    from ludex.session import new_work_dir
    from ludex.sources import sinks

    def long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"),
                         F.col(item).cast("string").alias("item"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in metrics])).alias("x")
                         ).select("section", "item", "x.metric", "x.value")

    parts = [
        long(table_counts(spark, data_dir), "table_counts", "table_name", ["rows", "distinct_keys"]),
        long(profile_games(spark, data_dir), "profile_games", "column_name",
             ["non_null", "nulls", "distinct_values", "top_freq", "mean", "std", "min", "max"]),
        long(sparsity(spark, data_dir).withColumn("k", F.lit("all")), "sparsity", "k",
             ["users", "games", "interactions", "sparsity"]),
        long(release_year_counts(spark, data_dir), "release_year_counts", "year", ["games"]),
        long(recommend_share(spark, data_dir), "recommend_share", "is_recommended",
             ["reviews", "share"]),
        long(tag_frequency(spark, data_dir), "tag_frequency", "tag", ["rank", "games"]),
        long(platform_support(spark, data_dir), "platform_support", "platform", ["games", "share"]),
        long(hours_boxplot(spark, data_dir), "hours_boxplot", "is_recommended",
             ["n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers"]),
        long(recommend_rate_by_rating(spark, data_dir), "recommend_rate_by_rating", "store_rating",
             ["reviews", "recommended_rate", "ci_half"]),
    ]
    for name, fn in (("hist_positive_ratio", hist_positive_ratio), ("hist_desc_length", hist_desc_length),
                     ("hist_hours", hist_hours), ("hist_products", hist_products),
                     ("hist_reviews", hist_reviews), ("hist_ratings", hist_ratings)):
        parts.append(long(fn(spark, data_dir), name, "bin", ["lower", "upper", "count"]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return sinks.write_parquet(report, new_work_dir(spark, "exploration_report"))
