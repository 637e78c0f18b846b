"""Reference SQL fragments (DuckDB dialect) shared by the plans' own checks.

Each plan module states what its job returns as one SQL text over the
source tables registered as views; the fragments below are the common
preamble: one row per review, the rating rule, one row per game.
"""

# One row per review_id (re-delivered copies are identical rows).
REVIEWS_CTE = "reviews AS (SELECT DISTINCT * FROM recommendations)"

# Explicit rating when given, else least(10, hours/10) x 1.5 (thumbs-up) or 0.5.
RATING_EXPR = (
    "COALESCE(rating, CASE WHEN hours IS NULL OR is_recommended IS NULL THEN NULL "
    "ELSE least(10.0, hours / 10.0) * CASE WHEN is_recommended THEN 1.5 ELSE 0.5 END END)"
)

RATED_CTE = (
    f"{REVIEWS_CTE}, rated AS (SELECT review_id, user_id, app_id, received_at, "
    f"{RATING_EXPR} AS rating FROM reviews WHERE {RATING_EXPR} IS NOT NULL)"
)

CATALOGUE_CTE = "catalogue AS (SELECT DISTINCT * FROM games)"
