"""Column expressions for the implicit rating of a review."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Play time is capped at 100 hours (10 after scaling); thumbs-up and
# thumbs-down weight the capped value by these factors.
HOURS_SCALE = 10.0
HOURS_CAP = 10.0
UP_FACTOR = 1.5
DOWN_FACTOR = 0.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def implicit_rating(hours="hours", is_recommended="is_recommended") -> Column:
    """least(10, hours/10) x (1.5 if thumbs-up else 0.5); null when either
    input is null (``least`` alone would skip a null and return the cap)."""
    h, rec = _col(hours), _col(is_recommended)
    factor = F.when(rec, F.lit(UP_FACTOR)).when(~rec, F.lit(DOWN_FACTOR))
    return F.when(h.isNotNull(),
                  F.least(F.lit(HOURS_CAP), h / F.lit(HOURS_SCALE)) * factor)


def review_rating(rating="rating", hours="hours",
                  is_recommended="is_recommended") -> Column:
    """The explicit rating when given, else the implicit one."""
    return F.coalesce(_col(rating).cast("double"),
                      implicit_rating(hours, is_recommended))


def clip(c, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], keeping null as null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def rank_score(c, digits: int = 9) -> Column:
    """Scores are compared after rounding so that summation order in
    different engines cannot flip ties."""
    return F.round(_col(c), digits)
