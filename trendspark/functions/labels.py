"""Label rules: view, sentiment and publish-time buckets, and tiers.

Each threshold takes the higher label.  The accepted-value lists are used by
the label checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten markets a category dimension may hold.
ACCEPTED_COUNTRIES = ["CA", "DE", "FR", "GB", "IN", "JP", "KR", "MX", "RU", "US"]

# View buckets, from the top.
VIEW_LABELS = [
    "Viral (10M+)",
    "Very High (5M-10M)",
    "High (1M-5M)",
    "Medium (100K-1M)",
    "Low (<100K)",
]
SENTIMENT_LABELS = ["Excellent", "Good", "Average", "Poor"]
TIME_OF_DAY_LABELS = ["Morning", "Afternoon", "Evening", "Night"]
CHANNEL_TIERS = ["Top Tier", "High Performer", "Mid Performer", "Growing"]
CATEGORY_TIERS = ["High Performing", "Medium Performing", "Standard"]
CHANNEL_SIZE_TIERS = ["Mega", "Large", "Medium", "Small", "Micro"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _steps(value: Column, steps: list[tuple[float, str]], rest: str) -> Column:
    expr = None
    for bound, label in steps:
        expr = (F.when if expr is None else expr.when)(value >= bound, label)
    return expr.otherwise(rest)


def view_category(views: str | Column) -> Column:
    v = _col(views)
    return _steps(
        v,
        [(1e7, VIEW_LABELS[0]), (5e6, VIEW_LABELS[1]), (1e6, VIEW_LABELS[2]), (1e5, VIEW_LABELS[3])],
        VIEW_LABELS[4],
    )


def sentiment_category(like_ratio: str | Column) -> Column:
    """Excellent / Good / Average from the like ratio; NULL is Poor."""
    r = _col(like_ratio)
    return _steps(r, [(0.95, "Excellent"), (0.85, "Good"), (0.70, "Average")], "Poor")


def time_of_day(hour: str | Column) -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-23, otherwise (NULL too) Night."""
    h = _col(hour)
    return (
        F.when(h.between(6, 11), "Morning")
        .when(h.between(12, 17), "Afternoon")
        .when(h.between(18, 23), "Evening")
        .otherwise("Night")
    )


def channel_tier(avg_views: str | Column) -> Column:
    v = _col(avg_views)
    return _steps(
        v, [(5e6, "Top Tier"), (1e6, "High Performer"), (1e5, "Mid Performer")], "Growing"
    )


def category_tier(avg_views: str | Column) -> Column:
    v = _col(avg_views)
    return _steps(v, [(5e6, "High Performing"), (1e6, "Medium Performing")], "Standard")


def channel_size_tier(total_views: str | Column) -> Column:
    v = _col(total_views)
    return _steps(v, [(1e8, "Mega"), (5e7, "Large"), (1e7, "Medium"), (1e6, "Small")], "Micro")
