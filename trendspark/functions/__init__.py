"""Column expressions shared by the operators."""

from trendspark.functions.keys import surrogate_key
from trendspark.functions.labels import (
    ACCEPTED_COUNTRIES,
    CATEGORY_TIERS,
    CHANNEL_SIZE_TIERS,
    CHANNEL_TIERS,
    SENTIMENT_LABELS,
    TIME_OF_DAY_LABELS,
    VIEW_LABELS,
    category_tier,
    channel_size_tier,
    channel_tier,
    sentiment_category,
    time_of_day,
    view_category,
)

__all__ = [
    "ACCEPTED_COUNTRIES",
    "CATEGORY_TIERS",
    "CHANNEL_SIZE_TIERS",
    "CHANNEL_TIERS",
    "SENTIMENT_LABELS",
    "TIME_OF_DAY_LABELS",
    "VIEW_LABELS",
    "category_tier",
    "channel_size_tier",
    "channel_tier",
    "sentiment_category",
    "surrogate_key",
    "time_of_day",
    "view_category",
]
