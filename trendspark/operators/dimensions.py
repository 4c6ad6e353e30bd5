"""Channel and category dimensions over the enriched trending rows.

Aggregates run over trending rows, so a video that trends five days adds its
views five times.  Distinct counts are exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.keys import surrogate_key
from trendspark.functions.labels import category_tier, channel_tier
from trendspark.functions.stats import exact_percentiles, null_safe_join, with_modes
from trendspark.operators.fact import ts_literal

# Columns of a channel profile (the dimension without its run time).
CHANNEL_PROFILE_COLUMNS = [
    "channel_key", "channel_title", "total_videos", "total_trending_days",
    "countries_reached", "categories_used", "total_views", "avg_views",
    "max_views", "total_likes", "avg_likes", "total_dislikes", "avg_dislikes",
    "total_comments", "avg_comments", "avg_engagement_rate", "avg_like_ratio",
    "avg_like_rate", "avg_comment_rate", "avg_days_to_trend", "min_days_to_trend",
    "avg_title_length", "avg_description_length", "avg_tag_count",
    "pct_comments_disabled", "pct_ratings_disabled", "first_trending_date",
    "last_trending_date", "trending_span_days", "primary_category", "channel_tier",
]


def share(flag: str) -> Column:
    """0-1 share of rows where the boolean column holds."""
    return F.avg(F.when(F.col(flag), 1.0).otherwise(0.0))


def channel_measures() -> list[Column]:
    """Aggregates of one channel's trending rows (before category, key and tier)."""
    return [
        F.count_distinct("video_id").alias("total_videos"),
        F.count_distinct("trending_date").alias("total_trending_days"),
        F.count_distinct("country_code").alias("countries_reached"),
        F.count_distinct("category_id").alias("categories_used"),
        F.sum("views").alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.sum("likes").alias("total_likes"),
        F.avg("likes").alias("avg_likes"),
        F.sum("dislikes").alias("total_dislikes"),
        F.avg("dislikes").alias("avg_dislikes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("comment_count").alias("avg_comments"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("like_ratio").alias("avg_like_ratio"),
        F.avg("like_rate").alias("avg_like_rate"),
        F.avg("comment_rate").alias("avg_comment_rate"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
        F.min("days_to_trend").alias("min_days_to_trend"),
        F.avg("title_length").alias("avg_title_length"),
        F.avg("description_length").alias("avg_description_length"),
        F.avg("tag_count").alias("avg_tag_count"),
        share("comments_disabled").alias("pct_comments_disabled"),
        share("ratings_disabled").alias("pct_ratings_disabled"),
        F.min("trending_date").alias("first_trending_date"),
        F.max("trending_date").alias("last_trending_date"),
    ]


def finish_channel_profile(measures: DataFrame, key: Column, further: Sequence[str] = ()) -> DataFrame:
    """Add key, span and tier to per-channel measures, in profile order;
    ``further`` measures come last."""
    return measures.select(
        key.alias("channel_key"),
        *[
            c
            for c in CHANNEL_PROFILE_COLUMNS[1:-3]
        ],
        F.datediff("last_trending_date", "first_trending_date").alias("trending_span_days"),
        "primary_category",
        channel_tier("avg_views").alias("channel_tier"),
        *further,
    )


def channel_profile(
    enriched: DataFrame, key: Column | None = None, further: Mapping[str, Column] | None = None
) -> DataFrame:
    """Lifetime profile and tier per channel (NULL channel is a group), with
    ``further`` named measures behind them."""
    further = further or {}
    measures = enriched.groupBy("channel_title").agg(*channel_measures(), *[m.alias(n) for n, m in further.items()])
    measures = with_modes(measures, enriched, ["channel_title"], {"primary_category": "category_name"})
    return finish_channel_profile(
        measures, surrogate_key("channel_title") if key is None else key, tuple(further)
    )


def channel_dimension(enriched: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """One row per channel: lifetime profile, tier and run time."""
    return channel_profile(enriched).withColumn("updated_at", ts_literal(run_ts))


def category_dimension(enriched: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Profile and performance tier per (category id, name, market).

    Rows without a category name are left out.  The median is exact: it is
    read from per-value counts rather than from a per-group value map.
    """
    named = enriched.where(F.col("category_name").isNotNull())
    keys = ["category_id", "category_name", "country_code"]
    measures = named.groupBy(*keys).agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.count_distinct("channel_title").alias("unique_channels"),
        F.count_distinct("trending_date").alias("total_trending_days"),
        F.sum("views").alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.sum("likes").alias("total_likes"),
        F.avg("likes").alias("avg_likes"),
        F.sum("dislikes").alias("total_dislikes"),
        F.avg("dislikes").alias("avg_dislikes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("comment_count").alias("avg_comments"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("like_ratio").alias("avg_like_ratio"),
        F.avg("like_rate").alias("avg_like_rate"),
        F.avg("comment_rate").alias("avg_comment_rate"),
        F.avg("title_length").alias("avg_title_length"),
        F.avg("description_length").alias("avg_description_length"),
        F.avg("tag_count").alias("avg_tag_count"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
        share("comments_disabled").alias("pct_comments_disabled"),
        share("ratings_disabled").alias("pct_ratings_disabled"),
    )
    medians = exact_percentiles(named, keys, "views", {"median_views": 0.5})
    joined = null_safe_join(measures, medians, keys)
    return joined.select(
        surrogate_key("category_id", "country_code").alias("category_key"),
        "category_id", "category_name", "country_code", "total_videos",
        "unique_channels", "total_trending_days", "total_views", "avg_views",
        "max_views", "median_views", "total_likes", "avg_likes", "total_dislikes",
        "avg_dislikes", "total_comments", "avg_comments", "avg_engagement_rate",
        "avg_like_ratio", "avg_like_rate", "avg_comment_rate", "avg_title_length",
        "avg_description_length", "avg_tag_count", "avg_days_to_trend",
        "pct_comments_disabled", "pct_ratings_disabled",
        category_tier("avg_views").alias("category_performance_tier"),
        ts_literal(run_ts).alias("updated_at"),
    )
