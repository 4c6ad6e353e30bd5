"""Analytic marts: daily trends, category performance, channel rankings and
viral publishing patterns.

Window steps always run after aggregation, over one row per group, so the
per-market windows see at most one row per market and day or category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.calendar import weekday_sunday0
from trendspark.functions.keys import surrogate_key
from trendspark.functions.labels import VIEW_LABELS, channel_size_tier
from trendspark.functions.stats import exact_percentiles, null_safe_join, rank_table, with_modes
from trendspark.operators.dimensions import share
from trendspark.operators.fact import ts_literal
from trendspark.sources.tables import materialize

# Means compared in ranks are rounded so that summation order cannot split
# a tie.
RANK_ROUNDING = 12


def daily_trends(enriched: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Per trending date and market: totals, label mix, changes and 7-row means.

    Changes and moving means follow the market's observed dates, so a missing
    day is skipped rather than counted as zero.
    """
    label_counts = [
        F.count_if(F.col("view_category") == label).alias(name)
        for label, name in zip(
            VIEW_LABELS,
            ["viral_videos", "very_high_videos", "high_videos", "medium_videos", "low_videos"],
        )
    ]
    sentiment = [
        F.avg(F.when(F.col("sentiment_category") == label, 1.0).otherwise(0.0)).alias(name)
        for label, name in [
            ("Excellent", "pct_excellent_sentiment"),
            ("Good", "pct_good_sentiment"),
            ("Average", "pct_average_sentiment"),
            ("Poor", "pct_poor_sentiment"),
        ]
    ]
    daily = enriched.groupBy("trending_date", "country_code").agg(
        F.count_distinct("video_id").alias("videos_trending"),
        F.count_distinct("channel_title").alias("unique_channels"),
        F.count_distinct("category_id").alias("unique_categories"),
        F.sum("views").alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.min("views").alias("min_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("dislikes").alias("total_dislikes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("like_ratio").alias("avg_like_ratio"),
        *label_counts,
        *sentiment,
        F.avg("title_length").alias("avg_title_length"),
        F.avg("description_length").alias("avg_description_length"),
        F.avg("tag_count").alias("avg_tag_count"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
        share("comments_disabled").alias("pct_comments_disabled"),
        share("ratings_disabled").alias("pct_ratings_disabled"),
    )
    by_date = Window.partitionBy("country_code").orderBy("trending_date")
    last7 = by_date.rowsBetween(-6, Window.currentRow)
    prev_videos = F.lag("videos_trending").over(by_date)
    prev_avg = F.lag("avg_views").over(by_date)
    d = F.col("trending_date")
    return daily.select(
        surrogate_key("trending_date", "country_code").alias("daily_trend_key"),
        "trending_date", "country_code", "videos_trending", "unique_channels",
        "unique_categories", "total_views", "avg_views", "max_views", "min_views",
        "total_likes", "total_dislikes", "total_comments", "avg_engagement_rate",
        "avg_like_ratio", "viral_videos", "very_high_videos", "high_videos",
        "medium_videos", "low_videos", "pct_excellent_sentiment",
        "pct_good_sentiment", "pct_average_sentiment", "pct_poor_sentiment",
        "avg_title_length", "avg_description_length", "avg_tag_count",
        "avg_days_to_trend", "pct_comments_disabled", "pct_ratings_disabled",
        prev_videos.alias("prev_day_videos"),
        (F.col("videos_trending") - prev_videos).alias("video_count_change"),
        prev_avg.alias("prev_day_avg_views"),
        (F.col("avg_views") - prev_avg).alias("avg_views_change"),
        F.avg("videos_trending").over(last7).alias("videos_7day_ma"),
        F.avg("avg_views").over(last7).alias("views_7day_ma"),
        F.dayname(d).alias("day_name"),
        weekday_sunday0(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.monthname(d).alias("month_name"),
        ts_literal(run_ts).alias("updated_at"),
    )


def category_performance(enriched: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Per market and category name: percentiles, ranks and a weighted score.

    Scores are 100 x value / the market's maximum (NULL when that maximum is
    0); the engagement score is mean engagement x 1000; the overall score
    weighs views 0.5, engagement 0.3 and volume 0.2.
    """
    named = enriched.where(F.col("category_name").isNotNull())
    keys = ["country_code", "category_name"]
    measures = named.groupBy(*keys).agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.count_distinct("channel_title").alias("unique_channels"),
        F.count_distinct("trending_date").alias("days_on_trending"),
        F.sum("views").alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("like_ratio").alias("avg_like_ratio"),
        F.avg("like_rate").alias("avg_like_rate"),
        F.avg("dislike_rate").alias("avg_dislike_rate"),
        F.avg("comment_rate").alias("avg_comment_rate"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
        F.avg("title_length").alias("avg_title_length"),
        F.avg("description_length").alias("avg_description_length"),
        F.avg("tag_count").alias("avg_tag_count"),
        F.avg(F.when(F.col("views") >= 5_000_000, 1.0).otherwise(0.0)).alias("viral_rate"),
        F.avg(F.when(F.col("sentiment_category") == "Excellent", 1.0).otherwise(0.0)).alias(
            "excellent_sentiment_rate"
        ),
        share("comments_disabled").alias("pct_comments_disabled"),
        share("ratings_disabled").alias("pct_ratings_disabled"),
    )
    pcts = exact_percentiles(
        named, keys, "views", {"median_views": 0.5, "p75_views": 0.75, "p90_views": 0.9}
    )
    common = {"most_common_publish_day": "publish_day_name", "most_common_publish_time": "publish_time_of_day"}
    joined = with_modes(null_safe_join(measures, pcts, keys), named, keys, common)
    country = Window.partitionBy("country_code")

    def ranked(col):
        return F.rank().over(country.orderBy(col.desc_nulls_first()))

    engagement = F.round("avg_engagement_rate", RANK_ROUNDING)
    views_score = F.try_divide(
        F.col("total_views").cast("double") * 100.0, F.max("total_views").over(country).cast("double")
    )
    volume_score = F.try_divide(
        F.col("total_videos").cast("double") * 100.0, F.max("total_videos").over(country).cast("double")
    )
    scored = joined.select(
        "*",
        ranked(F.col("total_views")).alias("views_rank"),
        ranked(engagement).alias("engagement_rank"),
        ranked(F.col("total_videos")).alias("volume_rank"),
        views_score.alias("views_score"),
        (F.col("avg_engagement_rate") * 1000.0).alias("engagement_score"),
        volume_score.alias("volume_score"),
    )
    return scored.select(
        surrogate_key("country_code", "category_name").alias("category_perf_key"),
        "country_code", "category_name", "total_videos", "unique_channels",
        "days_on_trending", "total_views", "avg_views", "max_views", "median_views",
        "p75_views", "p90_views", "avg_engagement_rate", "avg_like_ratio",
        "avg_like_rate", "avg_dislike_rate", "avg_comment_rate",
        "most_common_publish_day", "most_common_publish_time", "avg_days_to_trend",
        "avg_title_length", "avg_description_length", "avg_tag_count", "viral_rate",
        "excellent_sentiment_rate", "pct_comments_disabled", "pct_ratings_disabled",
        "views_rank", "engagement_rank", "volume_rank", "views_score",
        "engagement_score", "volume_score",
        (
            0.5 * F.col("views_score")
            + 0.3 * F.col("engagement_score")
            + 0.2 * F.col("volume_score")
        ).alias("overall_performance_score"),
        ts_literal(run_ts).alias("updated_at"),
    )


def channel_rankings(enriched: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Channel leaderboards per market and across markets.

    Global figures are built from the channel's market rows: sums of market
    counts (a video counts once per market) and unweighted means of market
    means.  Global ranks order all channel-market rows.  Rows without a channel
    belong to no single one, so their global figures are NULL, which ranks first.
    """
    keys = ["channel_title", "country_code"]
    measures = enriched.groupBy(*keys).agg(
        F.count_distinct("video_id").alias("videos_count"),
        F.count_distinct("trending_date").alias("trending_days"),
        F.sum("views").alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("dislikes").alias("total_dislikes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("like_ratio").alias("avg_like_ratio"),
        F.count_distinct("category_id").alias("categories_used"),
        F.count_if(F.col("views") >= 10_000_000).alias("viral_videos"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
    )
    pairs = with_modes(measures, enriched, keys, {"primary_category": "category_name"})
    channel = Window.partitionBy("channel_title")
    global_figures = {
        "countries_reached": F.count("country_code"),
        "total_global_videos": F.sum("videos_count"),
        "total_global_views": F.sum("total_views"),
        "avg_global_views": F.avg("avg_views"),
        "avg_global_engagement": F.avg("avg_engagement_rate"),
        "total_viral_videos": F.sum("viral_videos"),
    }
    with_global = pairs.select(
        "*",
        *[F.when(F.col("channel_title").isNotNull(), f.over(channel)).alias(n) for n, f in global_figures.items()],
        # Scaled up, rates below 1 spread over many value buckets.
        (F.round("avg_engagement_rate", RANK_ROUNDING) * 10.0**RANK_ROUNDING).alias("_engagement"),
    )
    # Six ranks branch off the channel-market rows; those are written once so
    # the branches do not recompute the aggregation above.  Market ranks go
    # through value buckets too, since one market may hold most channels.
    base = materialize(with_global)
    ranked = base
    for value, out, keys in [
        ("total_views", "country_views_rank", ["country_code"]),
        ("videos_count", "country_volume_rank", ["country_code"]),
        ("_engagement", "country_engagement_rank", ["country_code"]),
        ("total_global_views", "global_views_rank", []),
        ("total_global_videos", "global_volume_rank", []),
        ("countries_reached", "global_reach_rank", []),
    ]:
        # Each rank table comes from the stored base, not from the previous join.
        ranked = null_safe_join(ranked, rank_table(base, value, out, keys), [*keys, value])
    return ranked.select(
        surrogate_key("channel_title", "country_code").alias("channel_ranking_key"),
        "channel_title", "country_code", "videos_count", "trending_days",
        "total_views", "avg_views", "max_views", "total_likes", "total_dislikes",
        "total_comments", "avg_engagement_rate", "avg_like_ratio", "categories_used",
        "primary_category", "viral_videos", "avg_days_to_trend", "countries_reached",
        "total_global_videos", "total_global_views", "avg_global_views",
        "avg_global_engagement", "total_viral_videos", "country_views_rank",
        "country_volume_rank", "country_engagement_rank", "global_views_rank",
        "global_volume_rank", "global_reach_rank",
        channel_size_tier("total_views").alias("channel_size_tier"),
        (F.col("trending_days") / F.col("total_global_videos")).alias("consistency_score"),
        ts_literal(run_ts).alias("updated_at"),
    )


def viral_patterns(
    enriched: DataFrame, run_ts: dt.datetime | str, min_views: int = 5_000_000, min_rows: int = 3
) -> DataFrame:
    """Publish weekday and daypart of 5M+ view rows per market and category.

    Rank and share are computed over every slot of the (market, category)
    pair before slots with fewer than ``min_rows`` rows are removed, so the
    kept shares may sum to less than 1.
    """
    viral = enriched.where(F.col("views") >= min_views)
    keys = ["country_code", "category_name", "publish_day_name", "publish_time_of_day"]
    slots = viral.groupBy(*keys).agg(
        F.count_distinct("video_id").alias("viral_video_count"),
        F.count_distinct("channel_title").alias("channels_with_viral"),
        F.count(F.lit(1)).alias("videos_in_timeframe"),
        F.avg("views").alias("avg_viral_views"),
        F.avg("likes").alias("avg_viral_likes"),
        F.avg("engagement_rate").alias("avg_viral_engagement"),
        F.avg("like_ratio").alias("avg_viral_like_ratio"),
        F.avg("comment_rate").alias("avg_viral_comment_rate"),
        F.avg("title_length").alias("avg_title_length"),
        F.avg("description_length").alias("avg_description_length"),
        F.avg("tag_count").alias("avg_tag_count"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
        share("comments_disabled").alias("pct_comments_disabled"),
        share("ratings_disabled").alias("pct_ratings_disabled"),
    )
    pair = Window.partitionBy("country_code", "category_name")
    scored = slots.select(
        "*",
        F.rank().over(pair.orderBy(F.col("videos_in_timeframe").desc())).alias("timing_rank"),
        (F.col("videos_in_timeframe") / F.sum("videos_in_timeframe").over(pair)).alias(
            "timing_success_rate"
        ),
    )
    return scored.where(F.col("videos_in_timeframe") >= min_rows).select(
        surrogate_key(*keys).alias("viral_pattern_key"),
        "country_code", "category_name", "viral_video_count", "channels_with_viral",
        "publish_day_name", "publish_time_of_day", "videos_in_timeframe",
        "avg_viral_views", "avg_viral_likes", "avg_viral_engagement",
        "avg_viral_like_ratio", "avg_viral_comment_rate", "avg_title_length",
        "avg_description_length", "avg_tag_count", "avg_days_to_trend",
        "pct_comments_disabled", "pct_ratings_disabled", "timing_rank",
        "timing_success_rate",
        ts_literal(run_ts).alias("updated_at"),
    )
