"""The declared checks on staged and built tables, as rows for a gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions.labels import ACCEPTED_COUNTRIES, CHANNEL_SIZE_TIERS, CHANNEL_TIERS
from trendspark.operators import quality, staging
from trendspark.schemas import FACT_SCHEMA


def staging_gate_counts(raw: DataFrame, cats: DataFrame) -> list[DataFrame]:
    clean = staging.clean_videos(raw)
    flat = staging.flatten_categories(cats)
    nn = quality.not_null
    return [
        quality.row_check_counts("raw_videos", raw, [nn("video_id"), nn("country_code")]),
        quality.row_check_counts("raw_categories", cats, [nn("country_code")]),
        quality.row_check_counts("clean_videos", clean, [nn("video_id"), nn("trending_date"), nn("views")]),
        quality.row_check_counts("flatten_categories", flat, [nn("category_id"), nn("category_name")]),
    ]


def fact_row_checks() -> list[quality.RowCheck]:
    """What every fact row must keep to."""
    nn, expr, rng = quality.not_null, quality.expression, quality.between
    return [
        nn("trending_video_key"), nn("video_id"), nn("trending_date"), nn("views"),
        expr("views", F.col("views") >= 0), expr("likes", F.col("likes") >= 0),
        expr("engagement_rate", F.col("engagement_rate") >= 0),
        rng("views", 0, 1e9), rng("engagement_rate", 0, 1, severity="warn"),
    ]


def mart_gate_counts(tables: dict[str, DataFrame], clean: DataFrame, flat: DataFrame,
                     as_of: dt.date) -> list[DataFrame]:
    """Gate rows of the declared checks on the built tables."""
    nn, acc, expr, rng = quality.not_null, quality.accepted_values, quality.expression, quality.between
    fact = tables["fct_trending_videos"]
    uniq = quality.unique_check_count
    rel = quality.relation_check_count
    out = [
        quality.row_check_counts("clean_videos", clean, [nn("video_id"), nn("trending_date"), nn("views")]),
        quality.row_check_counts("flatten_categories", flat, [nn("category_id"), nn("category_name")]),
        quality.row_check_counts("fct_trending_videos", fact, fact_row_checks()),
        uniq("fct_trending_videos", fact, "trending_video_key"),
        rel("fct_trending_videos", "trending_date", "type", "error",
            quality.check_types(fact.sparkSession, fact.select("trending_date").schema,
                                T.StructType([FACT_SCHEMA["trending_date"]]))),
        rel("fct_trending_videos", "views,likes,dislikes,comment_count", "non_negative", "error",
            quality.check_negative_counters(fact)),
        rel("fct_trending_videos", "channel_title", "relationships", "error",
            quality.check_orphans(fact, tables["dim_channels"])),
        rel("fct_trending_videos", "trending_date", "volume_anomaly", "warn",
            quality.check_volume_anomaly(fact)),
        rel("clean_videos", "trending_date", "freshness", "error",
            quality.check_freshness(clean, as_of)),
        quality.row_check_counts("dim_channels", tables["dim_channels"], [
            nn("channel_key"), nn("channel_title"), nn("total_videos"),
            expr("total_videos", F.col("total_videos") > 0),
            acc("channel_tier", CHANNEL_TIERS),
        ]),
        uniq("dim_channels", tables["dim_channels"], "channel_key"),
        uniq("dim_channels", tables["dim_channels"], "channel_title"),
        quality.row_check_counts("dim_categories", tables["dim_categories"], [
            nn("category_key"), nn("category_name"), nn("country_code"),
            acc("country_code", ACCEPTED_COUNTRIES),
        ]),
        uniq("dim_categories", tables["dim_categories"], "category_key"),
        quality.row_check_counts("dim_channels_scd2", tables["dim_channels_scd2"], [
            nn("channel_key"), nn("channel_title"), nn("valid_from"), nn("valid_to"),
            nn("is_current"), acc("channel_tier", CHANNEL_TIERS),
        ]),
        uniq("dim_channels_scd2", tables["dim_channels_scd2"], "channel_key"),
        quality.row_check_counts("mart_daily_trends", tables["mart_daily_trends"], [
            nn("daily_trend_key"), nn("trending_date"), nn("country_code"), nn("videos_trending"),
            expr("videos_trending", F.col("videos_trending") > 0),
        ]),
        uniq("mart_daily_trends", tables["mart_daily_trends"], "daily_trend_key"),
        quality.row_check_counts("mart_category_performance", tables["mart_category_performance"], [
            nn("category_perf_key"), nn("category_name"), nn("overall_performance_score"),
        ]),
        uniq("mart_category_performance", tables["mart_category_performance"], "category_perf_key"),
        quality.row_check_counts("mart_channel_rankings", tables["mart_channel_rankings"], [
            nn("channel_ranking_key"), nn("channel_title"),
            acc("channel_size_tier", CHANNEL_SIZE_TIERS),
        ]),
        uniq("mart_channel_rankings", tables["mart_channel_rankings"], "channel_ranking_key"),
        quality.row_check_counts("data_quality_metrics", tables["data_quality_metrics"], [
            nn("metric_date"), nn("total_records"),
            rng("total_records", 0, None),
        ]),
    ]
    return out
