"""Declared schemas of the raw deliveries and of the trending fact."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a raw trending-list delivery, in table order.
RAW_VIDEO_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("trending_date", T.StringType(), True),
        T.StructField("publish_time", T.TimestampNTZType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("channel_title", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("tags", T.StringType(), True),
        T.StructField("thumbnail_link", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
        T.StructField("likes", T.LongType(), True),
        T.StructField("dislikes", T.LongType(), True),
        T.StructField("comment_count", T.LongType(), True),
        T.StructField("comments_disabled", T.BooleanType(), True),
        T.StructField("ratings_disabled", T.BooleanType(), True),
        T.StructField("video_error_or_removed", T.BooleanType(), True),
        T.StructField("load_timestamp", T.TimestampNTZType(), True),
    ]
)

# Raw per-market category documents: one JSON document per row.
RAW_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("category_data", T.StringType(), True),
        T.StructField("load_timestamp", T.TimestampNTZType(), True),
    ]
)

# Columns of the trending fact table, in stored order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("trending_video_key", T.StringType(), True),
        T.StructField("video_id", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("trending_date", T.DateType(), True),
        T.StructField("channel_title", T.StringType(), True),
        T.StructField("category_name", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("publish_date", T.DateType(), True),
        T.StructField("published_at", T.TimestampNTZType(), True),
        T.StructField("days_to_trend", T.IntegerType(), True),
        T.StructField("publish_day_of_week", T.IntegerType(), True),
        T.StructField("publish_day_name", T.StringType(), True),
        T.StructField("publish_hour", T.IntegerType(), True),
        T.StructField("publish_time_of_day", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
        T.StructField("likes", T.LongType(), True),
        T.StructField("dislikes", T.LongType(), True),
        T.StructField("comment_count", T.LongType(), True),
        T.StructField("engagement_rate", T.DoubleType(), True),
        T.StructField("like_ratio", T.DoubleType(), True),
        T.StructField("like_rate", T.DoubleType(), True),
        T.StructField("dislike_rate", T.DoubleType(), True),
        T.StructField("comment_rate", T.DoubleType(), True),
        T.StructField("title_length", T.IntegerType(), True),
        T.StructField("description_length", T.IntegerType(), True),
        T.StructField("tag_count", T.IntegerType(), True),
        T.StructField("comments_disabled", T.BooleanType(), True),
        T.StructField("ratings_disabled", T.BooleanType(), True),
        T.StructField("view_category", T.StringType(), True),
        T.StructField("sentiment_category", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_KEY = "trending_video_key"
FACT_PARTITION = "trending_date"
