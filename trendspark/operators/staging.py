"""Staging and enrichment: raw deliveries to clean, named, labelled rows.

``clean_videos``        raw trending rows -> typed, trimmed, filled rows with
                        engagement, ratio, delay, tag and length features.
``flatten_categories``  per-market JSON category documents -> one row per item.
``category_names``      one category name per (market, id), own list first.
``enrich_videos``       clean rows + category names + rates and labels.
``enrich_videos_id_only`` the id-only category join that repeats rows, kept to
                        reproduce and measure the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.calendar import parse_trending_date, weekday_sunday0
from trendspark.functions.labels import sentiment_category, time_of_day, view_category

CLEAN_COLUMNS = [
    "video_id", "country_code", "category_id", "trending_date", "published_at",
    "publish_date", "title", "channel_title", "description", "tags",
    "thumbnail_link", "views", "likes", "dislikes", "comment_count",
    "comments_disabled", "ratings_disabled", "video_error_or_removed",
    "load_timestamp", "engagement_rate", "like_ratio", "days_to_trend",
    "tag_count", "title_length", "description_length",
]

ENRICHED_COLUMNS = [
    "video_id", "country_code", "category_id", "category_name", "trending_date",
    "published_at", "publish_date", "title", "channel_title", "description",
    "tags", "thumbnail_link", "title_length", "description_length", "tag_count",
    "days_to_trend", "views", "likes", "dislikes", "comment_count",
    "engagement_rate", "like_ratio", "comments_disabled", "ratings_disabled",
    "like_rate", "dislike_rate", "comment_rate", "publish_day_of_week",
    "publish_day_name", "publish_hour", "publish_time_of_day", "view_category",
    "sentiment_category", "load_timestamp",
]

FLAT_CATEGORY_COLUMNS = [
    "country_code", "category_id", "category_name", "is_assignable", "load_timestamp",
]


def clean_videos(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep usable rows, parse and fill columns, derive per-row features.

    A row needs a video id and a removed flag that is false (NULL drops the
    row).  Repeated rows stay.  Features read the raw, unfilled values:

    * ``engagement_rate`` (likes + dislikes) / views when views > 0, else 0;
      NULL when views > 0 but a vote count is NULL.
    * ``like_ratio`` likes / (likes + dislikes) when that sum is > 0.
    * ``days_to_trend`` trending date minus publish date, may be negative.
    * ``tag_count`` 0 for ``[none]`` or ``''``, NULL for NULL, otherwise the
      number of ``|``-separated pieces, empty pieces included.
    * ``title_length``, ``description_length`` code points of the raw text.

    Further raw columns named in ``keep`` follow unchanged.
    """
    views, likes, dislikes = F.col("views"), F.col("likes"), F.col("dislikes")
    votes = likes.cast("double") + dislikes.cast("double")
    trending = parse_trending_date("trending_date")
    publish_date = F.to_date(F.col("publish_time"))
    tags = F.col("tags")
    return raw.where(
        F.col("video_id").isNotNull() & (F.col("video_error_or_removed") == F.lit(False))
    ).select(
        "video_id",
        "country_code",
        "category_id",
        trending.alias("trending_date"),
        F.col("publish_time").alias("published_at"),
        publish_date.alias("publish_date"),
        F.trim("title").alias("title"),
        F.trim("channel_title").alias("channel_title"),
        F.coalesce(F.trim("description"), F.lit("")).alias("description"),
        F.coalesce(F.trim("tags"), F.lit("")).alias("tags"),
        "thumbnail_link",
        F.coalesce(views, F.lit(0)).alias("views"),
        F.coalesce(likes, F.lit(0)).alias("likes"),
        F.coalesce(dislikes, F.lit(0)).alias("dislikes"),
        F.coalesce(F.col("comment_count"), F.lit(0)).alias("comment_count"),
        F.coalesce(F.col("comments_disabled"), F.lit(False)).alias("comments_disabled"),
        F.coalesce(F.col("ratings_disabled"), F.lit(False)).alias("ratings_disabled"),
        F.coalesce(F.col("video_error_or_removed"), F.lit(False)).alias("video_error_or_removed"),
        "load_timestamp",
        F.when(views > 0, votes / views.cast("double")).otherwise(F.lit(0.0)).alias("engagement_rate"),
        F.when(votes > 0, likes.cast("double") / votes).alias("like_ratio"),
        F.datediff(trending, publish_date).alias("days_to_trend"),
        F.when(tags.isNull(), F.lit(None).cast("int"))
        .when(tags.isin("[none]", ""), F.lit(0))
        .otherwise(F.size(F.split(tags, "[|]", -1)))
        .alias("tag_count"),
        F.length("title").alias("title_length"),
        F.length("description").alias("description_length"),
        *keep,
    )


def removed_videos(raw: DataFrame) -> DataFrame:
    """Ids of the videos that their latest delivery reports as removed.

    That is any row of the video, in any market, among those loaded on the
    latest day it was delivered; a NULL flag does not count.
    """
    daily = raw.where(F.col("video_id").isNotNull()).groupBy("video_id", F.to_date("load_timestamp").alias("day")).agg(
        F.coalesce(F.bool_or("video_error_or_removed"), F.lit(False)).alias("removed")
    )
    latest = daily.groupBy("video_id").agg(F.max(F.struct("day", "removed")).alias("latest"))
    return latest.where("latest.removed").select("video_id")


def flatten_categories(raw_categories: DataFrame) -> DataFrame:
    """One typed row per country document and element of its ``items`` array.

    Ids may be JSON strings or numbers; an element without an id is dropped
    and a non-numeric id fails the job.  Names are trimmed; ``assignable``
    accepts booleans or the strings "true"/"false" and defaults to true.
    A document with no or an empty ``items`` array gives no rows.
    """
    items = raw_categories.select(
        "country_code",
        "load_timestamp",
        F.explode(
            F.variant_get(F.parse_json("category_data"), "$.items", "array<variant>")
        ).alias("item"),
    )
    return items.select(
        "country_code",
        F.variant_get("item", "$.id", "bigint").alias("category_id"),
        F.trim(F.variant_get("item", "$.snippet.title", "string")).alias("category_name"),
        F.coalesce(
            F.variant_get("item", "$.snippet.assignable", "boolean"), F.lit(True)
        ).alias("is_assignable"),
        "load_timestamp",
    ).where(F.col("category_id").isNotNull())


def own_category_names(flat: DataFrame) -> DataFrame:
    """Per (country, id) listed by that country: the name from its latest load,
    the lowest name if that load lists the id more than once."""
    per_load = flat.groupBy("country_code", "category_id", "load_timestamp").agg(
        F.min("category_name").alias("category_name")
    )
    return per_load.groupBy("country_code", "category_id").agg(
        F.max_by("category_name", "load_timestamp").alias("category_name")
    )


def fallback_category_names(flat: DataFrame) -> DataFrame:
    """Per id: the lowest name any country's list gives it."""
    return flat.groupBy("category_id").agg(F.min("category_name").alias("fallback_name"))


def category_names(raw_categories: DataFrame, flat: DataFrame | None = None) -> DataFrame:
    """One name per (country with a document, id listed anywhere).

    ``source`` is ``own`` when the country lists the id itself, else
    ``fallback``.  Every market is paired with every listed id by definition.
    """
    flat = flatten_categories(raw_categories) if flat is None else flat
    countries = raw_categories.select("country_code").where(F.col("country_code").isNotNull()).distinct()
    pairs = countries.crossJoin(fallback_category_names(flat))
    own = own_category_names(flat).withColumn("_own", F.lit(True))
    resolved = pairs.join(own, ["country_code", "category_id"], "left")
    return resolved.select(
        "country_code",
        "category_id",
        F.when(F.col("_own"), F.col("category_name"))
        .otherwise(F.col("fallback_name"))
        .alias("category_name"),
        F.when(F.col("_own"), F.lit("own")).otherwise(F.lit("fallback")).alias("source"),
    )


def _per_view(counter: str) -> Column:
    """Filled counter / filled views when views > 0, else 0."""
    views = F.col("views")
    return F.when(views > 0, F.col(counter).cast("double") / views.cast("double")).otherwise(
        F.lit(0.0)
    )


def _feature_columns(name: Column) -> list[Column]:
    per_view = _per_view
    return [
        "video_id", "country_code", "category_id", name.alias("category_name"),
        "trending_date", "published_at", "publish_date", "title", "channel_title",
        "description", "tags", "thumbnail_link", "title_length",
        "description_length", "tag_count", "days_to_trend", "views", "likes",
        "dislikes", "comment_count", "engagement_rate", "like_ratio",
        "comments_disabled", "ratings_disabled",
        per_view("likes").alias("like_rate"),
        per_view("dislikes").alias("dislike_rate"),
        per_view("comment_count").alias("comment_rate"),
        weekday_sunday0(F.col("publish_date")).alias("publish_day_of_week"),
        F.dayname("publish_date").alias("publish_day_name"),
        F.hour("published_at").alias("publish_hour"),
        time_of_day(F.hour("published_at")).alias("publish_time_of_day"),
        view_category("views").alias("view_category"),
        sentiment_category("like_ratio").alias("sentiment_category"),
        "load_timestamp",
    ]


def category_lookup(flat: DataFrame) -> DataFrame:
    """One row per category id: the fallback name and a map from each listing
    market to its own resolved name, so one join resolves both.

    Two aggregations: per (market, id) the names of its latest load and the
    lowest name of any load; then per id the map and the overall lowest name.
    """
    per_pair = flat.groupBy("country_code", "category_id").agg(
        F.max_by(F.struct("load_timestamp"), "load_timestamp").alias("_latest"),
        F.collect_list(F.struct("load_timestamp", "category_name")).alias("_names"),
        F.min("category_name").alias("_lowest"),
    )
    latest = F.col("_latest.load_timestamp")
    own_name = F.array_min(
        F.transform(
            F.filter("_names", lambda x: x["load_timestamp"] == latest),
            lambda x: x["category_name"],
        )
    )
    listed = F.when(F.col("country_code").isNotNull(), F.struct(F.col("country_code"), own_name))
    return per_pair.groupBy("category_id").agg(
        F.min("_lowest").alias("fallback_name"),
        F.map_from_entries(F.collect_list(listed)).alias("_own_names"),
    )


def enrich_videos(clean: DataFrame, flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the category name for the row's own market, rates and labels.

    The name is the market's own latest listing of the id when there is one,
    otherwise the lowest name any market gives the id, otherwise NULL.  Row
    count equals the input's: the lookup holds one row per id, and Spark
    broadcasts it as long as its size in bytes allows.  Further columns named
    in ``keep`` follow unchanged.
    """
    joined = clean.join(category_lookup(flat), ["category_id"], "left")
    country = F.col("country_code")
    listed = country.isNotNull() & F.coalesce(
        F.map_contains_key(F.col("_own_names"), country), F.lit(False)
    )
    name = F.when(listed, F.element_at(F.col("_own_names"), country)).otherwise(F.col("fallback_name"))
    return joined.select(*_feature_columns(name), *keep)


def enrich_videos_id_only(clean: DataFrame, flat: DataFrame) -> DataFrame:
    """Join categories on id alone (the legacy join, kept to measure its fan-out).

    Every flattened listing with the row's id (any market, any load) yields
    one output row; rows with no listing appear once with a NULL name.
    """
    names = flat.select("category_id", F.col("category_name").alias("_listed_name"))
    joined = clean.join(names, ["category_id"], "left")
    return joined.select(*_feature_columns(F.col("_listed_name")))
