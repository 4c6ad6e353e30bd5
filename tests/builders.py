"""Builders of small raw inputs for hand-computed cases."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from trendspark.schemas import RAW_CATEGORY_SCHEMA, RAW_VIDEO_SCHEMA

BASE_ROW = dict(
    video_id="v1",
    country_code="US",
    category_id=10,
    trending_date="17.14.11",
    publish_time=dt.datetime(2017, 11, 12, 17, 0),
    title=" Hi ",
    channel_title="Chan",
    description=None,
    tags="a|b",
    thumbnail_link="thumb/v1",
    views=1000,
    likes=95,
    dislikes=5,
    comment_count=10,
    comments_disabled=False,
    ratings_disabled=False,
    video_error_or_removed=False,
    load_timestamp=dt.datetime(2017, 11, 14, 6, 0),
)


def video(**changes) -> dict:
    row = dict(BASE_ROW)
    row.update(changes)
    return row


def raw_videos(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = RAW_VIDEO_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_VIDEO_SCHEMA)


def category_doc(items: list[dict] | None) -> str:
    doc = {"kind": "list"}
    if items is not None:
        doc["items"] = items
    return json.dumps(doc)


def item(cid, title, assignable="missing") -> dict:
    out = {"id": cid, "snippet": {"title": title}}
    if assignable != "missing":
        out["snippet"]["assignable"] = assignable
    return out


def raw_categories(spark: SparkSession, docs: list[tuple[str, str, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(docs, RAW_CATEGORY_SCHEMA)


LOADED = dt.datetime(2017, 11, 1)


def standard_categories(spark: SparkSession) -> DataFrame:
    """US and CA both list id 10 (as string and number), with one NULL id."""
    return raw_categories(spark, [
        ("US", category_doc([item("10", " Music ", True), item(None, "Nothing")]), LOADED),
        ("CA", category_doc([item(10, "Musique", "false"), item("20", "Games")]), LOADED),
    ])
