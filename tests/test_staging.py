"""Hand-computed cases for cleaning, category flattening and enrichment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import LOADED, category_doc, item, raw_categories, raw_videos, standard_categories, video
from trendspark.operators.fact import trending_fact
from trendspark.operators.staging import (
    CLEAN_COLUMNS,
    ENRICHED_COLUMNS,
    FLAT_CATEGORY_COLUMNS,
    category_names,
    clean_videos,
    enrich_videos,
    enrich_videos_id_only,
    flatten_categories,
)


def enrich_rows(spark, rows, cats=None):
    flat = flatten_categories(cats if cats is not None else standard_categories(spark))
    return enrich_videos(clean_videos(raw_videos(spark, rows)), flat)


def test_base_row(spark):
    r = enrich_rows(spark, [video()]).collect()[0]
    assert r.trending_date == dt.date(2017, 11, 14)
    assert r.days_to_trend == 2
    assert r.title == "Hi" and r.title_length == 4
    assert r.description == "" and r.description_length is None
    assert r.tag_count == 2
    assert r.engagement_rate == pytest.approx(0.1)
    assert r.like_ratio == pytest.approx(0.95)
    assert (r.like_rate, r.dislike_rate, r.comment_rate) == pytest.approx((0.095, 0.005, 0.01))
    assert (r.publish_day_of_week, r.publish_day_name, r.publish_time_of_day) == (0, "Sun", "Afternoon")
    assert r.view_category == "Low (<100K)"
    assert r.sentiment_category == "Excellent"
    assert r.category_name == "Music"
    fact = trending_fact(enrich_rows(spark, [video()]), "2021-07-01 00:00:00").collect()[0]
    assert fact.trending_video_key == "23cae81738cdc99e216949646d91ade5"


def test_unusable_rows_are_dropped(spark):
    rows = [
        video(video_id=None),
        video(video_error_or_removed=True),
        video(video_error_or_removed=None),
        video(video_id="kept"),
    ]
    out = clean_videos(raw_videos(spark, rows)).select("video_id").collect()
    assert [r.video_id for r in out] == ["kept"]


def test_null_likes_and_zero_views(spark):
    null_likes = enrich_rows(spark, [video(likes=None)]).collect()[0]
    assert null_likes.likes == 0
    assert null_likes.engagement_rate is None and null_likes.like_ratio is None
    assert null_likes.like_rate == 0.0 and null_likes.sentiment_category == "Poor"
    for views in (0, None):
        r = enrich_rows(spark, [video(views=views)]).collect()[0]
        assert r.views == 0
        assert (r.engagement_rate, r.like_rate, r.dislike_rate, r.comment_rate) == (0.0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize(
    "tags, expected", [("[none]", 0), ("", 0), (None, None), (" ", 1), ("a||", 3), ("ab|cd", 2)]
)
def test_tag_count(spark, tags, expected):
    assert clean_videos(raw_videos(spark, [video(tags=tags)])).first().tag_count == expected


def test_time_of_day_edges(spark):
    hours = [5, 6, 11, 12, 17, 18, None]
    rows = [
        video(video_id=f"v{i}", publish_time=None if h is None else dt.datetime(2017, 11, 12, h, 0))
        for i, h in enumerate(hours)
    ]
    got = {r.video_id: r.publish_time_of_day for r in enrich_rows(spark, rows).collect()}
    expected = ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Night"]
    assert [got[f"v{i}"] for i in range(len(hours))] == expected


def test_view_thresholds_take_higher_label(spark):
    cases = {
        10_000_000: "Viral (10M+)", 9_999_999: "Very High (5M-10M)", 5_000_000: "Very High (5M-10M)",
        1_000_000: "High (1M-5M)", 999_999: "Medium (100K-1M)", 100_000: "Medium (100K-1M)",
        99_999: "Low (<100K)",
    }
    rows = [video(video_id=str(v), views=v) for v in cases]
    got = {int(r.video_id): r.view_category for r in enrich_rows(spark, rows).collect()}
    assert got == cases


def test_malformed_trending_date_fails(spark):
    with pytest.raises(Exception):
        clean_videos(raw_videos(spark, [video(trending_date="17.11.14")])).collect()


def test_flatten_items(spark):
    # Made-up category documents: empty list, missing list, quoted flags, NULL id.
    cats = raw_categories(spark, [
        ("US", category_doc([item("1", " One ", "false"), item(None, "gone"), item(2, "Two")]), LOADED),
        ("KR", category_doc([]), LOADED),
        ("JP", category_doc(None), LOADED),
    ])
    got = sorted((r.country_code, r.category_id, r.category_name, r.is_assignable)
                 for r in flatten_categories(cats).collect())
    assert got == [("US", 1, "One", False), ("US", 2, "Two", True)]


def test_non_numeric_id_fails(spark):
    cats = raw_categories(spark, [("US", category_doc([item("ten", "Ten")]), LOADED)])
    with pytest.raises(Exception):
        flatten_categories(cats).collect()


def test_own_name_then_fallback(spark):
    rows = [video(video_id="us"), video(video_id="ca", country_code="CA"),
            video(video_id="lower", country_code="us"), video(video_id="none", category_id=99)]
    got = {r.video_id: r.category_name for r in enrich_rows(spark, rows).collect()}
    assert got == {"us": "Music", "ca": "Musique", "lower": "Music", "none": None}


def test_latest_load_then_lowest_name(spark):
    later = dt.datetime(2018, 1, 1)
    cats = raw_categories(spark, [
        ("US", category_doc([item("10", "Old")]), LOADED),
        ("US", category_doc([item("10", "Zeta"), item("10", "Alpha")]), later),
    ])
    names = category_names(cats).collect()
    assert [(r.category_name, r.source) for r in names] == [("Alpha", "own")]


def test_category_names_cover_every_market_and_id(spark):
    names = {(r.country_code, r.category_id): (r.category_name, r.source)
             for r in category_names(standard_categories(spark)).collect()}
    assert names == {
        ("US", 10): ("Music", "own"), ("CA", 10): ("Musique", "own"),
        ("CA", 20): ("Games", "own"), ("US", 20): ("Games", "fallback"),
    }


def test_id_only_join_repeats_rows(spark):
    clean = clean_videos(raw_videos(spark, [video()]))
    flat = flatten_categories(standard_categories(spark))
    assert enrich_videos(clean, flat).count() == 1
    fanned = enrich_videos_id_only(clean, flat)
    assert fanned.count() == 2
    assert fanned.agg(F.sum("views")).first()[0] == 2000


def test_enrichment_keeps_row_count(spark, sf001):
    from trendspark.plans import inputs

    assert inputs.enriched(spark, sf001).count() == inputs.clean(spark, sf001).count()


def test_view_labels_cover_every_row(spark, sf001):
    from trendspark.plans import inputs, jobs

    labels = ["viral_videos", "very_high_videos", "high_videos", "medium_videos", "low_videos"]
    labelled = jobs.daily_trends(spark, sf001).agg(*(F.sum(c) for c in labels)).first()
    assert sum(labelled) == inputs.enriched(spark, sf001).count()


def test_output_columns(spark):
    clean = clean_videos(raw_videos(spark, [video()]))
    flat = flatten_categories(standard_categories(spark))
    assert clean.columns == CLEAN_COLUMNS
    assert flat.columns == FLAT_CATEGORY_COLUMNS
    assert enrich_videos(clean, flat).columns == ENRICHED_COLUMNS
    assert enrich_videos_id_only(clean, flat).columns == ENRICHED_COLUMNS
