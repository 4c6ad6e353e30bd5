"""Forecasts, survival, reach and daily profiles against hand or exact figures."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from trendspark.operators import analysis, history, marts, reach
from trendspark.operators.fact import trending_fact
from trendspark.operators.forecast import forecast_views
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans import inputs, jobs
from tests.builders import raw_videos, standard_categories, video

DAY = dt.date(2021, 1, 1)
VIEWS = "video_id string, country_code string, trending_date date, views long"


def fact(spark, stays):
    """stays: (video, market) -> {day number: views}"""
    return spark.createDataFrame([(*k, DAY + dt.timedelta(n), v) for k, days in stays.items() for n, v in days.items()], VIEWS)


def test_forecast_beats_repeating_the_last_views(spark, data_root):
    folder = f"{data_root}/sf0.1"
    forecasts = {(r.video_id, r.country_code, r.forecast_date): r.forecast_views for r in jobs.forecast_video_views(spark, folder).collect()}
    assert all(v is not None and math.isfinite(v) and v >= 0 for v in forecasts.values())
    last = {(r.video_id, r.country_code): r.views for r in inputs.fact_rows(spark, folder).where("trending_date = '2021-06-30'").collect()}
    assert len(forecasts) == 7 * len(last)
    actual = inputs.fact_rows(spark, folder, dt.datetime(2021, 7, 8), inputs.RAW_VIDEOS_BATCH).where("views > 0").collect()
    pairs = [(forecasts[k], last[k[:2]], r.views) for r in actual if (k := (r.video_id, r.country_code, r.trending_date)) in forecasts and last[k[:2]]]
    error = lambda which: statistics.median(abs(math.log(p[which] / p[2])) for p in pairs)
    assert len(pairs) >= 100 and error(0) <= 0.75 * error(1)


def test_forecast_follows_growth_and_handles_odd_videos(spark):
    rng = random.Random(1)
    steady = {(f"v{i}", "US"): {n: int(1e5 * math.exp((0.05 + i / 500) * n + rng.gauss(0, 0.01))) for n in range(10)} for i in range(20)}
    odd = {("none", None): {9: 0}, ("new", "US"): {9: 1000}, ("over", "US"): {3: 50}}
    got = {(r.video_id, (r.forecast_date - DAY).days): r.forecast_views for r in forecast_views(fact(spark, steady | odd), 3).collect()}
    assert {v for v, _ in got} == {f"v{i}" for i in range(20)} | {"none", "new"} and {n for _, n in got} == {10, 11, 12}
    for i in (0, 19):
        assert got[f"v{i}", 12] == pytest.approx(1e5 * math.exp((0.05 + i / 500) * 12), rel=0.05)
    assert got["none", 10] == 0 and 1000 < got["new", 10] < 1150
    assert forecast_views(fact(spark, {("a", "US"): {1: 5}}), 1).first().forecast_views == pytest.approx(5)


def test_survival_allows_for_videos_still_trending(spark):
    stays = {("a", "US"): {1: 1}, ("b", "US"): {1: 1, 3: 1}, ("c", "US"): {4: 1, 5: 1}, ("d", None): {5: 1}}
    got = {(r.country_code, r.days): (r.at_risk, r.ended, r.survival) for r in analysis.trending_survival(fact(spark, stays)).collect()}
    assert got == {
        ("US", 1): (3, 1, pytest.approx(2 / 3)), ("US", 2): (2, 0, pytest.approx(2 / 3)), ("US", 3): (1, 1, 0), (None, 1): (1, 0, 1),
    }


def test_reach_is_close_to_exact_and_ignores_repeats(spark, workdir):
    rng = random.Random(2)
    rows = [(f"v{rng.randrange(3000)}", rng.choice(["US", "us", None]), DAY + dt.timedelta(rng.choice([0, 1, 2, 8, 9, 30]))) for _ in range(20_000)]
    clean = spark.createDataFrame(rows, "video_id string, country_code string, trending_date date")
    late = clean.where("trending_date <= '2021-01-02'")
    path = f"{workdir}/sketches"
    for delivery in (clean.where("trending_date > '2021-01-01'"), late, late):
        sketches = reach.add_delivery(spark, delivery, path)
    got = {(r.country_code, r.trending_date, r.window_days): r.approx_videos for r in reach.rolling_reach(sketches).collect()}
    assert len(got) == 2 * len({(c, d) for _, c, d in rows})
    for (country, day, window), videos in got.items():
        exact = len({v for v, c, d in rows if c == country and 0 <= (day - d).days < window})
        assert abs(videos - exact) <= max(2, 0.05 * exact)


def test_rows_get_the_profile_valid_on_their_day(spark):
    rows = fact(spark, {("a", "US"): {0: 1, 2: 1, 3: 1}, ("b", "US"): {2: 1}}).withColumn("channel_title", F.when(F.col("video_id") == "a", "A"))
    rows = rows.union(rows.where("video_id = 'b'"))
    days = [DAY + dt.timedelta(n) for n in range(5)]
    versions = [("A", days[1], days[3], "one", 1.0), ("A", days[3], dt.date(9999, 12, 31), "two", 2.0), (None, days[0], dt.date(9999, 12, 31), "none", 3.0), ("a", days[0], days[4], "other", 4.0)]
    table = spark.createDataFrame(versions, "channel_title string, valid_from date, valid_to date, channel_key string, avg_views double").withColumn("channel_tier", F.lit("t"))
    got = sorted((r.video_id, (r.trending_date - DAY).days, r.channel_key, r.channel_avg_views) for r in history.with_profile_of_the_day(rows, table).collect())
    assert got == [("a", 0, None, None), ("a", 2, "one", 1.0), ("a", 3, "two", 2.0), ("b", 2, "none", 3.0), ("b", 2, "none", 3.0)]


def test_rows_without_a_channel_have_no_global_figures(spark):
    rows = [video(video_id="a", channel_title="A", country_code=c, views=v) for c, v in (("US", 10), ("GB", 30))]
    rows += [video(video_id="n", channel_title=None, country_code="US", views=1)]
    enriched = enrich_videos(clean_videos(raw_videos(spark, rows)), flatten_categories(standard_categories(spark)))
    got = {(r.channel_title, r.country_code): r for r in marts.channel_rankings(enriched, "2021-07-01 00:00:00").collect()}
    none, american = got[None, "US"], got["A", "US"]
    figures = ("countries_reached", "total_global_videos", "total_global_views", "avg_global_views", "avg_global_engagement", "total_viral_videos", "consistency_score")
    assert [none[f] for f in figures] == [None] * 7
    assert [american[f] for f in figures[:4]] == [2, 2, 40, 20.0]
    # NULL ranks first, so the other channel's rows share the second place.
    assert (none.global_views_rank, american.global_views_rank, american.global_reach_rank) == (1, 2, 2)
    assert (none.country_views_rank, american.country_views_rank) == (2, 1)


def test_a_video_without_a_known_market_has_an_empty_path(spark):
    rows = fact(spark, {("a", None): {1: 1}, ("a", "US"): {2: 1}, ("a", "GB"): {2: 1}, ("b", None): {1: 1}})
    got = {r.video_id: (r.path, r.markets) for r in analysis.video_country_path(rows).collect()}
    assert got == {"a": (["GB", "US"], 2), "b": ([], 0)}


def test_of_equal_load_times_the_later_arrival_wins(spark):
    rows = [video(views=900), video(views=20)]
    raw = raw_videos(spark, rows).withColumn("file", F.when(F.col("views") == 20, "later").otherwise("earlier"))
    enriched = enrich_videos(clean_videos(raw, ["file"]), flatten_categories(standard_categories(spark)), ["file"])
    assert trending_fact(enriched, "2021-07-01 00:00:00", arrival=("file",)).first().views == 20
    assert trending_fact(enriched, "2021-07-01 00:00:00").first().views == 900
