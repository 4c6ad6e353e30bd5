"""Channel history: hand cases, laws, and the one-pass replay against
applying every day's update in order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import raw_videos, standard_categories, video
from trendspark.operators import history
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories

DAY0 = dt.date(2021, 1, 4)


def rows_for(spark, plan):
    """plan: list of (channel, day offset, views)."""
    rows = []
    for i, (channel, offset, views) in enumerate(plan):
        day = DAY0 + dt.timedelta(days=offset)
        rows.append(video(
            video_id=f"v{i % 3}", channel_title=channel, views=views,
            trending_date=day.strftime("%y.%d.%m"),
            publish_time=dt.datetime(2021, 1, 1, 10, 0),
            load_timestamp=dt.datetime.combine(day, dt.time(6)),
            category_id=10 if i % 2 else 20,
        ))
    flat = flatten_categories(standard_categories(spark))
    return enrich_videos(clean_videos(raw_videos(spark, rows)), flat)


PLAN = [
    ("a", 0, 200_000), ("b", 0, 50), (None, 0, 10),
    ("a", 1, 280_000), ("b", 2, 0), ("c", 2, 3_000_000),
    ("a", 3, 1_000_000), ("b", 3, 99_000), (None, 4, 10),
    ("a", 5, 200_000), ("c", 5, 2_000_000), ("a", 6, 200_000), ("b", 6, 400_000),
]


def sequential(spark, enriched, first_day, last_day):
    hist = history.history_initial(enriched, first_day, dt.datetime.combine(first_day + dt.timedelta(days=1), dt.time()))
    day = first_day + dt.timedelta(days=1)
    while day <= last_day:
        state = history.channel_state(enriched, day)
        run_ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        # Materialize each day's small table so the plan does not grow day by day.
        hist = spark.createDataFrame(history.history_update(hist, state, day, run_ts).collect(), hist.schema)
        day += dt.timedelta(days=1)
    return hist


def as_rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted(tuple(norm(x) for x in r) for r in df.select(*history.HISTORY_COLUMNS).collect())


def test_replay_equals_daily_updates(spark):
    enriched = rows_for(spark, PLAN)
    last = DAY0 + dt.timedelta(days=7)
    assert as_rows(history.history_replay(enriched, DAY0, last)) == as_rows(sequential(spark, enriched, DAY0, last))


def test_history_laws(spark):
    enriched = rows_for(spark, PLAN)
    hist = history.history_replay(enriched, DAY0, DAY0 + dt.timedelta(days=7)).collect()
    by_channel = {}
    for r in hist:
        by_channel.setdefault(r.channel_title, []).append(r)
    for versions in by_channel.values():
        assert sum(v.is_current for v in versions) == 1
        spans = sorted((v.valid_from, v.valid_to) for v in versions)
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_from < a_to <= b_from


def profile(spark, channel, avg_views, tier):
    return spark.createDataFrame([(channel, avg_views, tier)], "channel_title string, avg_views double, channel_tier string")


@pytest.mark.parametrize(
    "old, new, changed",
    [(200_000, 240_000, False), (200_000, 240_001, True), (99_000, 100_000, True), (0, 50, False)],
)
def test_change_rule(spark, old, new, changed):
    from trendspark.functions.labels import channel_tier

    df = spark.createDataFrame([(float(old), float(new))], "o double, n double")
    got = df.select(history.changed(channel_tier("o"), F.col("o"), channel_tier("n"), F.col("n"), 0.2)).first()[0]
    assert got is changed


def test_update_twice_and_earlier_day(spark):
    enriched = rows_for(spark, PLAN)
    first = history.history_initial(enriched, DAY0, "2021-01-05 00:00:00")
    day = DAY0 + dt.timedelta(days=3)
    state = history.channel_state(enriched, day)
    once = spark.createDataFrame(history.history_update(first, state, day, "2021-01-08 00:00:00").collect(), first.schema)
    twice = history.history_update(once, state, day, "2021-01-08 00:00:00")
    assert as_rows(once) == as_rows(twice)
    closed = [r for r in once.collect() if not r.is_current]
    assert closed and all(r.valid_to == day for r in closed)
    with pytest.raises(history.HistoryOrderError):
        history.history_update(once, state, day - dt.timedelta(days=1), "2021-01-08 00:00:00")


def test_as_of_lookup(spark):
    enriched = rows_for(spark, PLAN)
    hist = history.history_replay(enriched, DAY0, DAY0 + dt.timedelta(days=7))
    on = history.history_as_of(hist, DAY0 + dt.timedelta(days=3)).collect()
    titles = [r.channel_title for r in on]
    assert titles
    assert len(titles) == len(set(titles))
    assert all(r.valid_from <= DAY0 + dt.timedelta(days=3) < r.valid_to for r in on)


def test_replay_laws_on_sample_tables(spark, sf001):
    from trendspark.plans import inputs, jobs

    hist = jobs.channel_history_replay(spark, sf001)
    current = hist.where("is_current")
    assert current.count() == current.select("channel_title").distinct().count() == hist.select("channel_title").distinct().count()
    final = history.channel_state(
        inputs.enriched(spark, sf001, "raw_videos", "raw_videos_batch"), dt.date(2021, 7, 7)
    ).collect()
    state = {r.channel_title: r for r in final}
    for r in current.collect():
        s = state[r.channel_title]
        assert r.channel_tier == s.channel_tier
        if r.avg_views > 0:
            assert abs(r.avg_views - s.avg_views) / r.avg_views <= 0.2 + 1e-12
    rows = hist.collect()
    spans = {}
    for r in rows:
        spans.setdefault(r.channel_title, []).append((r.valid_from, r.valid_to))
    for s in spans.values():
        s.sort()
        assert all(a[1] <= b[0] for a, b in zip(s, s[1:]))


def test_update_laws_on_sample_tables(spark, sf001):
    from trendspark.plans import jobs

    hist = jobs.channel_history_update(spark, sf001).collect()
    channels = {}
    for r in hist:
        channels.setdefault(r.channel_title, []).append(r)
    for versions in channels.values():
        assert sum(v.is_current for v in versions) == 1
        assert all(v.valid_from < v.valid_to for v in versions)
