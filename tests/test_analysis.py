"""Reports checked against brute-force Python over small built rows and
against laws over the sample tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from builders import raw_videos, standard_categories, video
from trendspark.functions.labels import ACCEPTED_COUNTRIES
from trendspark.functions.stats import null_safe_join
from trendspark.operators import analysis
from trendspark.operators.fact import trending_fact
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans import inputs


def fact_of(spark, spec):
    """spec: (video, country, day, views)."""
    raws = [video(video_id=v, country_code=c, views=n, trending_date=dt.date(2021, 1, d).strftime("%y.%d.%m"),
                  load_timestamp=dt.datetime(2021, 1, d, 6)) for v, c, d, n in spec]
    flat = flatten_categories(standard_categories(spark))
    return trending_fact(enrich_videos(clean_videos(raw_videos(spark, raws)), flat), "2021-07-01 00:00:00")


SPEC = [
    ("a", "US", 1, 10), ("a", "US", 2, 20), ("a", "US", 4, 60), ("a", "GB", 3, 5),
    ("b", "US", 1, 11_000_000), ("b", "CA", 2, 9), ("b", None, 2, 12_000_000), ("b", None, 3, 1),
    ("c", "BR", 5, 1), ("c", "us", 5, 2),
]


def test_runs_brute_force(spark):
    got = sorted((tuple(r) for r in analysis.video_trending_runs(fact_of(spark, SPEC)).collect()), key=repr)
    want = []
    by_pair = {}
    for v, c, d, n in SPEC:
        by_pair.setdefault((v, c), []).append((d, n))
    for (v, c), days in by_pair.items():
        days.sort()
        run = [days[0]]
        for d, n in days[1:] + [(None, None)]:
            if d is not None and d == run[-1][0] + 1:
                run.append((d, n))
                continue
            start, end = run[0], run[-1]
            want.append((v, c, dt.date(2021, 1, start[0]), dt.date(2021, 1, end[0]), end[0] - start[0] + 1,
                         start[1], end[1], end[1] - start[1]))
            run = [(d, n)]
    assert got == sorted(want, key=repr)


def test_pair_overlap_brute_force(spark):
    fact = fact_of(spark, SPEC)
    got = {(r.country_a, r.country_b): (r.videos_a, r.videos_b, r.shared_videos, r.jaccard)
           for r in analysis.country_pair_overlap(fact).collect()}
    markets = {}
    for v, c, _, _ in SPEC:
        if c in ACCEPTED_COUNTRIES:
            markets.setdefault(c, set()).add(v)
    assert len(got) == 45
    for a, b in itertools.combinations(sorted(ACCEPTED_COUNTRIES), 2):
        sa, sb = markets.get(a, set()), markets.get(b, set())
        shared = len(sa & sb)
        jac = shared / len(sa | sb) if shared else 0.0
        assert got[(a, b)] == (len(sa), len(sb), shared, pytest.approx(jac))


def test_breakouts_and_lifecycle(spark):
    fact = fact_of(spark, SPEC)
    b = {(r.video_id, r.country_code): r for r in analysis.viral_breakouts(fact).collect()}
    assert set(b) == {("b", "US"), ("b", None)}
    assert b[("b", None)].breakout_date == dt.date(2021, 1, 2) and b[("b", None)].days_before == 0
    life = {r.video_id: r for r in analysis.video_lifecycle(fact).collect()}
    assert life["b"].first_country == "US" and life["b"].countries == 2 and life["b"].trending_rows == 4
    assert life["c"].first_country == "BR"


def test_tag_normalization(spark):
    # Made-up tag strings with quotes, case and blanks.
    raws = [video(video_id="x", tags=' "Cats" | cats |DOGS||[none]| "" '), video(video_id="y", tags="Dogs")]
    tags = analysis.top_tags_by_country(clean_videos(raw_videos(spark, raws))).collect()
    assert sorted((r.tag, r.videos, r.tag_rank) for r in tags) == [("cats", 1, 2), ("dogs", 2, 1)]


def clean_of(spark, spec):
    """spec: (channel, video, market, day of January 2021; the 4th is a Monday)."""
    raws = [video(channel_title=ch, video_id=v, country_code=c, trending_date=dt.date(2021, 1, d).strftime("%y.%d.%m"))
            for ch, v, c, d in spec]
    return clean_videos(raw_videos(spark, raws))


def test_retention_counts_videos_that_stay(spark):
    spec = [
        ("A", "v1", "US", 4), ("A", "v1", "US", 4), ("A", "v1", "GB", 11), ("A", "v2", "US", 5),
        ("A", "v3", "US", 12), ("A", "v2", "US", 19), (None, "v4", "US", 3), ("B", "v5", "US", 19),
    ]
    got = {(r.channel_title, r.iso_year, r.iso_week): (r.previous_videos, r.retained_videos, r.retention)
           for r in analysis.channel_retention(clean_of(spark, spec)).collect()}
    # Week 53 of 2020 ends on January 3; the last week of the input is week 3.
    assert got == {("A", 2021, 2): (2, 1, 0.5), ("A", 2021, 3): (2, 0, 0.0), (None, 2021, 1): (1, 0, 0.0)}


def test_category_lift_against_earlier_weeks(spark):
    columns = "country_code string, category_name string, trending_date date"
    weeks = {4: "MMMG", 11: "MG", 25: "GG"}  # no rows in the week of the 18th
    names = {"M": "Music", "G": None}
    rows = [("US", names[c], dt.date(2021, 1, d)) for d, cats in weeks.items() for c in cats]
    got = {(r.category_name, r.iso_week): (r.trending_rows, r.share, r.baseline_share, r.lift)
           for r in analysis.category_trend_lift(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        ("Music", 1): (3, 0.75, None, None), (None, 1): (1, 0.25, None, None),
        ("Music", 2): (1, 0.5, 0.75, pytest.approx(2 / 3)), (None, 2): (1, 0.5, 0.25, 2.0),
        ("Music", 4): (0, 0.0, 0.625, 0.0), (None, 4): (2, 1.0, 0.375, pytest.approx(8 / 3)),
    }


def test_run_days_sum_to_rows(spark, sf001):
    fact = inputs.fact_rows(spark, sf001)
    runs = analysis.video_trending_runs(fact)
    assert runs.agg(F.sum("run_days")).first()[0] == fact.count()


def test_shares_sum_to_one(spark, sf001):
    fact = inputs.fact_rows(spark, sf001)
    sums = analysis.category_daily_share(fact).groupBy("trending_date", "country_code").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    heat = analysis.publish_time_heatmap(fact).groupBy("country_code").agg(F.sum("share").alias("s"))
    assert heat.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_approximations_within_bounds(spark, sf001):
    clean = inputs.clean(spark, sf001)
    approx = analysis.approx_daily_unique_videos(clean)
    exact = analysis.daily_country_counts(clean)
    joined = null_safe_join(exact, approx, ["trending_date", "country_code"]).collect()
    assert len(joined) == approx.count()
    assert all(r.approx_videos is not None and r.videos is not None for r in joined)
    assert all(abs(r.approx_videos - r.videos) <= max(2, 0.05 * r.videos) for r in joined)
    enriched = inputs.enriched(spark, sf001)
    values = {}
    for r in enriched.select("trending_date", "views").collect():
        values.setdefault(r.trending_date, []).append(r.views)
    for r in analysis.approx_daily_median_views(enriched).collect():
        vs = sorted(values[r.trending_date])
        n = len(vs)
        lo, hi = vs[max(1, math.ceil(0.49 * n)) - 1], vs[min(n, math.ceil(0.51 * n)) - 1]
        assert lo <= r.approx_median_views <= hi


def test_approx_quantiles_rank_error(spark, sf001):
    enriched = inputs.enriched(spark, sf001).where(F.col("category_name").isNotNull())
    values = {}
    for r in enriched.select("country_code", "category_name", "views").collect():
        values.setdefault((r.country_code, r.category_name), []).append(r.views)
    got = analysis.approx_category_view_quantiles(enriched).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.country_code, r.category_name)])
        n = len(vs)
        for q, v in ((0.5, r.approx_median_views), (0.9, r.approx_p90_views)):
            lo = vs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = vs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi
