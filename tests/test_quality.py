"""Quality profile, checks and gates on hand-built daily series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendspark.operators import quality

START = dt.date(2024, 1, 1)


def fact_with_counts(spark, counts, start=START):
    rows = []
    for i, n in enumerate(counts):
        day = start + dt.timedelta(days=i)
        rows += [(f"{i}-{j}", day, 1, 0, 0, 0.0) for j in range(n)]
    return spark.createDataFrame(
        rows, "trending_video_key string, trending_date date, views long, likes long, dislikes long, engagement_rate double"
    )


def test_freshness(spark):
    fact = fact_with_counts(spark, [1])
    assert quality.check_freshness(fact, START + dt.timedelta(days=7)).count() == 0
    late = quality.check_freshness(fact, START + dt.timedelta(days=8)).collect()
    assert [(r.latest_date, r.days_since_last_load) for r in late] == [(START, 8)]
    assert quality.check_freshness(fact.limit(0), START).count() == 0


def test_volume_anomaly_excludes_current_day(spark):
    fact = fact_with_counts(spark, [100, 102, 98, 101, 99, 100, 100, 1000])
    got = quality.check_volume_anomaly(fact).collect()
    assert len(got) == 1 and got[0].z_score == pytest.approx(697.14, abs=0.01)
    assert quality.check_volume_anomaly(fact, include_current=True).count() == 0


def test_volume_stability(spark):
    fact = fact_with_counts(spark, [100, 50, 24])
    got = quality.check_volume_stability(fact).collect()
    assert [(r.record_count, r.previous_count) for r in got] == [(24, 50)]
    assert got[0].pct_change == pytest.approx(0.52)


def profile_rows(spark, counts):
    rows = []
    for i, (total, zeros) in enumerate(counts):
        day = START + dt.timedelta(days=i)
        for j in range(total):
            rows.append((f"v{i}-{j}", "c", "US", day, 0 if j < zeros else 10, 1, 1, False, 0.1, 1))
    return spark.createDataFrame(
        rows,
        "video_id string, channel_title string, country_code string, trending_date date, views long, "
        "likes long, dislikes long, comments_disabled boolean, engagement_rate double, days_to_trend int",
    )


def test_zero_view_flag_threshold(spark):
    metrics = quality.quality_metrics(profile_rows(spark, [(100, 5), (100, 6)]), "2024-02-01 00:00:00")
    assert [r.high_zero_views_flag for r in metrics.orderBy("metric_date").collect()] == [False, True]


def test_volume_drop_flag_and_seed(spark):
    rows = profile_rows(spark, [(100, 0), (50, 0), (24, 0)])
    full = quality.quality_metrics(rows, "2024-02-01 00:00:00").orderBy("metric_date").collect()
    assert [r.volume_drop_flag for r in full] == [False, False, True]
    stored = quality.quality_metrics(rows.where(F.col("trending_date") < START + dt.timedelta(days=2)),
                                     "2024-02-01 00:00:00")
    step = quality.quality_metrics_increment(stored, rows, "2024-02-02 00:00:00").collect()
    assert [(r.metric_date, r.volume_drop_flag) for r in step] == [(START + dt.timedelta(days=2), True)]


def test_gate_blocks_only_on_errors(spark):
    df = spark.createDataFrame([(None, 2), ("a", -1)], "k string, n long")
    warn_only = quality.gate([quality.row_check_counts("t", df, [quality.between("n", 0, None, "warn")])])
    assert [r.blocked for r in warn_only.collect()] == [False]
    both = quality.gate([
        quality.row_check_counts("t", df, [quality.not_null("k"), quality.between("n", 0, None, "warn")]),
        quality.unique_check_count("t", df, "k"),
    ]).collect()
    assert {(r.column_name, r.check_type): (r.failures, r.status) for r in both} == {
        ("k", "not_null"): (1, "fail"), ("n", "range"): (1, "fail"), ("k", "unique"): (0, "pass"),
    }
    assert all(r.blocked for r in both)
    with pytest.raises(quality.GateFailed):
        quality.enforce(quality.gate([quality.row_check_counts("t", df, [quality.not_null("k")])]))


def test_every_check_fails_on_some_input(spark):
    df = spark.createDataFrame([("US", 1, "x"), ("us", -5, "x"), (None, None, "y")], "c string, n long, k string")
    assert quality.check_not_null(df, "c").count() == 1
    assert quality.check_unique(df, "k").count() == 1
    assert quality.check_accepted_values(df, "c", ["US"]).count() == 1
    assert quality.check_expression(df, F.col("n") >= 0).count() == 1
    assert quality.check_between(df, "n", 0, 1).count() == 1
    fact = spark.createDataFrame(
        [("v", "US", START, -1, 0, 0, 0, "ch")],
        "video_id string, country_code string, trending_date date, views long, likes long, "
        "dislikes long, comment_count long, channel_title string",
    )
    assert quality.check_negative_counters(fact).count() == 1
    dim = spark.createDataFrame([("other",)], "channel_title string")
    assert quality.check_orphans(fact, dim).collect()[0].orphaned_records == 1


def test_type_check(spark):
    from pyspark.sql import types as T

    from trendspark.schemas import FACT_SCHEMA

    assert quality.check_types(spark, FACT_SCHEMA, FACT_SCHEMA).count() == 0
    text_date = T.StructType([
        T.StructField("trending_date", T.StringType()) if f.name == "trending_date" else f
        for f in FACT_SCHEMA.fields
    ])
    bad = quality.check_types(spark, text_date, FACT_SCHEMA).collect()
    assert [(r.column_name, r.expected_type, r.actual_type) for r in bad] == [("trending_date", "date", "string")]


def test_null_channel_is_always_an_orphan(spark):
    fact = spark.createDataFrame([(None,), (None,), ("kept",), ("gone",)], "channel_title string")
    dim = spark.createDataFrame([(None,), ("kept",)], "channel_title string")
    got = {r.channel_title: r.orphaned_records for r in quality.check_orphans(fact, dim).collect()}
    assert got == {None: 2, "gone": 1}
