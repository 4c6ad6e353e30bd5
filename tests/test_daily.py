"""The gated daily run: blocked by a failing staging check, published when
every blocking check passes, building on earlier runs into the same target,
and the quality profile always written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendspark.functions.labels import ACCEPTED_COUNTRIES
from trendspark.plans.daily import daily_run

TABLES = ("dim_channels", "dim_categories", "dim_channels_scd2", "mart_daily_trends",
          "mart_category_performance", "mart_channel_rankings", "mart_viral_analysis")


def steps(log):
    return {r.step: r for r in log.collect()}


def usable_inputs(spark, source, folder, last_day):
    """The rows up to ``last_day`` that pass every blocking check."""
    raw = spark.read.parquet(f"{source}/raw_videos.parquet")
    raw.where(
        F.col("video_id").isNotNull()
        & F.col("country_code").isin(ACCEPTED_COUNTRIES)
        & (F.coalesce(F.least("views", "likes", "dislikes", "comment_count"), F.lit(0)) >= 0)
        & (F.coalesce(F.col("views"), F.lit(0)) <= 1e9)
        & (F.to_date("trending_date", "yy.dd.MM") <= F.lit(last_day))
    ).write.parquet(f"{folder}/raw_videos.parquet")
    spark.read.parquet(f"{source}/raw_categories.parquet").write.parquet(f"{folder}/raw_categories.parquet")
    return folder


def test_blocked_run_still_reports_quality(spark, sf0001, workdir):
    log = steps(daily_run(spark, sf0001, target=f"{workdir}/run"))
    assert log["staging_gate"].status == "blocked"
    assert "fact" not in log
    assert log["quality_metrics"].status == "written" and log["quality_metrics"].rows > 0


def test_runs_into_one_target_build_on_each_other(spark, sf0001, workdir):
    target = f"{workdir}/run"
    runs = [dt.datetime(2021, 5, 1, 6), dt.datetime(2021, 7, 1, 6)]
    seen = []
    for n, run_ts in enumerate(runs):
        last_day = run_ts.date() - dt.timedelta(days=1)
        data = usable_inputs(spark, sf0001, f"{workdir}/inputs{n}", last_day)
        log = steps(daily_run(spark, data, target, run_ts))
        assert log["staging_gate"].status == "passed" and log["mart_gate"].status == "passed"
        for table in TABLES:
            assert log[table].status == "published"
            assert spark.read.parquet(log[table].detail).count() == log[table].rows
        profile = spark.read.parquet(f"{target}/data_quality_metrics")
        fact = spark.read.parquet(f"{target}/fct_trending_videos")
        seen.append({
            "profile": {r.metric_date: (r.total_records, r.calculated_at) for r in profile.collect()},
            "fact": {r.trending_video_key: r.updated_at for r in fact.collect()},
            "raw": spark.read.parquet(f"{data}/raw_videos.parquet").where("not video_error_or_removed").select("video_id", "country_code", "trending_date").distinct().count(),
        })
    first, second = seen
    for kind in ("profile", "fact"):
        assert first[kind].items() <= second[kind].items() and len(first[kind]) < len(second[kind])
    assert [len(s["fact"]) for s in seen] == [s["raw"] for s in seen]
    history = spark.read.parquet(f"{target}/dim_channels_scd2").collect()
    closed = [r for r in history if not r.is_current]
    assert closed and {r.valid_to for r in closed} == {runs[1].date()}
    current = [r.channel_title for r in history if r.is_current]
    assert len(current) == len(set(current))
