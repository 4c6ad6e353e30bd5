"""Fact loads: strict append, restart after a stop, rerun, upsert, drift."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import raw_videos, standard_categories, video
from trendspark.operators.fact import trending_fact
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans.loads import (
    LoadInterrupted,
    append_fact,
    load_fact,
    read_fact,
    upsert_fact,
)
from trendspark.sources.raw import SchemaMismatch, read_raw_videos


def fact_for(spark, days, run_ts="2021-07-01 00:00:00", views=1000, loaded_hour=6):
    rows = [
        video(video_id=f"v{d}", trending_date=dt.date(2021, 1, d).strftime("%y.%d.%m"), views=views,
              load_timestamp=dt.datetime(2021, 1, d, loaded_hour))
        for d in days
    ]
    flat = flatten_categories(standard_categories(spark))
    return trending_fact(enrich_videos(clean_videos(raw_videos(spark, rows)), flat), run_ts)


def dates(df):
    return sorted(r.trending_date.day for r in df.select("trending_date").collect())


def test_append_keeps_only_later_days(spark, workdir):
    path = f"{workdir}/fact"
    load_fact(spark, fact_for(spark, range(1, 11)), path)
    out = append_fact(spark, fact_for(spark, [9, 10, 11], "2021-07-08 00:00:00"), path, "run2")
    assert dates(out) == list(range(1, 12))
    assert out.where(F.col("trending_date") == dt.date(2021, 1, 10)).first().updated_at == dt.datetime(2021, 7, 1)


def test_append_into_missing_table_takes_all(spark, workdir):
    out = append_fact(spark, fact_for(spark, [9, 10, 11]), f"{workdir}/fact", "first")
    assert dates(out) == [9, 10, 11]


def test_stop_restart_and_rerun(spark, workdir):
    clean_path, drill_path = f"{workdir}/clean", f"{workdir}/drill"
    for path in (clean_path, drill_path):
        load_fact(spark, fact_for(spark, range(1, 6)), path)
    batch = fact_for(spark, range(3, 12), "2021-07-08 00:00:00")
    expected = sorted(map(tuple, append_fact(spark, batch, clean_path, "r").collect()))
    with pytest.raises(LoadInterrupted):
        append_fact(spark, batch, drill_path, "r", interrupt_after=2)
    assert dates(read_fact(spark, drill_path)) == [1, 2, 3, 4, 5, 6, 7]
    append_fact(spark, batch, drill_path, "r")
    again = append_fact(spark, batch, drill_path, "r")
    assert sorted(map(tuple, again.collect())) == expected


def test_upsert_replaces_and_inserts(spark, workdir):
    path = f"{workdir}/fact"
    load_fact(spark, fact_for(spark, [1, 2, 3]), path)
    merged = upsert_fact(spark, fact_for(spark, [2, 4], "2021-07-08 00:00:00", views=5), path, f"{workdir}/stage")
    got = {r.trending_date.day: (r.views, r.updated_at.day) for r in merged.collect()}
    assert got == {1: (1000, 1), 2: (5, 8), 3: (1000, 1), 4: (5, 8)}
    assert merged.select("trending_video_key").distinct().count() == 4


def test_load_refuses_changed_fact_columns(spark, workdir):
    rows = fact_for(spark, [1])
    with pytest.raises(SchemaMismatch):
        append_fact(spark, rows.withColumn("extra", F.lit(1)), f"{workdir}/fact", "x")


def test_raw_reader_accepts_extra_and_rejects_missing(spark, workdir, data_root):
    wide = read_raw_videos(spark, f"{data_root}/sf0.001/raw_videos_wide.parquet")
    assert "default_audio_language" not in wide.columns and len(wide.columns) == 18
    broken = f"{workdir}/broken"
    spark.read.parquet(f"{data_root}/sf0.001/raw_videos.parquet").drop("views").write.parquet(broken)
    with pytest.raises(SchemaMismatch):
        read_raw_videos(spark, broken)
    retyped = f"{workdir}/retyped"
    (spark.read.parquet(f"{data_root}/sf0.001/raw_videos.parquet")
     .withColumn("views", F.col("views").cast("string")).write.parquet(retyped))
    with pytest.raises(SchemaMismatch):
        read_raw_videos(spark, retyped)


def test_daily_replay_equals_sequential_loads(spark, workdir):
    from trendspark.operators.fact import replay_daily_loads

    def row(vid, day, loaded_day, views=1000, country="US"):
        return video(video_id=vid, country_code=country, views=views,
                     trending_date=dt.date(2021, 1, day).strftime("%y.%d.%m"),
                     load_timestamp=dt.datetime(2021, 1, loaded_day, 6))

    plan = [
        row("a", 1, 1), row("b", 1, 1), row("a", 2, 2), row("b", 2, 2), row("b", 2, 2),
        row("c", 1, 3), row("a", 2, 3, views=9), row("a", 3, 3), row("d", 3, 4, country=None),
        row("e", 2, 5), row("a", 4, 5), row("a", 4, 5, views=7), row("f", 4, 6), row("g", 6, 8),
    ]
    flat = flatten_categories(standard_categories(spark))
    enriched = enrich_videos(clean_videos(raw_videos(spark, plan)), flat).cache()
    path = f"{workdir}/fact"
    for day in sorted({r["load_timestamp"].date() for r in plan}):
        run = enriched.where(F.to_date("load_timestamp") == F.lit(day))
        append_fact(spark, trending_fact(run, dt.datetime.combine(day, dt.time())), path, str(day))
    want = sorted(map(tuple, read_fact(spark, path).collect()))
    got = sorted(map(tuple, replay_daily_loads(enriched).collect()))
    assert got == want
    assert len(got) == 7


def test_fact_key_unique_after_load(spark, sf0001):
    from trendspark.plans import jobs

    fact = jobs.load_trending_fact(spark, sf0001)
    assert fact.count() == fact.select("trending_video_key").distinct().count()


def test_new_rows_bound(spark):
    from trendspark.operators.fact import new_rows

    df = spark.createDataFrame([(dt.date(2021, 1, d),) for d in (9, 10, 11)], "trending_date date")
    assert [r[0].day for r in new_rows(df, dt.date(2021, 1, 10)).collect()] == [11]
    assert new_rows(df, None).count() == 3


def test_schema_change_policies(spark):
    from trendspark.sources import SchemaDrift, apply_schema_change, publish_view

    stored = spark.createDataFrame([(1, "a")], "id long, name string")
    wider = spark.createDataFrame([(2, "b", "x")], "id long, name string, extra string")
    with pytest.raises(SchemaDrift):
        apply_schema_change(wider, stored, "fail")
    batch, old = apply_schema_change(wider, stored, "append_new_columns")
    merged = old.unionByName(batch).orderBy("id").collect()
    assert [tuple(r) for r in merged] == [(1, "a", None), (2, "b", "x")]
    cut, _ = apply_schema_change(wider, stored, "ignore")
    assert cut.columns == ["id", "name"]
    publish_view(stored, "stored_rows")
    assert spark.sql("SELECT count(*) FROM stored_rows").first()[0] == 1
