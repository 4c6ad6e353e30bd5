"""Table replacement, written schemas and repeated keys."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_videos, standard_categories, video
from trendspark.operators import analysis, history, quality
from trendspark.operators.fact import trending_fact
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans import jobs
from trendspark.plans.inputs import DELIVERIES
from trendspark.plans.loads import load_fact, upsert_fact
from trendspark.schemas import FACT_SCHEMA
from trendspark.sources.tables import RepeatedKey, stored_schema, write_table

RUN = dt.datetime(2021, 7, 1)


def test_writing_a_table_again_replaces_every_partition(spark, workdir):
    path = f"{workdir}/days"
    write_table(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "day int, n int"), path, "day")
    write_table(spark.createDataFrame([(5, 5)], "day int, n int"), path, "day")
    assert [r.day for r in spark.read.parquet(path).collect()] == [5]


def test_a_fact_with_a_text_date_is_reported(spark, workdir):
    enriched = enrich_videos(clean_videos(raw_videos(spark, [video()])), flatten_categories(standard_categories(spark)))
    fact = trending_fact(enriched, RUN)
    path = f"{workdir}/fact"
    write_table(fact.withColumn("trending_date", F.col("trending_date").cast("string")), path, "trending_date")
    assert quality.check_types(spark, stored_schema(spark, path), FACT_SCHEMA).count() == 1
    load_fact(spark, fact, path)
    assert quality.check_types(spark, stored_schema(spark, path), FACT_SCHEMA).count() == 0


def test_a_repeated_key_stops_a_load(spark, workdir):
    enriched = enrich_videos(clean_videos(raw_videos(spark, [video()])), flatten_categories(standard_categories(spark)))
    fact = trending_fact(enriched, RUN)
    with pytest.raises(RepeatedKey):
        load_fact(spark, fact.union(fact), f"{workdir}/fact")
    load_fact(spark, fact, f"{workdir}/fact")
    with pytest.raises(RepeatedKey):
        upsert_fact(spark, fact.union(fact), f"{workdir}/fact", workdir)


def test_microseconds_tell_rows_apart(spark):
    at = dt.datetime(2017, 11, 12, 17, 0, 0, 1)
    rows = [video(), video(publish_time=at), video(publish_time=at)]
    report = analysis.raw_duplicate_report(raw_videos(spark, rows)).first()
    assert (report.rows, report.exact_repeats) == (3, 1)


def test_quotes_go_from_a_tag_with_a_line_break(spark):
    clean = clean_videos(raw_videos(spark, [video(tags='"one\ntwo"|b')]))
    assert {r.tag for r in analysis.normalized_tags(clean).collect()} == {"one\ntwo", "b"}


def test_history_refuses_a_day_before_its_rows(spark):
    from trendspark.operators.history import HistoryOrderError

    rows = [video(trending_date="21.05.01"), video(trending_date="21.18.01", views=9)]
    enriched = enrich_videos(clean_videos(raw_videos(spark, rows)), flatten_categories(standard_categories(spark)))
    stored = history.history_initial(enriched, dt.date(2021, 1, 20), RUN)
    with pytest.raises(HistoryOrderError):
        history.history_update(stored, stored, dt.date(2021, 1, 5), RUN)


def test_a_stored_table_is_replaced_in_its_folder(spark, sf0001, workdir):
    for job, table in [(jobs.channel_dimension, "dim_channels"), (jobs.category_dimension, "dim_categories")]:
        job(spark, sf0001, target=workdir)
        later = dataclasses.replace(DELIVERIES, first_run_ts=dt.datetime(2021, 7, 2))
        again = job(spark, sf0001, later, workdir)
        stored = spark.read.parquet(f"{workdir}/{table}")
        assert stored.count() == again.count() > 0
        assert [r[0] for r in stored.select("updated_at").distinct().collect()] == [later.first_run_ts]
