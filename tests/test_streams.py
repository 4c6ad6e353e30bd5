"""Streaming jobs equal their batch forms, also after a restart."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from trendspark.operators.analysis import daily_country_counts
from trendspark.operators.fact import trending_fact
from trendspark.plans import inputs
from trendspark.plans.streams import delivery_glob
from trendspark.streaming.deliveries import run_daily_country_counts, run_fact_stream
from trendspark.schemas import FACT_COLUMNS


def rows(df, cols):
    def key(v):
        return (v is None, round(v, 9) if isinstance(v, float) else v if v is not None else 0)
    return sorted((tuple(key(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def copy_delivery(data_root, name, folder):
    shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")


def test_fact_stream_equals_batch_and_survives_restart(spark, data_root, workdir):
    landing = f"{workdir}/landing"
    import os

    os.makedirs(landing)
    copy_delivery(data_root, "raw_videos", landing)
    flat = inputs.flat_categories(spark, f"{data_root}/sf0.001")
    args = (spark, f"{landing}/*.parquet", flat, f"{workdir}/fact", f"{workdir}/ckpt", f"{workdir}/stage")
    run_fact_stream(*args)
    copy_delivery(data_root, "raw_videos_batch", landing)
    streamed = run_fact_stream(*args)
    again = run_fact_stream(*args)
    both = inputs.enriched(spark, f"{data_root}/sf0.001", "raw_videos", "raw_videos_batch")
    batch = trending_fact(both, "2021-07-01 00:00:00")
    cols = [c for c in FACT_COLUMNS if c != "updated_at"]
    assert rows(streamed, cols) == rows(batch, cols)
    assert rows(again, cols) == rows(streamed, cols)


def test_daily_counts_stream_restart_does_not_double(spark, data_root, workdir):
    source = delivery_glob(f"{data_root}/sf0.001", "raw_videos")
    args = (spark, source, f"{workdir}/counts", f"{workdir}/ckpt", f"{workdir}/stage")
    first = run_daily_country_counts(*args)
    first_rows = rows(first, first.columns)
    second = run_daily_country_counts(*args)
    expected = daily_country_counts(inputs.clean(spark, f"{data_root}/sf0.001"))
    assert rows(second, second.columns) == first_rows == rows(expected, second.columns)
    assert second.agg(F.sum("rows")).first()[0] == inputs.clean(spark, f"{data_root}/sf0.001").count()
