"""Where a job's inputs come from, and the delivery calendar they follow.

A data folder holds one Parquet table per raw input: ``raw_videos`` (the
daily trending lists), ``raw_videos_batch`` (the next week's delivery),
``raw_videos_wide`` (a later delivery with an extra column) and
``raw_categories`` (per-market category documents).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendspark.operators.fact import trending_fact
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.sources.raw import read_raw_categories, read_raw_videos

RAW_VIDEOS = "raw_videos"
RAW_VIDEOS_BATCH = "raw_videos_batch"
RAW_VIDEOS_WIDE = "raw_videos_wide"
RAW_CATEGORIES = "raw_categories"

# The column that the later, wider deliveries add.
LANGUAGE = T.StructField("default_audio_language", T.StringType())

# Columns that no table built from the enriched rows uses.
LONG_TEXTS = ("description", "tags", "thumbnail_link")


@dataclass(frozen=True)
class Deliveries:
    """Run clock of the deliveries: when each one is loaded, and the days
    the history and freshness jobs evaluate."""

    first_run_ts: dt.datetime = dt.datetime(2021, 7, 1)
    batch_run_ts: dt.datetime = dt.datetime(2021, 7, 8)
    wide_run_ts: dt.datetime = dt.datetime(2021, 7, 9)
    history_as_of: dt.date = dt.date(2021, 6, 30)
    batch_as_of: dt.date = dt.date(2021, 7, 7)
    wide_as_of: dt.date = dt.date(2021, 7, 8)
    replay_first_day: dt.date = dt.date(2021, 1, 4)
    freshness_as_of: dt.date = dt.date(2021, 7, 8)
    backfill_start: dt.date = dt.date(2021, 6, 21)
    backfill_end: dt.date = dt.date(2021, 6, 30)
    backfill_run_ts: dt.datetime = dt.datetime(2021, 7, 10)
    point_in_time: dt.date = dt.date(2021, 3, 15)


DELIVERIES = Deliveries()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_videos(spark: SparkSession, data_dir: str, name: str = RAW_VIDEOS) -> DataFrame:
    return read_raw_videos(spark, table_path(data_dir, name))


def raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_categories(spark, table_path(data_dir, RAW_CATEGORIES))


def flat_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_categories(raw_categories(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, name: str = RAW_VIDEOS) -> DataFrame:
    return clean_videos(raw_videos(spark, data_dir, name))


def enriched(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Enriched rows of one or more deliveries together (default raw_videos)."""
    names = names or (RAW_VIDEOS,)
    flat = flat_categories(spark, data_dir)
    frames = [enrich_videos(clean(spark, data_dir, n), flat) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def enriched_with_language(spark: SparkSession, data_dir: str, name: str = RAW_VIDEOS_WIDE) -> DataFrame:
    """Enriched rows of a wide delivery, with the videos' audio language."""
    raw = read_raw_videos(spark, table_path(data_dir, name), [LANGUAGE])
    keep = (LANGUAGE.name,)
    return enrich_videos(clean_videos(raw, keep), flat_categories(spark, data_dir), keep)


def fact_rows(
    spark: SparkSession,
    data_dir: str,
    run_ts: dt.datetime = DELIVERIES.first_run_ts,
    *names: str,
) -> DataFrame:
    """The fact rows a full load of the deliveries would store."""
    return trending_fact(enriched(spark, data_dir, *names), run_ts)
