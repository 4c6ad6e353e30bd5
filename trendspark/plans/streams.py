"""Stream jobs over the deliveries of a data folder.

The delivery files of the folder are the stream's source; ``raw_videos``
arrives first and ``raw_videos_batch`` after it.  Each job drains the source,
restarts once from its checkpoint (which must find nothing new) and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.plans import inputs
from trendspark.plans.inputs import RAW_VIDEOS, RAW_VIDEOS_BATCH
from trendspark.schemas import FACT_COLUMNS
from trendspark.session import new_work_dir
from trendspark.streaming.alerts import run_breakout_alerts
from trendspark.streaming.deliveries import (
    run_daily_country_counts,
    run_fact_stream,
    run_quality_stream,
)


def delivery_glob(data_dir: str, *names: str) -> str:
    """A file glob matching the named delivery tables of ``data_dir``.

    A file stream reads folders or globs, never a bare file path, so even a
    single table is named through a glob alternative.
    """
    return f"{data_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"


def stream_trending_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact maintained from the deliveries read as a stream."""
    base = new_work_dir(spark, "stream-fact")
    flat = inputs.flat_categories(spark, data_dir)
    source = delivery_glob(data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    args = (spark, source, flat, f"{base}/fct_trending_videos", f"{base}/checkpoint", f"{base}/staging")
    run_fact_stream(*args)
    fact = run_fact_stream(*args)
    return fact.select(*[c for c in FACT_COLUMNS if c != "updated_at"])


def stream_daily_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rows and distinct videos per day and market over the stream."""
    base = new_work_dir(spark, "stream-counts")
    source = delivery_glob(data_dir, RAW_VIDEOS)
    args = (spark, source, f"{base}/counts", f"{base}/checkpoint", f"{base}/staging")
    run_daily_country_counts(*args)
    return run_daily_country_counts(*args)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality profile maintained over the stream."""
    base = new_work_dir(spark, "stream-quality")
    flat = inputs.flat_categories(spark, data_dir)
    source = delivery_glob(data_dir, RAW_VIDEOS)
    args = (spark, source, flat, f"{base}/quality", f"{base}/checkpoint")
    run_quality_stream(*args)
    return run_quality_stream(*args)


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each recent video that reaches ten million views in a
    market, raised while the deliveries are read as a stream."""
    base = new_work_dir(spark, "stream-alerts")
    source = delivery_glob(data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    args = (spark, source, f"{base}/alerts", f"{base}/checkpoint")
    run_breakout_alerts(*args)
    return run_breakout_alerts(*args)
