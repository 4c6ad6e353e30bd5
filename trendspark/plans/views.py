"""Staged rows as named views that store nothing.

The views read the raw tables through the session's catalog.  Rows that are
inserted into a raw table by its name therefore show in the views at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans import inputs
from trendspark.session import new_work_dir
from trendspark.sources.tables import materialize, publish_view

STAGING_VIEWS = ("clean_videos", "flatten_categories", "enrich_videos")


def publish_views(spark: SparkSession, videos_table: str, categories_table: str) -> None:
    """Publish the cleaned videos, flattened categories and enriched videos of
    two catalog tables under the names in ``STAGING_VIEWS``."""
    clean = clean_videos(spark.table(videos_table))
    flat = flatten_categories(spark.table(categories_table))
    for name, rows in zip(STAGING_VIEWS, (clean, flat, enrich_videos(clean, flat))):
        publish_view(rows, name)


def _summary(spark: SparkSession, delivery: int) -> DataFrame:
    """Rows and latest load time of each view as it reads now."""
    out = None
    for name in STAGING_VIEWS:
        view = spark.table(name).agg(F.count("*").alias("row_count"), F.max("load_timestamp").alias("latest_load"))
        view = view.select(F.lit(name).alias("view_name"), F.lit(delivery).alias("delivery"), "row_count", "latest_load")
        out = view if out is None else out.unionByName(view)
    return materialize(out, "view-summary")


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once, add the next delivery to the raw table, and
    report what each view holds before (delivery 1) and after (2)."""
    base, run = new_work_dir(spark, "raw-tables"), uuid.uuid4().hex[:8]
    videos, categories = f"raw_videos_{run}", f"raw_categories_{run}"
    inputs.raw_videos(spark, data_dir).write.option("path", f"{base}/{videos}").saveAsTable(videos)
    inputs.raw_categories(spark, data_dir).write.option("path", f"{base}/{categories}").saveAsTable(categories)
    publish_views(spark, videos, categories)
    before = _summary(spark, 1)
    inputs.raw_videos(spark, data_dir, inputs.RAW_VIDEOS_BATCH).write.insertInto(videos)
    return before.unionByName(_summary(spark, 2))
