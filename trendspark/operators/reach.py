"""Distinct videos over any range of days, from small daily summaries.

Distinct counts of single days cannot be added up, but their sketches can be
merged.  A day and market keeps one sketch of some kilobytes; a range of days
is answered from the sketches alone, without reading a trending row again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.sources.tables import materialize, overwrite_partitions, read_table, table_exists

SKETCH_BITS = 14  # 0.8 % standard error
DAY = "trending_date"


def daily_sketches(clean: DataFrame) -> DataFrame:
    """One sketch of the trending video ids per market and day."""
    return clean.groupBy("country_code", DAY).agg(F.hll_sketch_agg("video_id", SKETCH_BITS).alias("videos"))


def add_delivery(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Merge a delivery into the stored sketches.  Only the days it contains
    are rewritten, and a delivery taken in twice changes nothing."""
    fresh = materialize(daily_sketches(clean), "sketches")
    merged = fresh
    if table_exists(spark, path):
        stored = read_table(spark, path, fresh.schema).join(fresh.select(DAY).distinct(), DAY, "left_semi")
        both = stored.select(*fresh.columns).union(fresh)
        merged = materialize(both.groupBy("country_code", DAY).agg(F.hll_union_agg("videos").alias("videos")), "sketches")
    overwrite_partitions(merged, path, DAY)
    return read_table(spark, path, fresh.schema)


def rolling_reach(sketches: DataFrame, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Approximate distinct videos over the days up to each day of a market."""
    spans = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    counted = sketches.select("country_code", DAY, "videos", spans)
    # Each summary goes to the days whose window it lies in.
    reached = F.explode(F.sequence(F.col(DAY), F.date_add(DAY, F.col("window_days") - 1))).alias("day")
    totals = counted.select("country_code", "window_days", "videos", (F.col(DAY)).alias("own_day"), reached)
    return (
        totals.groupBy("country_code", F.col("day").alias(DAY), "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("approx_videos"), F.max("own_day").alias("last_day"))
        .where(F.col("last_day") == F.col(DAY))
        .select("country_code", DAY, "window_days", "approx_videos")
    )
