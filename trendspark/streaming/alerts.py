"""One alert for each recent video that breaks out in a market.

The raised alerts are themselves the stream's memory: a table partitioned by
publish day.  A micro-batch reads only the days of its own candidates, so
videos too old to break out cost nothing, yet a late row still finds its alert.
Each batch writes its own partitions, and a replayed batch rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.operators.staging import clean_videos
from trendspark.sources.raw import stream_raw_videos
from trendspark.sources.tables import materialize, read_table, table_exists
from trendspark.streaming.deliveries import drain

BREAKOUT_VIEWS = 10_000_000
RECENT_DAYS = 30
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("trending_date", T.DateType()),
        T.StructField("views", T.LongType()),
    ]
)
STORED_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("_day", T.DateType()), T.StructField("_batch", T.LongType())])


def breakouts(clean: DataFrame) -> DataFrame:
    """The earliest loaded row of each video, market and publish time that has
    ``BREAKOUT_VIEWS`` within ``RECENT_DAYS`` of publishing.  Rows without a
    publish time don't count; a NULL market is a market."""
    recent = F.col("load_timestamp") <= F.col("published_at") + F.expr(f"INTERVAL '{RECENT_DAYS}' DAY")
    first = F.min(F.struct("load_timestamp", "trending_date", "views")).alias("first")
    found = clean.where((F.col("views") >= BREAKOUT_VIEWS) & recent).groupBy("video_id", "country_code", "published_at").agg(first)
    return found.select("video_id", "country_code", "published_at", "first.trending_date", "first.views")


def run_breakout_alerts(spark: SparkSession, source: str, alerts_path: str, checkpoint: str) -> DataFrame:
    """Raise alerts for the delivery files that arrived since the last run and
    return all alerts so far.  No video is alerted twice, however its rows are
    split, repeated or delayed."""

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = breakouts(clean_videos(batch)).withColumn("_day", F.to_date("published_at"))
        if table_exists(session, alerts_path):
            new = materialize(new, "breakouts")
            stored = read_table(session, alerts_path, STORED_SCHEMA).where(F.col("_batch") < batch_id)
            stored = stored.join(new.select("_day").distinct(), "_day", "left_semi").alias("old")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("_day", "video_id", "country_code", "published_at")]
            new = new.alias("new").join(stored, same, "left_anti")
        rows = new.withColumn("_batch", F.lit(batch_id).cast("long"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("_day", "_batch").parquet(alerts_path)

    drain(stream_raw_videos(spark, source), raise_alerts, checkpoint)
    if not table_exists(spark, alerts_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return read_table(spark, alerts_path, STORED_SCHEMA).select(*ALERT_SCHEMA.fieldNames())
