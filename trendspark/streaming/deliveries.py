"""Streaming loads: the fact, per-day market counts and the quality profile.

Each stream reads delivery files with the declared schema in arrival order, in
micro-batches of bounded size, and keeps its progress in a checkpoint folder.
Sinks are idempotent per micro-batch, so a batch that is replayed after a
failure rewrites the same rows instead of adding them again:

* the fact is upserted by key, the later load time winning;
* per-day counts come from a stateful aggregation (state store) whose
  updated keys replace stored ones;
* quality rows are written to partitions named by batch id, and the
  profile of every touched day is recomputed from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions.keys import surrogate_key
from trendspark.operators.fact import trending_fact
from trendspark.operators.quality import add_quality_flags, daily_profile
from trendspark.operators.staging import clean_videos, enrich_videos
from trendspark.plans.loads import TIMED_FACT_SCHEMA, upsert_fact
from trendspark.sources.raw import stream_raw_videos
from trendspark.sources.tables import overwrite_partitions, read_table, table_exists, upsert_partitions


def drain(stream: DataFrame, sink, checkpoint: str) -> None:
    """Hand all that has arrived to ``sink``, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_fact_stream(
    spark: SparkSession,
    source: str,
    flat_categories: DataFrame,
    fact_path: str,
    checkpoint: str,
    staging_root: str,
) -> DataFrame:
    """Upsert every delivery file into the fact as it arrives, then return
    the fact (with the load time of each row) once the source is drained."""
    # A micro-batch may hold several files; the later one wins equal load times.
    arrival = ("_file_time", "_file_path")
    stream = stream_raw_videos(spark, source).select(
        "*", F.col("_metadata.file_modification_time").alias(arrival[0]), F.col("_metadata.file_path").alias(arrival[1])
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = trending_fact(
            enrich_videos(clean_videos(batch, arrival), flat_categories, arrival),
            F.current_timestamp(),
            keep=("load_timestamp",),
            arrival=arrival,
        )
        upsert_fact(batch.sparkSession, rows, fact_path, f"{staging_root}/{batch_id}",
                    schema=TIMED_FACT_SCHEMA, latest_wins=True)

    drain(stream, upsert, checkpoint)
    return read_table(spark, fact_path, TIMED_FACT_SCHEMA)


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("_key", T.StringType(), True),
        T.StructField("trending_date", T.DateType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("video_id", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def run_daily_country_counts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, staging_root: str
) -> DataFrame:
    """Rows and distinct videos per trending day and market over a stream.

    The stream keeps a running row count per (day, market, video) in the
    state store; each micro-batch's updated counts replace the stored ones.
    No watermark is set, so late rows count for their own day however late
    they come.
    """
    counts = (
        clean_videos(stream_raw_videos(spark, source))
        .groupBy("trending_date", "country_code", "video_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("_key", surrogate_key("trending_date", "country_code", "video_id"))
        upsert_partitions(batch.sparkSession, keyed, table_path, "_key", "trending_date",
                          f"{staging_root}/{batch_id}", COUNT_SCHEMA)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_country_counts_from(read_table(spark, table_path, COUNT_SCHEMA))


def daily_country_counts_from(per_video: DataFrame) -> DataFrame:
    return per_video.groupBy("trending_date", "country_code").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("video_id").alias("videos"),
    )


PROFILE_INPUT = [
    "trending_date", "video_id", "channel_title", "country_code", "views", "likes",
    "dislikes", "comments_disabled", "engagement_rate", "days_to_trend",
]


def run_quality_stream(
    spark: SparkSession, source: str, flat_categories: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Daily quality profile kept current over a stream of deliveries.

    Each micro-batch stores its enriched rows under (day, batch id) and
    recomputes the profile of the days it touched from all stored rows, so
    late rows count for their own day.  Flags are applied when the profile
    is read, against the previous day present.
    """
    rows_path, profile_path = f"{root}/rows", f"{root}/profile"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = enrich_videos(clean_videos(batch), flat_categories).select(*PROFILE_INPUT)
        (
            rows.withColumn("_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trending_date", "_batch")
            .parquet(rows_path)
        )
        if not table_exists(session, rows_path):
            return
        touched = rows.select("trending_date").distinct()
        stored = session.read.parquet(rows_path).join(touched, "trending_date", "left_semi")
        overwrite_partitions(daily_profile(stored), profile_path, "metric_date")

    drain(stream_raw_videos(spark, source), refresh, checkpoint)
    profile = spark.read.parquet(profile_path)
    flagged = add_quality_flags(profile, F.lit(None).cast("timestamp_ntz"))
    return flagged.drop("calculated_at")
