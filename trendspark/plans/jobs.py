"""One job per published table, report and check.

Every job takes a SparkSession and the folder holding the raw tables, runs
the operators over the whole tables and returns the resulting DataFrame.
Jobs that store a table replace it in the folder ``target`` (by default a fresh
one under the session's shared checkpoint root) and return it, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions.keys import surrogate_key
from trendspark.functions.labels import (
    ACCEPTED_COUNTRIES,
    CHANNEL_SIZE_TIERS,
    CHANNEL_TIERS,
)
from trendspark.operators import analysis, dimensions, forecast, history, marts, quality, reach, staging
from trendspark.operators.fact import replay_daily_loads, trending_fact
from trendspark.plans import inputs
from trendspark.plans.gates import mart_gate_counts, staging_gate_counts
from trendspark.plans.inputs import (
    DELIVERIES,
    RAW_VIDEOS,
    RAW_VIDEOS_BATCH,
    RAW_VIDEOS_WIDE,
    Deliveries,
)
from trendspark.plans.loads import (
    LoadInterrupted,
    append_fact,
    apply_history,
    backfill_fact,
    backfill_metrics,
    load_fact,
    purge_videos,
    read_fact,
    run_id_of,
    upsert_fact,
)
from trendspark.schemas import FACT_SCHEMA
from trendspark.session import new_work_dir
from trendspark.sources.tables import materialize, overwrite_partitions, read_table, stored_schema, write_table

# ------------------------------------------------------------- staging


def read_raw_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trending rows with the declared 18-column schema, unchanged."""
    return inputs.raw_videos(spark, data_dir)


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable raw rows, typed, trimmed and filled, with per-row features."""
    return inputs.clean(spark, data_dir)


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per market category document item."""
    return inputs.flat_categories(spark, data_dir)


def category_names_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category name per market and id: own list first, else fallback."""
    return staging.category_names(inputs.raw_categories(spark, data_dir))


def enrich_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their market's category name, rates and labels."""
    return inputs.enriched(spark, data_dir)


def enrich_videos_id_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-only category join that repeats rows once per listing."""
    return staging.enrich_videos_id_only(
        inputs.clean(spark, data_dir), inputs.flat_categories(spark, data_dir)
    )


# ---------------------------------------------------- stored tables


def _stored(spark: SparkSession, df: DataFrame, label: str, target: str | None = None) -> DataFrame:
    """Replace the table ``label`` in the folder ``target`` and read it back."""
    path = f"{target or new_work_dir(spark, label)}/{label}"
    write_table(df, path)
    stored = read_table(spark, path, df.schema)
    return stored.select(*df.columns)


def channel_dimension(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Lifetime profile and tier of every channel; replaces the stored table."""
    dim = dimensions.channel_dimension(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, dim, "dim_channels", target)


def category_dimension(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Profile and tier of every category in every market."""
    dim = dimensions.category_dimension(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, dim, "dim_categories", target)


def daily_trends(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Daily totals, label mix, changes and 7-row means per market."""
    mart = marts.daily_trends(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, mart, "mart_daily_trends", target)


def category_performance(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Percentiles, ranks and weighted score per market and category."""
    mart = marts.category_performance(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, mart, "mart_category_performance", target)


def channel_rankings(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Per-market and cross-market channel leaderboards."""
    mart = marts.channel_rankings(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, mart, "mart_channel_rankings", target)


def viral_patterns(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Best publish weekday and daypart for 5M+ view rows."""
    mart = marts.viral_patterns(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, mart, "mart_viral_analysis", target)


# ----------------------------------------------------------- quality


def quality_metrics(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Daily data profile with alert flags; writes the metrics table."""
    metrics = quality.quality_metrics(inputs.enriched(spark, data_dir), when.first_run_ts)
    return _stored(spark, metrics, "data_quality_metrics")


def quality_metrics_incremental(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES
) -> DataFrame:
    """Metrics of the next delivery appended after the stored days."""
    path = _incremental_metrics(spark, data_dir, when)
    return read_table(spark, path, stored_schema(spark, path)).select(*quality.QUALITY_COLUMNS)


def _incremental_metrics(spark: SparkSession, data_dir: str, when: Deliveries) -> str:
    path = f"{new_work_dir(spark, 'quality')}/data_quality_metrics"
    first = quality.quality_metrics(inputs.enriched(spark, data_dir), when.first_run_ts)
    write_table(first, path, "metric_date")
    stored = read_table(spark, path, first.schema)
    fresh = quality.quality_metrics_increment(
        stored, inputs.enriched(spark, data_dir, RAW_VIDEOS_BATCH), when.batch_run_ts
    )
    overwrite_partitions(fresh, path, "metric_date")
    return path


def quality_metrics_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics as loading one trending day at a time produces them.

    Each day's run computes that day from all its rows and compares its
    volume with the previous stored day, so the replayed table is the full
    profile with each row's run time the morning after its day.
    """
    rows = inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    morning_after = F.date_add("metric_date", 1).cast("timestamp_ntz")
    return quality.add_quality_flags(quality.daily_profile(rows), morning_after)


def _fact_table(spark: SparkSession, data_dir: str, when: Deliveries, label: str) -> tuple[str, DataFrame]:
    base = new_work_dir(spark, label)
    path = f"{base}/fct_trending_videos"
    load_fact(spark, inputs.fact_rows(spark, data_dir, when.first_run_ts), path)
    return base, path


def staging_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking not-null checks on the raw and staged tables."""
    raw = inputs.raw_videos(spark, data_dir)
    cats = inputs.raw_categories(spark, data_dir)
    return quality.gate(staging_gate_counts(raw, cats))


def built_tables(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> dict[str, DataFrame]:
    """The fact, dimensions, marts and metrics over raw_videos, each written
    once, so that the checks on them read stored tables."""
    rows = materialize(inputs.enriched(spark, data_dir).drop(*inputs.LONG_TEXTS), "enriched")
    ts = when.first_run_ts
    tables = {
        "fct_trending_videos": trending_fact(rows, ts),
        "dim_channels": dimensions.channel_dimension(rows, ts),
        "dim_categories": dimensions.category_dimension(rows, ts),
        "dim_channels_scd2": history.history_initial(rows, when.history_as_of, ts),
        "mart_daily_trends": marts.daily_trends(rows, ts),
        "mart_category_performance": marts.category_performance(rows, ts),
        "mart_channel_rankings": marts.channel_rankings(rows, ts),
        "data_quality_metrics": quality.quality_metrics(rows, ts),
    }
    return {name: materialize(df, name) for name, df in tables.items()}


def mart_quality_gate(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """The declared checks on fact, dimensions, history, marts and metrics,
    with error and warn severities; ``blocked`` gates their publication."""
    tables = built_tables(spark, data_dir, when)
    return quality.gate(
        mart_gate_counts(tables, inputs.clean(spark, data_dir), inputs.flat_categories(spark, data_dir),
                         when.freshness_as_of)
    )


# ------------------------------------------------------------ checks


def check_raw_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows lacking a video id or a market code."""
    raw = inputs.raw_videos(spark, data_dir)
    return raw.where(F.col("video_id").isNull() | F.col("country_code").isNull())


def check_fact_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending keys that the enriched rows hold more than once."""
    rows = inputs.enriched(spark, data_dir).withColumn(
        "trending_video_key", surrogate_key("video_id", "country_code", "trending_date")
    )
    return rows.groupBy("trending_video_key").agg(
        F.first("video_id").alias("video_id"),
        F.first("country_code").alias("country_code"),
        F.first("trending_date").alias("trending_date"),
        F.count(F.lit(1)).alias("n_rows"),
    ).where(F.col("n_rows") > 1)


def _key_values(table: str, df: DataFrame, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
    )


def check_dimension_keys_unique(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Surrogate and natural keys of the built tables that repeat."""
    t = built_tables(spark, data_dir, when)
    columns = [
        ("load_trending_fact", t["fct_trending_videos"], "trending_video_key"),
        ("channel_dimension", t["dim_channels"], "channel_key"),
        ("channel_dimension", t["dim_channels"], "channel_title"),
        ("category_dimension", t["dim_categories"], "category_key"),
        ("daily_trends", t["mart_daily_trends"], "daily_trend_key"),
        ("category_performance", t["mart_category_performance"], "category_perf_key"),
        ("channel_rankings", t["mart_channel_rankings"], "channel_ranking_key"),
    ]
    values = None
    for table, df, col in columns:
        part = _key_values(table, df, col)
        values = part if values is None else values.unionByName(part)
    return (
        values.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_countries(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Category-dimension rows of a market outside the ten accepted ones."""
    dim = dimensions.category_dimension(inputs.enriched(spark, data_dir), when.first_run_ts)
    return quality.check_accepted_values(dim, "country_code", ACCEPTED_COUNTRIES).select(
        "category_key", "category_id", "category_name", "country_code"
    )


def check_fact_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows breaking the non-negativity rules."""
    return quality.check_fact_expressions(inputs.fact_rows(spark, data_dir))


def check_fact_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact values outside their declared ranges."""
    return quality.check_fact_ranges(inputs.fact_rows(spark, data_dir))


def check_fact_types(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Stored fact columns that are missing or typed differently."""
    _, path = _fact_table(spark, data_dir, when, "fact-types")
    return quality.check_types(spark, stored_schema(spark, path), FACT_SCHEMA)


def check_negative_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a negative counter."""
    return quality.check_negative_counters(inputs.fact_rows(spark, data_dir))


def check_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per market and id whose category no list names."""
    fact = inputs.fact_rows(spark, data_dir)
    return (
        fact.where(F.col("category_name").isNull())
        .groupBy("country_code", "category_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_freshness(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """One row when the fact's latest day is over seven days old."""
    return quality.check_freshness(inputs.fact_rows(spark, data_dir), when.freshness_as_of)


def check_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days far from the previous seven days' mean row count."""
    return quality.check_volume_anomaly(inputs.fact_rows(spark, data_dir))


def check_volume_anomaly_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume rule with the tested day inside its own window."""
    return quality.check_volume_anomaly(inputs.fact_rows(spark, data_dir), include_current=True)


def check_volume_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose row count changed by over half from the previous day."""
    return quality.check_volume_stability(inputs.fact_rows(spark, data_dir))


def check_channel_orphans(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Channels of the merged fact missing from a dimension that lags it."""
    fact = upsert_trending_fact(spark, data_dir, when)
    dim = dimensions.channel_dimension(inputs.enriched(spark, data_dir), when.first_run_ts)
    return quality.check_orphans(fact, dim)


def check_label_values(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Tier labels outside their accepted lists."""
    rows = materialize(inputs.enriched(spark, data_dir).drop(*inputs.LONG_TEXTS), "enriched")
    tiers = [
        ("channel_dimension", dimensions.channel_dimension(rows, when.first_run_ts), "channel_tier", CHANNEL_TIERS),
        ("channel_history_update", channel_history_update(spark, data_dir, when), "channel_tier", CHANNEL_TIERS),
        ("channel_rankings", marts.channel_rankings(rows, when.first_run_ts), "channel_size_tier", CHANNEL_SIZE_TIERS),
    ]
    out = None
    for table, df, col, values in tiers:
        part = (
            quality.check_accepted_values(df, col, values)
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------- fact loads


def load_trending_fact(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """First full load of the fact, partitioned by trending date."""
    _, path = _fact_table(spark, data_dir, when, "fact-load")
    return read_fact(spark, path)


def append_trending_fact(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Full load, then the next delivery's days after the fact's latest day."""
    _, path = _fact_table(spark, data_dir, when, "fact-append")
    batch = inputs.fact_rows(spark, data_dir, when.batch_run_ts, RAW_VIDEOS_BATCH)
    return append_fact(spark, batch, path, run_id_of(when.batch_run_ts))


def upsert_trending_fact(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Full load, then the whole next delivery merged by key."""
    base, path = _fact_table(spark, data_dir, when, "fact-upsert")
    batch = inputs.fact_rows(spark, data_dir, when.batch_run_ts, RAW_VIDEOS_BATCH)
    return upsert_fact(spark, batch, path, f"{base}/staging")


def purge_removed_videos(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Merge the next delivery, then delete the videos reported as removed."""
    base, path = _fact_table(spark, data_dir, when, "fact-purge")
    batch = inputs.fact_rows(spark, data_dir, when.batch_run_ts, RAW_VIDEOS_BATCH)
    upsert_fact(spark, batch, path, f"{base}/staging")
    delivered = inputs.raw_videos(spark, data_dir).unionByName(inputs.raw_videos(spark, data_dir, RAW_VIDEOS_BATCH))
    return purge_videos(spark, path, materialize(staging.removed_videos(delivered), "removed-videos"))


def backfill_trending_days(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Recompute late June in the fact and the quality metrics from both
    deliveries; returns each stored day with figures of both tables."""
    _, path = _fact_table(spark, data_dir, when, "fact-backfill")
    batch = inputs.fact_rows(spark, data_dir, when.batch_run_ts, RAW_VIDEOS_BATCH)
    append_fact(spark, batch, path, run_id_of(when.batch_run_ts))
    metrics_path = _incremental_metrics(spark, data_dir, when)
    rows = inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    span = (when.backfill_start, when.backfill_end)
    fact = backfill_fact(spark, path, trending_fact(rows, when.backfill_run_ts), *span)
    metrics = backfill_metrics(spark, metrics_path, rows, *span, when.backfill_run_ts)
    days = fact.groupBy(F.col("trending_date").alias("metric_date")).agg(
        F.count("*").alias("fact_rows"), F.sum("views").alias("fact_views"), F.max("updated_at").alias("updated_at")
    )
    measures = metrics.select("metric_date", "total_records", "unique_videos", "avg_views", "volume_drop_flag", "calculated_at")
    return days.join(measures, "metric_date", "full_outer")


def append_drifted_delivery(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Append a delivery that carries an extra source column."""
    _, path = _fact_table(spark, data_dir, when, "fact-drift")
    batch = inputs.fact_rows(spark, data_dir, when.batch_run_ts, RAW_VIDEOS_BATCH)
    append_fact(spark, batch, path, run_id_of(when.batch_run_ts))
    wide = inputs.fact_rows(spark, data_dir, when.wide_run_ts, RAW_VIDEOS_WIDE)
    return append_fact(spark, wide, path, run_id_of(when.wide_run_ts))


def rerun_fact_load(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Recovery drill: the daily append stops part-way, is restarted until it
    completes and is run once more; the fact ends as one clean run leaves it."""
    _, path = _fact_table(spark, data_dir, when, "fact-rerun")
    batch = inputs.fact_rows(spark, data_dir, when.batch_run_ts, RAW_VIDEOS_BATCH)
    run_id = run_id_of(when.batch_run_ts)
    try:
        append_fact(spark, batch, path, run_id, interrupt_after=3)
    except LoadInterrupted:
        pass
    append_fact(spark, batch, path, run_id)
    return append_fact(spark, batch, path, run_id)


def fact_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after loading every delivery one load day at a time through
    the strict daily append, computed in one pass."""
    return replay_daily_loads(inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH))


# ----------------------------------------------------------- history


def channel_history_initial(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """First build of the versioned channel history; writes the table."""
    hist = history.history_initial(inputs.enriched(spark, data_dir), when.history_as_of, when.first_run_ts)
    return _stored(spark, hist, "dim_channels_scd2")


def channel_history_update(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Apply the next week's channel state to the stored history."""
    path = f"{new_work_dir(spark, 'history')}/dim_channels_scd2"
    first = history.channel_state(inputs.enriched(spark, data_dir), when.history_as_of)
    apply_history(spark, path, first, when.history_as_of, when.first_run_ts)
    rows = inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    return apply_history(spark, path, history.channel_state(rows, when.batch_as_of), when.batch_as_of, when.batch_run_ts)


def channel_history_added_column(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Update the stored history once the channel profile has a new measure,
    each channel's most frequent audio language; older versions hold NULL."""
    path = f"{new_work_dir(spark, 'history')}/dim_channels_scd2"
    first = history.channel_state(inputs.enriched(spark, data_dir), when.history_as_of)
    apply_history(spark, path, first, when.history_as_of, when.first_run_ts)
    rows = inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    wide = inputs.enriched_with_language(spark, data_dir)
    state = history.channel_state(
        rows.unionByName(wide, allowMissingColumns=True),
        when.wide_as_of,
        {"primary_audio_language": F.mode(inputs.LANGUAGE.name, True)},
    )
    return apply_history(spark, path, state, when.wide_as_of, when.wide_run_ts)


def channel_history_replay(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """The history after applying every day's state in order."""
    rows = inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    return history.history_replay(rows, when.replay_first_day, when.batch_as_of)


def channel_profile_when_trending(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """Every trending row with the channel profile that was valid on its day."""
    rows = inputs.enriched(spark, data_dir, RAW_VIDEOS, RAW_VIDEOS_BATCH)
    rows = rows.select("video_id", "country_code", "trending_date", "channel_title", "views")
    return history.with_profile_of_the_day(rows, channel_history_replay(spark, data_dir, when))


def channel_history_as_of(spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES) -> DataFrame:
    """The channel versions valid on a given day."""
    return history.history_as_of(channel_history_replay(spark, data_dir, when), when.point_in_time)


# ----------------------------------------------------------- reports


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fact_rows(spark, data_dir)


def video_trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken trending runs per video and market."""
    return analysis.video_trending_runs(_fact(spark, data_dir))


def top_tags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most-carried tags per market."""
    return analysis.top_tags_by_country(inputs.clean(spark, data_dir))


def country_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos shared by each pair of markets."""
    return analysis.country_pair_overlap(_fact(spark, data_dir))


def viral_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day each video reached ten million views in a market."""
    return analysis.viral_breakouts(_fact(spark, data_dir))


def channel_weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change in channel views."""
    return analysis.channel_weekly_momentum(_fact(spark, data_dir))


def channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a channel's trending videos that still trend a week later."""
    return analysis.channel_retention(inputs.clean(spark, data_dir))


def category_trend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising and fading categories: this week's share against earlier weeks'."""
    return analysis.category_trend_lift(_fact(spark, data_dir))


def video_country_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which each video reached markets."""
    return analysis.video_country_path(_fact(spark, data_dir))


def approx_daily_unique_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct videos per day and market."""
    return analysis.approx_daily_unique_videos(inputs.clean(spark, data_dir))


def approx_category_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 views per market and category."""
    return analysis.approx_category_view_quantiles(inputs.enriched(spark, data_dir))


def approx_daily_median_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median views per day."""
    return analysis.approx_daily_median_views(inputs.enriched(spark, data_dir))


def global_channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked across markets, each counted once."""
    return analysis.global_channel_leaderboard(_fact(spark, data_dir))


def top_channels_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten channels of each market by views."""
    return analysis.top_channels_by_country(_fact(spark, data_dir))


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-video trending life."""
    return analysis.video_lifecycle(_fact(spark, data_dir))


def weekly_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-weekly trends per market."""
    return analysis.weekly_country_trends(_fact(spark, data_dir))


def category_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category shares of rows and views per market."""
    return analysis.category_daily_share(_fact(spark, data_dir))


def publish_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of videos over publish weekday and daypart per market."""
    return analysis.publish_time_heatmap(_fact(spark, data_dir))


def days_to_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from publishing to trending per market."""
    return analysis.days_to_trend_by_country(_fact(spark, data_dir))


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys delivered more than once."""
    return analysis.raw_duplicate_report(inputs.raw_videos(spark, data_dir))


def category_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market ids whose latest list gives several names."""
    return analysis.category_name_conflicts(inputs.flat_categories(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the next delivery that a strict date-based load skips."""
    return analysis.late_rows_report(inputs.clean(spark, data_dir, RAW_VIDEOS_BATCH), _fact(spark, data_dir))


def retitled_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos whose title changed while trending."""
    return analysis.retitled_videos(inputs.clean(spark, data_dir))


def channel_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each channel's trending rows and views per category."""
    return analysis.channel_category_mix(_fact(spark, data_dir))


def trending_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained per day between consecutive trending days."""
    return analysis.trending_velocity(_fact(spark, data_dir))


def market_first_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which markets trend a multi-market video first, and how late the rest follow."""
    return analysis.market_first_movers(_fact(spark, data_dir))


def forecast_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views expected over the next week for every video trending now."""
    return forecast.forecast_views(materialize(_fact(spark, data_dir).select("video_id", "country_code", "trending_date", "views"), "views"))


def trending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long videos keep trending in each market."""
    return analysis.trending_survival(materialize(_fact(spark, data_dir).select("video_id", "country_code", "trending_date"), "days"))


def rolling_video_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct videos of the last 7 and 28 days per market, from daily
    summaries that each delivery adds to."""
    path = f"{new_work_dir(spark, 'reach')}/daily_video_sketches"
    for name in (RAW_VIDEOS, RAW_VIDEOS_BATCH):
        sketches = reach.add_delivery(spark, inputs.clean(spark, data_dir, name), path)
    return reach.rolling_reach(sketches)
