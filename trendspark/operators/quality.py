"""Data-quality profile, checks and gates.

A check is a relation of violating rows: empty means pass.  Gates fuse many
row-level checks on one table into a single aggregation (one scan), count
key repeats with one grouped pass per key, and report one row per check
with its failure count, status and whether downstream writes are blocked.
Only those few counts reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions.stats import exact_percentiles, null_safe_join
from trendspark.operators.fact import date_literal, new_rows, ts_literal

QUALITY_COLUMNS = [
    "metric_date", "total_records", "unique_videos", "unique_channels",
    "unique_countries", "zero_view_count", "no_engagement_count",
    "comments_disabled_count", "avg_views", "stddev_views", "min_views",
    "max_views", "median_views", "avg_engagement_rate",
    "negative_days_to_trend_count", "calculated_at", "high_zero_views_flag",
    "high_no_engagement_flag", "data_integrity_issue", "volume_drop_flag",
]

# ---------------------------------------------------------------- profile


def daily_profile(enriched: DataFrame) -> DataFrame:
    """Per trending date: counts, spread and exact median of views."""
    profile = enriched.groupBy(F.col("trending_date").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("video_id").alias("unique_videos"),
        F.count_distinct("channel_title").alias("unique_channels"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.count_if(F.col("views") == 0).alias("zero_view_count"),
        F.count_if((F.col("likes") == 0) & (F.col("dislikes") == 0)).alias("no_engagement_count"),
        F.count_if(F.col("comments_disabled")).alias("comments_disabled_count"),
        F.avg("views").alias("avg_views"),
        F.stddev_samp("views").alias("stddev_views"),
        F.min("views").alias("min_views"),
        F.max("views").alias("max_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.count_if(F.col("days_to_trend") < 0).alias("negative_days_to_trend_count"),
    )
    medians = exact_percentiles(
        enriched.withColumnRenamed("trending_date", "metric_date"),
        ["metric_date"],
        "views",
        {"median_views": 0.5},
    )
    return null_safe_join(profile, medians, ["metric_date"])


def add_quality_flags(
    profile: DataFrame, calculated_at: Column, previous_records: Column | None = None
) -> DataFrame:
    """Add the four alert flags; ``volume_drop_flag`` compares with the
    previous date present, or with ``previous_records`` on the first date."""
    prev = F.lag("total_records").over(Window.orderBy("metric_date"))
    if previous_records is not None:
        prev = F.coalesce(prev, previous_records)
    return profile.select(
        "metric_date", "total_records", "unique_videos", "unique_channels",
        "unique_countries", "zero_view_count", "no_engagement_count",
        "comments_disabled_count", "avg_views", "stddev_views", "min_views",
        "max_views", "median_views", "avg_engagement_rate",
        "negative_days_to_trend_count",
        calculated_at.alias("calculated_at"),
        (F.col("zero_view_count") > 0.05 * F.col("total_records")).alias("high_zero_views_flag"),
        (F.col("no_engagement_count") > 0.1 * F.col("total_records")).alias("high_no_engagement_flag"),
        (F.col("negative_days_to_trend_count") > 0).alias("data_integrity_issue"),
        F.coalesce(F.col("total_records") < prev * 0.5, F.lit(False)).alias("volume_drop_flag"),
    )


def quality_metrics(enriched: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Daily data profile of enriched rows with four alert flags."""
    return add_quality_flags(daily_profile(enriched), ts_literal(run_ts))


def quality_metrics_increment(
    stored: DataFrame | None, enriched: DataFrame, run_ts: dt.datetime | str
) -> DataFrame:
    """Metrics rows for dates strictly after the latest stored date.

    Earlier dates in ``enriched`` are ignored; the first new date's drop flag
    compares with the last stored date's record count.
    """
    if stored is None:
        return quality_metrics(enriched, run_ts)
    last = stored.agg(F.max("metric_date").alias("d")).first()["d"]
    if last is None:
        return quality_metrics(enriched, run_ts)
    fresh = new_rows(enriched, last)
    seed = stored.where(F.col("metric_date") == date_literal(last)).agg(
        F.max("total_records").alias("r")
    ).first()["r"]
    return add_quality_flags(
        daily_profile(fresh), ts_literal(run_ts), F.lit(seed).cast("bigint")
    )


# ----------------------------------------------------------------- checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value is not exactly one of ``values``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~predicate)


def check_between(
    df: DataFrame, column: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Rows whose value lies outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return df.where(c.isNotNull() & cond)


def type_problems(schema: T.StructType, expected: T.StructType) -> list[tuple[str, str, str | None]]:
    """(column, expected type, actual type or None) for every mismatch."""
    actual = {f.name: f.dataType for f in schema.fields}
    out = []
    for field in expected.fields:
        got = actual.get(field.name)
        if got != field.dataType:
            out.append(
                (field.name, field.dataType.simpleString(), None if got is None else got.simpleString())
            )
    return out


def check_types(spark: SparkSession, schema: T.StructType, expected: T.StructType) -> DataFrame:
    """One row per expected column that is missing or has another type."""
    return spark.createDataFrame(
        type_problems(schema, expected),
        "column_name string, expected_type string, actual_type string",
    )


def check_negative_counters(fact: DataFrame) -> DataFrame:
    counters = ["views", "likes", "dislikes", "comment_count"]
    return fact.where(F.least(*[F.col(c) for c in counters]) < 0).select(
        "video_id", "country_code", "trending_date", *counters
    )


def check_fact_expressions(fact: DataFrame) -> DataFrame:
    """Fact rows breaking views >= 0, likes >= 0 or engagement_rate >= 0."""
    ok = (
        F.coalesce(F.col("views") >= 0, F.lit(True))
        & F.coalesce(F.col("likes") >= 0, F.lit(True))
        & F.coalesce(F.col("engagement_rate") >= 0, F.lit(True))
    )
    return check_expression(fact, ok).select(
        "trending_video_key", "views", "likes", "engagement_rate"
    )


def check_fact_ranges(fact: DataFrame) -> DataFrame:
    """Views outside 0..1e9 (error) and engagement outside 0..1 (warn)."""
    views = check_between(fact, "views", 0, 1e9).select(
        "trending_video_key",
        F.lit("views_range").alias("rule"),
        F.col("views").cast("double").alias("value"),
        F.lit("error").alias("severity"),
    )
    engagement = check_between(fact, "engagement_rate", 0, 1).select(
        "trending_video_key",
        F.lit("engagement_range").alias("rule"),
        F.col("engagement_rate").cast("double").alias("value"),
        F.lit("warn").alias("severity"),
    )
    return views.unionByName(engagement)


def check_orphans(fact: DataFrame, dimension: DataFrame, key: str = "channel_title") -> DataFrame:
    """Fact keys with no dimension row; a NULL key is always an orphan."""
    # Counting first leaves one row per key to join, however common a key is.
    counted = fact.groupBy(key).agg(F.count(F.lit(1)).alias("orphaned_records"))
    return counted.join(dimension.select(key).distinct(), key, "left_anti")


def check_freshness(
    fact: DataFrame, as_of: dt.date | str, max_days: int = 7, date_col: str = "trending_date"
) -> DataFrame:
    """One row when the latest date is more than ``max_days`` before
    ``as_of``; an empty table passes."""
    latest = fact.agg(F.max(date_col).alias("latest_date"))
    today = date_literal(as_of)
    return latest.select(
        "latest_date",
        today.alias("today"),
        F.datediff(today, "latest_date").alias("days_since_last_load"),
    ).where(F.col("days_since_last_load") > max_days)


def daily_counts(fact: DataFrame, date_col: str = "trending_date") -> DataFrame:
    return fact.groupBy(date_col).agg(F.count(F.lit(1)).alias("record_count"))


def check_volume_anomaly(
    fact: DataFrame,
    window: int = 7,
    z: float = 3.0,
    include_current: bool = False,
    date_col: str = "trending_date",
) -> DataFrame:
    """Dates whose row count is more than ``z`` deviations from the mean of
    the ``window`` previous dates present.

    With ``include_current`` the frame is the date and up to ``window - 1``
    previous dates, the legacy rule; the tested value then
    weighs on its own mean and the score stays below the threshold.
    """
    counts = daily_counts(fact, date_col)
    ordered = Window.orderBy(date_col)
    frame = (
        ordered.rowsBetween(-(window - 1), Window.currentRow)
        if include_current
        else ordered.rowsBetween(-window, -1)
    )
    scored = counts.select(
        date_col,
        "record_count",
        F.avg("record_count").over(frame).alias("moving_avg_count"),
        F.stddev_samp("record_count").over(frame).alias("_sd"),
        F.count(F.lit(1)).over(frame).alias("_n"),
    ).withColumn(
        "z_score", F.abs(F.col("record_count") - F.col("moving_avg_count")) / F.col("_sd")
    )
    if not include_current:
        scored = scored.where(F.col("_n") == window)
    return scored.where((F.col("_sd") > 0) & (F.col("z_score") > z)).select(
        date_col, "record_count", "moving_avg_count", "z_score"
    )


def check_volume_stability(
    fact: DataFrame, threshold: float = 0.5, date_col: str = "trending_date"
) -> DataFrame:
    """Dates whose row count changed by more than ``threshold`` (a share)
    from the previous date present; the first date never fails."""
    counts = daily_counts(fact, date_col)
    prev = F.lag("record_count").over(Window.orderBy(date_col))
    return (
        counts.select(
            F.col(date_col).alias("metric_date"),
            "record_count",
            prev.alias("previous_count"),
        )
        .withColumn(
            "pct_change",
            F.abs(F.col("record_count") - F.col("previous_count")) / F.col("previous_count"),
        )
        .where((F.col("previous_count") > 0) & (F.col("pct_change") > threshold))
    )


# ------------------------------------------------------------------ gates

@dataclass(frozen=True)
class RowCheck:
    """A check whose violations are rows of one table matching a predicate."""

    column_name: str
    check_type: str
    severity: str
    violation: Column


def not_null(column: str, severity: str = "error") -> RowCheck:
    return RowCheck(column, "not_null", severity, F.col(column).isNull())


def accepted_values(column: str, values: Sequence[str], severity: str = "error") -> RowCheck:
    c = F.col(column)
    return RowCheck(column, "accepted_values", severity, c.isNotNull() & ~c.isin(list(values)))


def expression(column: str, predicate: Column, severity: str = "error") -> RowCheck:
    """Violated where ``predicate`` is false; NULL passes."""
    return RowCheck(column, "expression", severity, ~F.coalesce(predicate, F.lit(True)))


def between(
    column: str, low: float | None, high: float | None, severity: str = "error"
) -> RowCheck:
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return RowCheck(column, "range", severity, c.isNotNull() & cond)


def row_check_counts(table_name: str, df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """All row checks of one table in one scan: one gate row per check."""
    aggs = [F.count_if(c.violation).alias(f"_f{i}") for i, c in enumerate(checks)]
    entries = ", ".join(
        f"'{c.column_name}', '{c.check_type}', '{c.severity}', _f{i}"
        for i, c in enumerate(checks)
    )
    return df.agg(*aggs).selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(checks)}, {entries}) AS (column_name, check_type, severity, failures)",
    ).select(
        "table_name", "column_name", "check_type", "severity",
        F.col("failures").cast("bigint").alias("failures"),
    )


def unique_check_count(
    table_name: str, df: DataFrame, column: str, severity: str = "error"
) -> DataFrame:
    """Gate row: number of non-NULL values of ``column`` held more than once."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_type"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint"),
    )


def relation_check_count(
    table_name: str, column: str, check_type: str, severity: str, violations: DataFrame
) -> DataFrame:
    """Gate row counting the rows of any violation relation."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check_type).alias("check_type"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint"),
    )


def gate(results: Sequence[DataFrame]) -> DataFrame:
    """Combine gate rows; ``blocked`` is true on every row once any
    error-severity check fails.  Warn-severity failures never block."""
    combined = results[0]
    for r in results[1:]:
        combined = combined.unionByName(r)
    everything = Window.partitionBy()
    failing_error = (F.col("failures") > 0) & (F.col("severity") == "error")
    return combined.select(
        "table_name", "column_name", "check_type", "severity", "failures",
        F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"),
        F.max(failing_error).over(everything).alias("blocked"),
    )


class GateFailed(RuntimeError):
    """An error-severity check failed; downstream writes must not run."""


def enforce(gate_rows: DataFrame) -> list:
    """Collect the (few) gate rows and raise if the gate blocks."""
    rows = gate_rows.collect()
    if any(r["blocked"] for r in rows):
        failed = [f"{r['table_name']}.{r['column_name']}:{r['check_type']}" for r in rows
                  if r["status"] == "fail" and r["severity"] == "error"]
        raise GateFailed("blocking checks failed: " + ", ".join(failed))
    return rows
