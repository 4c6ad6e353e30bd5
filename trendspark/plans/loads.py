"""Loading the trending fact (full load, strict daily append, keyed upsert) and
the channel history.

The fact is a Parquet table partitioned by ``trending_date`` and clustered by
date and market inside each partition.

Restart safety of the daily append: before writing, a run records the bound
it filters on (the fact's latest date when the run first started) in the
table's load log, keyed by run id.  A restarted run reuses that bound, so it
selects exactly the rows of its first attempt and rewrites the same new
partitions (partition overwrite, swapped in at job commit); a completed run
is recorded and a rerun returns without writing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.operators.fact import date_literal, new_rows, ts_literal
from trendspark.operators.history import history_first, history_update
from trendspark.operators.quality import add_quality_flags, daily_profile
from trendspark.schemas import FACT_COLUMNS, FACT_KEY, FACT_PARTITION, FACT_SCHEMA
from trendspark.sources.raw import SchemaMismatch, schema_problems
from trendspark.sources.tables import (
    materialize,
    overwrite_partitions,
    read_note,
    read_table,
    replace_partitions,
    require_unique,
    stored_schema,
    upsert_partitions,
    write_note,
    write_table,
)

HISTORY_DAY = "_as_of"
FACT_CLUSTER = ["trending_date", "country_code", "video_id"]


class LoadInterrupted(RuntimeError):
    """A load stopped on purpose part-way through its writes (recovery drill)."""


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FACT_SCHEMA)


def check_fact_schema(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Fail when the rows' columns differ from the declared fact schema or the stored table."""
    problems = schema_problems(FACT_SCHEMA, rows.schema)
    extra = [c for c in rows.columns if c not in FACT_COLUMNS]
    if extra:
        problems.append("unexpected columns " + ", ".join(extra))
    stored = stored_schema(spark, path)
    if stored is not None:
        stored_cols = set(stored.fieldNames())
        if stored_cols != set(FACT_COLUMNS):
            problems.append("stored fact columns differ: " + ", ".join(sorted(stored_cols ^ set(FACT_COLUMNS))))
        else:
            problems += [f"stored {p}" for p in schema_problems(FACT_SCHEMA, stored)]
    if problems:
        raise SchemaMismatch("fact load refused: " + "; ".join(problems))


def load_fact(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """First full load: replace the table with ``rows``."""
    problems = schema_problems(FACT_SCHEMA, rows.schema)
    if problems:
        raise SchemaMismatch("fact load refused: " + "; ".join(problems))
    require_unique(rows, FACT_KEY)
    write_table(rows.select(*FACT_COLUMNS), path, FACT_PARTITION, FACT_CLUSTER)
    return read_fact(spark, path)


def latest_date(spark: SparkSession, path: str):
    """The fact's latest trending date, or None for a missing or empty table.

    The date is a partition column, so no data column is read.
    """
    try:
        return read_fact(spark, path).agg(F.max(FACT_PARTITION)).first()[0]
    except AnalysisException:
        return None


def _log_path(path: str) -> str:
    return f"{path}/_loads"


def _run_state(spark: SparkSession, path: str, run_id: str):
    """(bound, committed) recorded for ``run_id``, or None if never started."""
    try:
        log = spark.read.parquet(_log_path(path))
    except AnalysisException:
        return None
    rows = log.where(F.col("run_id") == run_id).collect()
    if not rows:
        return None
    committed = any(r["state"] == "committed" for r in rows)
    return rows[0]["bound"], committed


def _record(spark: SparkSession, path: str, run_id: str, bound, state: str) -> None:
    row = spark.range(1).select(F.lit(None if bound is None else str(bound)).cast("date").alias("bound"))
    row.coalesce(1).write.mode("overwrite").parquet(f"{_log_path(path)}/run_id={run_id}/state={state}")


def append_fact(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    run_id: str,
    interrupt_after: int | None = None,
) -> DataFrame:
    """Strict incremental load: insert only rows dated after the fact's
    latest date (all rows into a missing or empty table).

    Existing partitions are never touched.  ``interrupt_after`` stops the run
    after writing that many of its new date partitions, leaving the run
    unfinished, to rehearse recovery.
    """
    check_fact_schema(spark, rows, path)
    state = _run_state(spark, path, run_id)
    if state is not None and state[1]:
        return read_fact(spark, path)
    if state is not None:
        bound = state[0]
    else:
        bound = latest_date(spark, path)
        _record(spark, path, run_id, bound, "pending")
    fresh = new_rows(rows.select(*FACT_COLUMNS), bound, FACT_PARTITION)
    if interrupt_after is not None:
        dates = [r[0] for r in fresh.select(FACT_PARTITION).distinct().orderBy(FACT_PARTITION).limit(interrupt_after).collect()]
        if dates:
            overwrite_partitions(fresh.where(F.col(FACT_PARTITION).isin(dates)), path, FACT_PARTITION, FACT_CLUSTER)
        raise LoadInterrupted(f"run {run_id} stopped after {len(dates)} partitions")
    overwrite_partitions(fresh, path, FACT_PARTITION, FACT_CLUSTER)
    _record(spark, path, run_id, bound, "committed")
    return read_fact(spark, path)


def upsert_fact(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    staging_root: str,
    schema: T.StructType = FACT_SCHEMA,
    latest_wins: bool = False,
) -> DataFrame:
    """Merge ``rows`` (one per key) into the fact by key, rewriting only the
    trending dates they touch.

    By default a delivered row replaces the stored row of its key.  With
    ``latest_wins`` the table carries ``load_timestamp`` and the row with the
    later load time wins, an equal load time going to the delivered row.
    """
    require_unique(rows, FACT_KEY)
    if schema == FACT_SCHEMA:
        check_fact_schema(spark, rows.select(*FACT_COLUMNS), path)
    order = [F.col("load_timestamp").desc_nulls_last()] if latest_wins else []
    upsert_partitions(
        spark,
        rows.select(*schema.fieldNames()),
        path,
        key=FACT_KEY,
        partition_by=FACT_PARTITION,
        staging_root=staging_root,
        schema=schema,
        order_by=order,
        cluster_by=FACT_CLUSTER,
    )
    return read_table(spark, path, schema)


def purge_videos(spark: SparkSession, path: str, videos: DataFrame) -> DataFrame:
    """Delete every row of the listed ``video_id`` from the stored fact; only
    trending days that hold one are rewritten."""
    fact = read_fact(spark, path)
    days = materialize(fact.join(videos, "video_id", "left_semi").select(FACT_PARTITION).distinct(), "touched-days")
    kept = fact.join(F.broadcast(days), FACT_PARTITION, "left_semi").join(videos, "video_id", "left_anti")
    replace_partitions(kept.select(*FACT_COLUMNS), path, FACT_PARTITION, days, FACT_CLUSTER)
    return read_fact(spark, path)


def backfill_fact(spark: SparkSession, path: str, rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Replace the stored days from ``start`` to ``end`` by ``rows`` of these
    days.  A repeated key fails before any change."""
    in_range = F.col(FACT_PARTITION).between(date_literal(start), date_literal(end))
    fresh = materialize(rows.where(in_range), "backfilled-fact")
    require_unique(fresh, FACT_KEY)
    stored_days = read_fact(spark, path).where(in_range).select(FACT_PARTITION)
    replace_partitions(fresh.select(*FACT_COLUMNS), path, FACT_PARTITION, stored_days, FACT_CLUSTER)
    return read_fact(spark, path)


def backfill_metrics(spark: SparkSession, path: str, enriched: DataFrame, start: dt.date, end: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Replace the stored quality metrics from ``start`` to ``end`` by those of
    ``enriched``, which holds all rows of these days.  The first day after the
    range keeps all but its comparison with the day before."""
    schema = stored_schema(spark, path)
    stored = read_table(spark, path, schema)
    inside = lambda day: F.col(day).between(date_literal(start), date_literal(end))
    fresh = daily_profile(enriched.where(inside("trending_date"))).withColumn("calculated_at", ts_literal(run_ts))
    profiles = stored.where(~inside("metric_date")).select(*fresh.columns).unionByName(fresh)
    flagged = add_quality_flags(materialize(profiles, "daily-profiles"), F.col("calculated_at"))
    following = stored.where(F.col("metric_date") > date_literal(end)).agg(F.min("metric_date")).first()[0]
    changed = inside("metric_date") if following is None else inside("metric_date") | (F.col("metric_date") == date_literal(following))
    replace_partitions(flagged.where(changed).select(*schema.fieldNames()), path, "metric_date", stored.where(changed))
    return read_table(spark, path, schema)


def apply_history(spark: SparkSession, path: str, state: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Apply one day's channel state to the stored history, or build it.

    The day is kept with the table, so that a later update for an earlier day
    is refused even if no version changed since.  The new rows are written
    aside first, as they are computed from the table that they replace.
    """
    stored = stored_schema(spark, path)
    if stored is None:
        updated = history_first(state, run_ts)
    else:
        applied = read_note(spark, path, HISTORY_DAY)
        applied = dt.date.fromisoformat(applied) if applied else None
        updated = history_update(read_table(spark, path, stored), state, as_of, run_ts, applied=applied)
    write_table(materialize(updated, "history"), path)
    write_note(spark, path, HISTORY_DAY, as_of.isoformat())
    return read_table(spark, path, updated.schema)


def run_id_of(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S")


# The fact plus the load time of each row, for loads where the later load wins.
TIMED_FACT_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name != "updated_at"]
    + [T.StructField("load_timestamp", T.TimestampNTZType(), True)]
)
