"""The scheduled daily run.

Steps, in order: clean and gate the staged tables, enrich, build the fact's new
days, dimensions, marts and channel history, gate them, store and publish them,
and always (also after a failed gate or step) add the quality profile of the new
days.  The data folder holds every delivery so far; ``warehouse`` takes them one
by one.  A failed error-severity check stops every
later write.  The run returns its log: one row per step with its status and
the rows written.

Runs into one target build on each other: the fact and the quality profile
grow by the days after their latest one, and changed channels get new versions
in the stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import dimensions, history, marts, quality
from trendspark.operators.fact import new_rows, trending_fact
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans import inputs
from trendspark.plans.gates import mart_gate_counts, staging_gate_counts
from trendspark.plans.loads import HISTORY_DAY, append_fact, latest_date, read_fact, run_id_of
from trendspark.schemas import FACT_PARTITION
from trendspark.session import new_work_dir
from trendspark.sources.tables import materialize, overwrite_partitions, read_note, read_table, table_exists, write_note, write_table

LOG_SCHEMA = "step string, status string, detail string, rows bigint"


def daily_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run the whole daily job into ``target``, the folder of the stored
    tables (a fresh one by default).  ``run_ts`` defaults to now; its date is
    the day as of which the history and the freshness check look."""
    target = target or new_work_dir(spark, "daily-run")
    run_ts = run_ts or dt.datetime.now()
    log: list[tuple[str, str, str, int | None]] = []
    raw = inputs.raw_videos(spark, data_dir)
    cats = inputs.raw_categories(spark, data_dir)
    enriched = None
    try:
        staged = quality.gate(staging_gate_counts(raw, cats)).collect()
        failed = [f"{r['table_name']}.{r['column_name']}" for r in staged if r["status"] == "fail"]
        blocked = any(r["blocked"] for r in staged)
        log.append(("staging_gate", "blocked" if blocked else "passed", ", ".join(failed), None))
        if not blocked:
            enriched = _stage(spark, raw, cats, target)
            _build_and_publish(spark, raw, cats, enriched, run_ts, target, log)
    finally:
        # An error reaches the caller after the profile is written.
        rows = enriched if enriched is not None else enrich_videos(clean_videos(raw), flatten_categories(cats))
        path = f"{target}/data_quality_metrics"
        _add_quality_metrics(spark, rows, run_ts, path)
        log.append(("quality_metrics", "written", path, read_table(spark, path).count()))
    return spark.createDataFrame(log, LOG_SCHEMA)


def _stage(spark: SparkSession, raw: DataFrame, cats: DataFrame, target: str) -> DataFrame:
    """The enriched rows, written once for all tables of the run, without the
    long texts that none of them uses."""
    rows = enrich_videos(clean_videos(raw), flatten_categories(cats)).drop(*inputs.LONG_TEXTS)
    path = f"{target}/_staging/enriched_videos"
    write_table(rows, path, "trending_date")
    return read_table(spark, path, rows.schema)


def _add_quality_metrics(spark: SparkSession, rows: DataFrame, run_ts: dt.datetime, path: str) -> None:
    """Add the profile of the days after the latest stored one."""
    if table_exists(spark, path):
        schema = quality.quality_metrics(rows, run_ts).schema
        fresh = quality.quality_metrics_increment(read_table(spark, path, schema), rows, run_ts)
        overwrite_partitions(fresh, path, "metric_date")
    else:
        write_table(quality.quality_metrics(rows, run_ts), path, "metric_date")


def _channel_history(spark: SparkSession, enriched: DataFrame, run_ts: dt.datetime, path: str) -> DataFrame:
    """The stored history with this run's changes, or its first build."""
    as_of = run_ts.date()
    first = history.history_initial(enriched, as_of, run_ts)
    if not table_exists(spark, path):
        return first
    stored = read_table(spark, path, first.schema)
    applied = read_note(spark, path, HISTORY_DAY)
    applied = dt.date.fromisoformat(applied) if applied else None
    return history.history_update(stored, history.channel_state(enriched, as_of), as_of, run_ts, applied=applied)


def _build_and_publish(spark, raw, cats, enriched, run_ts: dt.datetime, target: str, log: list) -> None:
    """Build all tables, gate them with the new fact rows, then store and publish."""
    fact_path = f"{target}/fct_trending_videos"
    latest = latest_date(spark, fact_path)
    fresh = materialize(new_rows(trending_fact(enriched, run_ts), latest, FACT_PARTITION), "new-fact-rows")
    fact = fresh if latest is None else read_fact(spark, fact_path).unionByName(fresh)
    built = {
        "dim_channels": dimensions.channel_dimension(enriched, run_ts),
        "dim_categories": dimensions.category_dimension(enriched, run_ts),
        "dim_channels_scd2": _channel_history(spark, enriched, run_ts, f"{target}/dim_channels_scd2"),
        "mart_daily_trends": marts.daily_trends(enriched, run_ts),
        "mart_category_performance": marts.category_performance(enriched, run_ts),
        "mart_channel_rankings": marts.channel_rankings(enriched, run_ts),
        "mart_viral_analysis": marts.viral_patterns(enriched, run_ts),
    }
    candidates = {}
    for name, df in built.items():
        path = f"{target}/_candidates/{name}"
        write_table(df, path)
        candidates[name] = read_table(spark, path, df.schema)
    tables = dict(candidates)
    tables["fct_trending_videos"] = fact
    tables["data_quality_metrics"] = quality.quality_metrics(enriched, run_ts)
    checks = quality.gate(
        mart_gate_counts(tables, clean_videos(raw), flatten_categories(cats), run_ts.date())
    ).collect()
    failed = [f"{r['table_name']}.{r['column_name']}:{r['check_type']}" for r in checks
              if r["status"] == "fail"]
    blocked = any(r["blocked"] for r in checks)
    log.append(("mart_gate", "blocked" if blocked else "passed", ", ".join(failed), None))
    if not blocked:
        stored = append_fact(spark, fresh, fact_path, run_id_of(run_ts))
        log.append(("fact", "loaded", fact_path, stored.count()))
        for name, df in candidates.items():
            write_table(df, f"{target}/{name}")
            if name == "dim_channels_scd2":
                write_note(spark, f"{target}/{name}", HISTORY_DAY, run_ts.date().isoformat())
            log.append((name, "published", f"{target}/{name}", df.count()))
