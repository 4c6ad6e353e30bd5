"""One lasting set of tables that every delivery is loaded into.

A run takes one delivery.  Unusable rows are set aside with their reasons.  The
usable ones are kept, so that dimensions and marts always cover every delivery
so far; the fact, the quality profile and the channel history grow.  New fact
rows are checked before they are stored, and all tables after the run.

Repeating a run changes nothing: its rows replace their own partitions, and the
growing tables recognise what they already hold.  A run that stopped part-way
is finished by repeating it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.operators import dimensions, history, marts, quality
from trendspark.operators.fact import new_rows, trending_fact
from trendspark.operators.intake import split_usable
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories
from trendspark.plans import inputs
from trendspark.plans.gates import fact_row_checks, mart_gate_counts
from trendspark.plans.inputs import DELIVERIES, LONG_TEXTS, RAW_VIDEOS, RAW_VIDEOS_BATCH, Deliveries
from trendspark.plans.loads import append_fact, apply_history, latest_date, run_id_of
from trendspark.schemas import FACT_KEY, FACT_PARTITION
from trendspark.session import new_work_dir
from trendspark.sources.tables import materialize, overwrite_partition, overwrite_partitions, read_table, require_unique, stored_schema, table_exists, write_table

log = logging.getLogger(__name__)

# Stored table -> the name that the checks report it under.
CHECKED = {
    "trending_fact": "fct_trending_videos",
    "channel_dimension": "dim_channels",
    "category_dimension": "dim_categories",
    "channel_history": "dim_channels_scd2",
    "daily_trends": "mart_daily_trends",
    "category_performance": "mart_category_performance",
    "channel_rankings": "mart_channel_rankings",
    "quality_metrics": "data_quality_metrics",
}
REBUILT: dict[str, Callable[[DataFrame, dt.datetime], DataFrame]] = {
    "channel_dimension": dimensions.channel_dimension,
    "category_dimension": dimensions.category_dimension,
    "daily_trends": marts.daily_trends,
    "category_performance": marts.category_performance,
    "channel_rankings": marts.channel_rankings,
    "viral_patterns": marts.viral_patterns,
}
TABLES = ("rejected_rows", "trending_fact", "quality_metrics", "channel_history", *REBUILT)
KEPT_ROWS = "usable_rows"


def _keep(spark: SparkSession, rows: DataFrame, path: str, run_id: str) -> DataFrame:
    """Store a run's rows in its own partition; returns those of all runs."""
    overwrite_partition(rows, path, "run_id", run_id)
    return read_table(spark, path, T.StructType([*rows.schema.fields, T.StructField("run_id", T.StringType())]))


def refresh(
    spark: SparkSession, raw: DataFrame, categories: DataFrame, target: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Load one delivery of raw videos into the tables in ``target``.

    ``categories`` are all category documents so far.  ``run_ts`` (now by
    default) names the run and stamps what it writes; the history is updated as
    of the day before.  Raises ``GateFailed`` before anything is stored in the
    fact if the new fact rows break a blocking rule.  Returns the failed checks
    of the stored tables, which are also logged.
    """
    run_ts = run_ts or dt.datetime.now()
    run_id, as_of = run_id_of(run_ts), run_ts.date() - dt.timedelta(days=1)
    flat = flatten_categories(categories)
    usable, rejected = split_usable(raw)
    _keep(spark, rejected.withColumn("updated_at", F.lit(str(run_ts)).cast("timestamp_ntz")), f"{target}/rejected_rows", run_id)
    # Category names may be revised later, so rows are kept without them.
    clean = clean_videos(usable).withColumns({c: F.lit(None).cast("string") for c in LONG_TEXTS})
    kept = _keep(spark, clean, f"{target}/{KEPT_ROWS}", run_id)
    every = enrich_videos(kept, flat).drop(*LONG_TEXTS)
    fresh = enrich_videos(kept.where(F.col("run_id") == run_id), flat).drop(*LONG_TEXTS)

    _append_checked_fact(spark, fresh, f"{target}/trending_fact", run_ts)
    _append_quality(spark, fresh, f"{target}/quality_metrics", run_ts)
    apply_history(spark, f"{target}/channel_history", history.channel_state(every, as_of), as_of, run_ts)
    for name, build in REBUILT.items():
        write_table(build(every, run_ts), f"{target}/{name}")
    return _failed_checks(spark, target, kept, flat, run_ts)


def _append_checked_fact(spark: SparkSession, fresh: DataFrame, path: str, run_ts: dt.datetime) -> None:
    """Add the fact rows of new days, once they pass the blocking checks."""
    latest = latest_date(spark, path)
    rows = materialize(new_rows(trending_fact(fresh, run_ts), latest, FACT_PARTITION), "new-fact-rows")
    quality.enforce(quality.gate([quality.row_check_counts("trending_fact", rows, fact_row_checks())]))
    require_unique(rows, FACT_KEY)
    append_fact(spark, rows, path, run_id_of(run_ts))


def _append_quality(spark: SparkSession, fresh: DataFrame, path: str, run_ts: dt.datetime) -> None:
    stored = read_table(spark, path, stored_schema(spark, path)) if table_exists(spark, path) else None
    metrics = quality.quality_metrics_increment(stored, fresh, run_ts)
    if stored is None:
        write_table(metrics, path, "metric_date")
    else:
        overwrite_partitions(metrics, path, "metric_date")


def stored_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the warehouse, with its columns' written types."""
    path = f"{target}/{name}"
    return read_table(spark, path, stored_schema(spark, path))


def _failed_checks(spark: SparkSession, target: str, clean: DataFrame, flat: DataFrame, run_ts: dt.datetime) -> DataFrame:
    tables = {checked: stored_table(spark, target, name) for name, checked in CHECKED.items()}
    checks = quality.gate(mart_gate_counts(tables, clean, flat, run_ts.date()))
    failed = materialize(checks.where("status = 'fail'").drop("blocked"), "failed-checks")
    for row in failed.toLocalIterator():  # one row a check at most
        log.warning("%s.%s: %s fails for %d rows (%s)", row.table_name, row.column_name, row.check_type, row.failures, row.severity)
    return failed


def table_counts(spark: SparkSession, target: str, run_ts: dt.datetime) -> DataFrame:
    """Rows of every table, and those that the run at ``run_ts`` wrote."""
    counts = None
    for name in TABLES:
        table = stored_table(spark, target, name)
        stamp = "calculated_at" if name == "quality_metrics" else "updated_at"
        written = F.count_if(F.col(stamp) == F.lit(str(run_ts)).cast("timestamp_ntz"))
        one = table.agg(F.count("*").alias("stored_rows"), written.alias("written_rows"))
        one = one.select(F.lit(name).alias("table_name"), "stored_rows", "written_rows")
        counts = one if counts is None else counts.union(one)
    return counts


def refresh_warehouse(
    spark: SparkSession, data_dir: str, when: Deliveries = DELIVERIES, target: str | None = None
) -> DataFrame:
    """Load two deliveries, one after the other, into one set of tables."""
    target = target or new_work_dir(spark, "warehouse")
    categories = inputs.raw_categories(spark, data_dir)
    runs = []
    for run, (name, run_ts) in enumerate([(RAW_VIDEOS, when.first_run_ts), (RAW_VIDEOS_BATCH, when.batch_run_ts)], 1):
        refresh(spark, inputs.raw_videos(spark, data_dir, name), categories, target, run_ts)
        runs += [(run, *row) for row in table_counts(spark, target, run_ts).collect()]  # one row a table
    return spark.createDataFrame(runs, T._parse_datatype_string("run int, table_name string, stored_rows long, written_rows long"))
