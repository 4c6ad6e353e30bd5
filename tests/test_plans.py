"""Physical plan properties: broadcast lookups, pruned scans, no Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendspark.plans import inputs, jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_category_lookups(spark, sf0001):
    plan = plan_of(inputs.enriched(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_fact_read_prunes_partitions_and_columns(spark, sf0001):
    fact = jobs.load_trending_fact(spark, sf0001)
    one_day = fact.where(F.col("trending_date") == F.lit(dt.date(2021, 3, 1))).select("views")
    plan = plan_of(one_day)
    assert "PartitionFilters: [isnotnull(trending_date" in plan
    assert "ReadSchema: struct<views:bigint>" in plan


def test_no_python_functions_in_jobs(spark, sf0001):
    for df in (jobs.category_performance(spark, sf0001), jobs.channel_history_replay(spark, sf0001),
               inputs.fact_rows(spark, sf0001)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
