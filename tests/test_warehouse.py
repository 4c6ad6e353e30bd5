"""Deliveries loaded one after the other into one set of tables, and repairs of
stored tables: purged videos, recomputed days, an added column."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_videos, standard_categories, video
from trendspark.operators import history
from trendspark.operators.fact import trending_fact
from trendspark.operators.history import HistoryOrderError
from trendspark.operators.quality import GateFailed, quality_metrics
from trendspark.operators.staging import clean_videos, enrich_videos, flatten_categories, removed_videos
from trendspark.plans import warehouse
from trendspark.plans.loads import apply_history, backfill_fact, backfill_metrics, load_fact, purge_videos
from trendspark.sources.tables import write_table

FIRST, SECOND = dt.datetime(2021, 1, 5, 6), dt.datetime(2021, 1, 8, 6)


def day(n):
    return dict(trending_date=f"21.{n:02d}.01", publish_time=dt.datetime(2021, 1, 1), load_timestamp=dt.datetime(2021, 1, n, 5))


def enriched(spark, rows):
    return enrich_videos(clean_videos(raw_videos(spark, rows)), flatten_categories(standard_categories(spark)))


def content(spark, target):
    return {name: sorted(map(str, warehouse.stored_table(spark, target, name).collect())) for name in warehouse.TABLES}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Two runs into one target; the second one is repeated."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    first = [video(video_id=v, **day(n)) for n in (3, 4) for v in ("a", "b")] + [
        video(video_id=None, **day(3)), video(country_code="us", **day(3)), video(country_code="us", **day(3)),
        video(likes=-1, views=2_000_000_000, **day(4)), video(video_id="n", channel_title=None, **day(4)),
        video(video_id="gone", video_error_or_removed=True, **day(4)),
    ]
    second = [video(video_id="a", **day(5)), video(video_id="late", **day(4)), video(video_id="c", channel_title="New", **day(5)), video(country_code=None, **day(5))]
    seen = []
    for rows, run_ts in ((first, FIRST), (second, SECOND), (second, SECOND)):
        warehouse.refresh(spark, raw_videos(spark, rows), standard_categories(spark), target, run_ts)
        counts = {r.table_name: (r.stored_rows, r.written_rows) for r in warehouse.table_counts(spark, target, run_ts).collect()}
        seen.append((counts, content(spark, target)))
    return target, seen


def test_tables_grow_and_are_rebuilt_from_every_delivery(spark, loaded):
    target, [(first, _), (second, _), _] = loaded
    assert first["rejected_rows"] == (5, 5) and second["rejected_rows"] == (6, 1)
    assert first["trending_fact"] == (4, 4) and second["trending_fact"] == (6, 2)  # the late row stays out
    assert first["quality_metrics"] == (2, 2) and second["quality_metrics"] == (3, 1)
    assert first["channel_history"] == (1, 1) and second["channel_history"] == (2, 1)
    assert second["channel_dimension"] == (2, 2)
    dimension = {r.channel_title: r for r in warehouse.stored_table(spark, target, "channel_dimension").collect()}
    assert dimension["Chan"].total_videos == 3 and dimension["Chan"].total_trending_days == 3  # the late row counts
    reasons = {tuple(r.reasons) for r in warehouse.stored_table(spark, target, "rejected_rows").collect()}
    assert ("likes is negative", "views exceed 1000000000") in reasons
    assert ("country_code is no accepted market",) in reasons and ("country_code is missing",) in reasons


def test_repeating_a_run_changes_no_table(loaded):
    _, [_, (_, before), (_, after)] = loaded
    assert before == after


def test_a_large_delivery_is_kept_in_many_files(spark, workdir):
    """One file would leave every later step on its rows to one task."""
    for run_id, rows in (("a", 100), ("b", 40), ("a", 80)):
        kept = warehouse._keep(spark, spark.range(0, rows, 1, 4), workdir, run_id)
    assert {r.run_id: r["count"] for r in kept.groupBy("run_id").count().collect()} == {"a": 80, "b": 40}
    assert len(kept.inputFiles()) == 8


def test_unsound_fact_rows_stop_a_run_before_the_fact(spark, workdir, monkeypatch):
    monkeypatch.setattr(warehouse, "split_usable", lambda raw: (raw, raw.withColumn("reasons", F.array(F.lit(""))).limit(0)))
    with pytest.raises(GateFailed):
        warehouse.refresh(spark, raw_videos(spark, [video(views=-5, **day(3))]), standard_categories(spark), workdir, FIRST)
    assert not os.path.exists(f"{workdir}/trending_fact")


def test_a_video_is_removed_if_its_latest_day_says_so(spark):
    flag = lambda v, n, f, country="US": video(video_id=v, country_code=country, video_error_or_removed=f, **day(n))
    rows = [
        flag("back", 3, True), flag("back", 4, False), flag("gone", 3, False), flag("gone", 4, None), flag("gone", 4, True, "GB"),
        flag("GONE", 4, None), flag(None, 4, True),
    ]
    assert [r.video_id for r in removed_videos(raw_videos(spark, rows)).collect()] == ["gone"]


def test_purging_rewrites_only_days_with_the_videos(spark, workdir):
    path = f"{workdir}/fact"
    rows = [video(video_id="a", **day(3)), video(video_id="x", **day(4)), video(video_id="x", **day(5)), video(video_id="b", **day(5))]
    load_fact(spark, trending_fact(enriched(spark, rows), FIRST), path)
    files = lambda n: sorted(os.listdir(f"{path}/trending_date=2021-01-0{n}"))
    untouched = files(3)
    removed = spark.createDataFrame([("x",), ("unknown",)], "video_id string")
    for _ in range(2):
        left = purge_videos(spark, path, removed)
        assert sorted((r.video_id, r.trending_date.day) for r in left.collect()) == [("a", 3), ("b", 5)]
    assert files(3) == untouched


def test_days_are_recomputed_inside_the_range_only(spark, workdir):
    fact, metrics = f"{workdir}/fact", f"{workdir}/metrics"
    stored = [video(video_id=f"v{i}", **day(n)) for n in (3, 4, 5, 6) for i in range(4)]
    load_fact(spark, trending_fact(enriched(spark, stored), FIRST), fact)
    write_table(quality_metrics(enriched(spark, stored), FIRST), metrics, "metric_date")
    complete = enriched(spark, stored[:4] + [video(video_id=f"w{i}", **day(5)) for i in range(9)])
    span = (dt.date(2021, 1, 4), dt.date(2021, 1, 5))
    for _ in range(2):
        days = backfill_fact(spark, fact, trending_fact(complete, SECOND), *span).groupBy("trending_date", "updated_at").count()
        assert sorted((r.trending_date.day, r.updated_at, r["count"]) for r in days.collect()) == [(3, FIRST, 4), (5, SECOND, 9), (6, FIRST, 4)]
        profile = backfill_metrics(spark, metrics, complete, *span, SECOND)
        got = sorted((r.metric_date.day, r.total_records, bool(r.volume_drop_flag), r.calculated_at) for r in profile.collect())
        assert got == [(3, 4, False, FIRST), (5, 9, False, SECOND), (6, 4, True, FIRST)]


def test_an_added_measure_is_null_in_older_versions(spark, workdir):
    path = f"{workdir}/history"
    rows = [video(channel_title="a", views=10, **day(3)), video(channel_title="b", views=10, **day(3))]
    first = enriched(spark, rows)
    apply_history(spark, path, history.channel_state(first, FIRST.date()), FIRST.date(), FIRST)
    later = enriched(spark, rows + [video(channel_title="a", views=900, **day(6)), video(channel_title="c", **day(6))])
    further = {"lowest_market": F.min("country_code")}
    for _ in range(2):
        state = history.channel_state(later, SECOND.date(), further)
        got = apply_history(spark, path, state, SECOND.date(), SECOND)
        assert got.columns == [*history.HISTORY_COLUMNS, "lowest_market"]
        assert sorted((r.channel_title, r.is_current, r.lowest_market) for r in got.collect()) == [
            ("a", False, None), ("a", True, "US"), ("b", True, None), ("c", True, "US"),
        ]
    # Later states without the measure leave the column in place.
    again = apply_history(spark, path, history.channel_state(later, SECOND.date()), SECOND.date(), SECOND)
    assert again.where("lowest_market = 'US'").count() == 2


def test_a_day_before_the_last_update_is_refused(spark, workdir):
    """No version changed on the day of the update, so only the table knows it."""
    state = history.channel_state(enriched(spark, [video(**day(3))]), dt.date(2021, 1, 20))
    apply_history(spark, workdir, state, dt.date(2021, 1, 20), FIRST)
    with pytest.raises(HistoryOrderError):
        apply_history(spark, workdir, state, dt.date(2021, 1, 19), SECOND)
