"""Every delivery file is checked, views follow new rows, alerts come once."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import raw_videos, video

from trendspark.plans.views import publish_staging_views
from trendspark.sources.raw import SchemaMismatch, read_raw_videos, stream_raw_videos
from trendspark.streaming.alerts import run_breakout_alerts


def deliver(spark, folder, *rows):
    raw_videos(spark, list(rows)).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("change", [lambda rows: rows.drop("views"), lambda rows: rows.withColumn("views", rows.views.cast("int"))])
def test_one_unlike_file_among_many_fails_the_read(spark, workdir, change):
    for _ in range(4):
        deliver(spark, workdir, video())
    assert read_raw_videos(spark, workdir).count() == 4
    stream_raw_videos(spark, workdir)
    change(raw_videos(spark, [video()])).write.mode("append").parquet(workdir)
    for read in (read_raw_videos, stream_raw_videos):
        with pytest.raises(SchemaMismatch, match="views"):
            read(spark, workdir)


def test_views_show_rows_added_after_they_were_published(spark, sf0001):
    got = {(r.view_name, r.delivery): r.row_count for r in publish_staging_views(spark, sf0001).collect()}
    assert len(got) == 6
    for delivery in (1, 2):
        assert got["clean_videos", delivery] == got["enrich_videos", delivery]
    assert 0 < got["clean_videos", 1] < got["clean_videos", 2]
    assert got["flatten_categories", 1] == got["flatten_categories", 2] > 0


def test_breakout_alerts_come_once_however_rows_arrive(spark, workdir):
    published = dt.datetime(2017, 11, 1, 12)
    loaded = lambda days, **more: video(publish_time=published, load_timestamp=published + dt.timedelta(days=days), **more)
    args = (spark, f"{workdir}/in", f"{workdir}/alerts", f"{workdir}/checkpoint")
    keys = lambda: sorted((r.video_id, r.country_code or "", r.published_at, r.views) for r in run_breakout_alerts(*args).collect())
    many = 10_000_000
    deliver(spark, f"{workdir}/in", loaded(1, views=many - 1), loaded(31, video_id="old", views=many))
    assert keys() == []
    deliver(spark, f"{workdir}/in", loaded(30, views=many), loaded(3, views=many, country_code=None), video(video_id="x", publish_time=None, views=many))
    first = [("v1", "", published, many), ("v1", "US", published, many)]
    assert keys() == first == keys()
    again = dt.datetime(2017, 12, 1)
    deliver(
        spark, f"{workdir}/in", loaded(2, views=many + 5), loaded(4, views=many + 5, country_code=None),  # late and restated rows
        video(publish_time=again, load_timestamp=again, views=many),  # published anew
        loaded(9, views=many, country_code="us"),
    )
    assert keys() == sorted([*first, ("v1", "US", again, many), ("v1", "us", published, many)])
