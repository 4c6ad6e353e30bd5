"""The trending fact: one keyed row per video, market and trending day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from trendspark.functions.keys import surrogate_key
from trendspark.schemas import FACT_COLUMNS

FACT_NATURAL_KEY = ["video_id", "country_code", "trending_date"]

# Counters (higher first) and then the other columns, besides the load time,
# that decide which of several deliveries of one key the fact keeps; together
# they determine every fact column.
TIE_BREAK_COUNTERS = ["views", "likes", "dislikes", "comment_count"]
TIE_BREAK_COLUMNS = [
    "engagement_rate", "like_ratio", "title", "title_length", "channel_title", "category_id", "category_name",
    "published_at", "description_length", "tag_count", "comments_disabled",
    "ratings_disabled",
]


def ts_literal(value: dt.datetime | str | Column) -> Column:
    """A TIMESTAMP_NTZ value for a run clock given as datetime, text or a
    column (for loads whose run time varies per row)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def fact_key() -> Column:
    return surrogate_key(*FACT_NATURAL_KEY)


def trending_fact(
    enriched: DataFrame,
    run_ts: dt.datetime | str | Column,
    keep: tuple[str, ...] = (),
    arrival: tuple[str, ...] = (),
) -> DataFrame:
    """Fact rows: one per (video_id, country_code, trending_date).

    Where a key is delivered more than once the row with the latest load
    time wins (a later delivery restates an earlier one); ties are broken on
    the columns the fact is built from, so reruns give the same table.
    The key is the MD5 surrogate of the natural key.  Two natural keys that
    hash to one surrogate key fail the job instead of losing a row.  Columns
    named in ``keep`` (such as ``load_timestamp``) follow the fact columns.
    ``arrival`` names columns that tell, of rows with one load time, which
    arrived last; it wins before any other tie-break.
    """
    keyed = enriched.withColumn("trending_video_key", fact_key())
    w = Window.partitionBy("trending_video_key")
    # Ties on load time are broken on every column the fact row is derived
    # from, so tied rows give identical fact rows.  Text that never reaches
    # the fact (description, tags, thumbnail) is left out and is pruned before
    # the shuffle.
    newest_first = w.orderBy(
        F.col("load_timestamp").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in (*arrival, *TIE_BREAK_COUNTERS)],
        *[F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS],
    )
    natural = F.struct(*[F.col(c) for c in FACT_NATURAL_KEY])
    picked = (
        keyed.withColumn("_rn", F.row_number().over(newest_first))
        .withColumn("_collides", ~F.min(natural).over(w).eqNullSafe(F.max(natural).over(w)))
        .where(F.col("_rn") == 1)
    )
    guarded_key = F.when(
        F.col("_collides"),
        F.raise_error(F.concat(F.lit("trending_video_key repeats: "), F.col("trending_video_key"))),
    ).otherwise(F.col("trending_video_key"))
    return picked.select(
        guarded_key.cast("string").alias("trending_video_key"),
        *[c for c in FACT_COLUMNS[1:-1]],
        ts_literal(run_ts).alias("updated_at"),
        *keep,
    )


def replay_daily_loads(enriched: DataFrame) -> DataFrame:
    """The fact after loading rows one load day at a time through the strict
    daily append (each day's run time is that day at 00:00).

    A day's run keeps rows dated after the fact's latest date, and that date
    only grows, so the bound each run sees is the running maximum of the
    earlier runs' latest dates.  Computing those bounds from one row per load
    day turns the sequential replay into a single pass; a key can then only
    be inserted by one run, so one dedupe per key finishes the job.
    """
    rows = enriched.withColumn("_load_day", F.to_date("load_timestamp"))
    per_day = rows.groupBy("_load_day").agg(F.max("trending_date").alias("_day_max"))
    earlier = Window.orderBy("_load_day").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_day.select("_load_day", F.max("_day_max").over(earlier).alias("_bound"))
    kept = rows.join(bounds, "_load_day").where(
        F.col("_bound").isNull() | (F.col("trending_date") > F.col("_bound"))
    )
    return trending_fact(kept, F.col("_load_day"))


def new_rows(source: DataFrame, latest, date_col: str = "trending_date") -> DataFrame:
    """Rows dated strictly after ``latest`` (the target's latest date); all
    rows when the target is missing or empty (``latest`` is None)."""
    if latest is None:
        return source
    return source.where(F.col(date_col) > date_literal(latest))
