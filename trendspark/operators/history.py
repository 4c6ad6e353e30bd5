"""Versioned channel history (slowly changing dimension, type 2).

A version holds a channel's lifetime profile as of the day it opened, with a
half-open validity interval ``[valid_from, valid_to)``; the open version has
``valid_to`` 9999-12-31 and ``is_current`` true.  A channel gets a new
version when its tier changes or its mean views move by more than the
tolerance (a share of the stored mean; a stored mean of 0 only compares
tiers).  Channels match null-safely.

``history_update`` applies one day's state.  ``history_replay`` computes, in
one distributed pass, the table that applying every day in order produces:
a channel's profile only changes on days it trends, so its cumulative
profile per active day is built with windows, and the path-dependent
open/close decisions are folded over that short per-channel day sequence
(bounded by the number of days, not rows) with a higher-order ``aggregate``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.keys import surrogate_key
from trendspark.functions.labels import channel_tier
from trendspark.functions.stats import null_safe_join
from trendspark.operators.dimensions import CHANNEL_PROFILE_COLUMNS, channel_profile
from trendspark.operators.fact import date_literal, ts_literal
from trendspark.sources.tables import materialize

OPEN_END = "9999-12-31"
HISTORY_COLUMNS = CHANNEL_PROFILE_COLUMNS + ["valid_from", "valid_to", "is_current", "updated_at"]


class HistoryOrderError(ValueError):
    """An update is older than versions already stored."""


def channel_state(
    enriched: DataFrame, as_of: dt.date | str, further: Mapping[str, Column] | None = None
) -> DataFrame:
    """Channel profiles over rows trending on or before ``as_of``, keyed by
    channel and ``as_of``, with ``further`` named measures behind them."""
    rows = enriched.where(F.col("trending_date") <= date_literal(as_of))
    return channel_profile(rows, surrogate_key(F.col("channel_title"), date_literal(as_of)), further)


def history_initial(
    enriched: DataFrame, as_of: dt.date | str, run_ts: dt.datetime | str
) -> DataFrame:
    """First build: one open version per channel from its first trending day."""
    return history_first(channel_state(enriched, as_of), run_ts)


def history_first(state: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """The first build from a channel state."""
    return state.select(
        *CHANNEL_PROFILE_COLUMNS,
        F.col("first_trending_date").alias("valid_from"),
        date_literal(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
        ts_literal(run_ts).alias("updated_at"),
        *[c for c in state.columns if c not in CHANNEL_PROFILE_COLUMNS],
    )


def changed(old_tier: Column, old_avg: Column, new_tier: Column, new_avg: Column,
            tolerance: float) -> Column:
    """Tier differs, or the mean moved by more than ``tolerance`` of a
    positive stored mean."""
    moved = (old_avg > 0) & (F.abs(old_avg - new_avg) / old_avg > tolerance)
    return (~old_tier.eqNullSafe(new_tier)) | F.coalesce(moved, F.lit(False))


def latest_as_of(history: DataFrame):
    """Latest day any version opened or closed on, or was seen trending.  The
    day of the last update may be later; a stored history notes it."""
    closed = F.when(F.col("valid_to") < date_literal(OPEN_END), F.col("valid_to"))
    row = history.agg(F.max("valid_from").alias("a"), F.max(closed).alias("b"), F.max("last_trending_date").alias("c")).first()
    days = [d for d in (row["a"], row["b"], row["c"]) if d is not None]
    return max(days) if days else None


def history_update(
    history: DataFrame,
    state: DataFrame,
    as_of: dt.date | str,
    run_ts: dt.datetime | str,
    tolerance: float = 0.2,
    applied: dt.date | None = None,
) -> DataFrame:
    """Apply one day's channel state (profiles keyed by channel and as_of).

    Changed current versions close at ``as_of``; new and changed channels get
    a version opening at ``as_of``; every other version stays.  Applying the
    same ``as_of`` again changes nothing, a version opened on ``as_of`` is
    replaced rather than closed on its own opening day, and an ``as_of``
    before the latest stored change, or before ``applied`` (the day of the last
    update), is refused.

    Measures that only the state has become the history's last columns, NULL in
    the versions that are already there; they never make a version changed.
    """
    as_of_date = dt.date.fromisoformat(str(as_of))
    latest = max(filter(None, (latest_as_of(history), applied)), default=None)
    if latest is not None and as_of_date < latest:
        raise HistoryOrderError(f"as_of {as_of_date} is before stored versions ({latest})")
    known = [c for c in history.columns if c not in HISTORY_COLUMNS]
    new = [c for c in state.columns if c not in CHANNEL_PROFILE_COLUMNS and c not in known]
    columns = HISTORY_COLUMNS + known + new
    history = history.withColumns({c: F.lit(None).cast(state.schema[c].dataType) for c in new})
    state = state.withColumns({c: F.lit(None).cast(history.schema[c].dataType) for c in known if c not in state.columns})
    day = date_literal(as_of_date)
    current = history.where(F.col("is_current"))
    past = history.where(~F.col("is_current"))
    cur = current.select(
        F.col("channel_title").alias("_c_title"),
        F.col("channel_tier").alias("_c_tier"),
        F.col("avg_views").alias("_c_avg"),
        F.col("valid_from").alias("_c_from"),
        F.lit(True).alias("_c_hit"),
    )
    states = state.select(
        F.col("channel_title").alias("_s_title"),
        F.col("channel_tier").alias("_s_tier"),
        F.col("avg_views").alias("_s_avg"),
        F.lit(True).alias("_s_hit"),
    )
    decisions = cur.join(states, F.col("_c_title").eqNullSafe(F.col("_s_title")), "full_outer").select(
        F.when(F.col("_c_hit"), F.col("_c_title")).otherwise(F.col("_s_title")).alias("channel_title"),
        F.coalesce(F.col("_c_hit"), F.lit(False)).alias("_has_current"),
        F.coalesce(F.col("_s_hit"), F.lit(False)).alias("_has_state"),
        F.coalesce(
            changed(F.col("_c_tier"), F.col("_c_avg"), F.col("_s_tier"), F.col("_s_avg"), tolerance),
            F.lit(False),
        ).alias("_changed"),
        F.coalesce(F.col("_c_from") == day, F.lit(False)).alias("_opened_today"),
    )
    opens = decisions.where(F.col("_has_state") & (~F.col("_has_current") | F.col("_changed")))
    closes = decisions.where(F.col("_has_current") & F.col("_has_state") & F.col("_changed"))

    kept_current = null_safe_join(current, closes.select("channel_title"), ["channel_title"], "left_anti")
    closing = null_safe_join(
        current,
        closes.where(~F.col("_opened_today")).select("channel_title"),
        ["channel_title"],
        "left_semi",
    ).withColumn("valid_to", day).withColumn("is_current", F.lit(False))
    opened = null_safe_join(state, opens.select("channel_title"), ["channel_title"], "left_semi").select(
        *CHANNEL_PROFILE_COLUMNS,
        day.alias("valid_from"),
        date_literal(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
        ts_literal(run_ts).alias("updated_at"),
        *known,
        *new,
    )
    return (
        past.select(*columns)
        .unionByName(kept_current.select(*columns))
        .unionByName(closing.select(*columns))
        .unionByName(opened.select(*columns))
    )


def history_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The version of each channel valid on ``day``."""
    d = date_literal(day)
    return history.where((F.col("valid_from") <= d) & (d < F.col("valid_to"))).select(
        "channel_title", "channel_key", "avg_views", "channel_tier", "valid_from", "valid_to"
    )


def with_profile_of_the_day(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Trending rows with the channel version valid on their day.

    A channel's versions, at most one a day, meet its rows in one list, so the
    join is on the channel alone and each row stays one row.
    """
    version = F.struct("valid_from", "valid_to", "channel_key", "channel_tier", F.col("avg_views").alias("channel_avg_views"))
    versions = history.groupBy("channel_title").agg(F.collect_list(version).alias("_versions"))
    day = F.col("trending_date")
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= day) & (day < v["valid_to"]))
    found = null_safe_join(rows, versions, ["channel_title"]).withColumn("_version", F.get(valid, F.lit(0)))
    return found.select(
        *rows.columns, *[F.col(f"_version.{c}").alias(c) for c in ("channel_key", "channel_tier", "channel_avg_views", "valid_from")]
    )


# ------------------------------------------------------------------ replay


def _first_seen_counts(grouped: DataFrame, set_id: int, name: str) -> DataFrame:
    """Per (channel, day): distinct non-NULL values first seen that day, from
    the grouping set whose rows are (channel, value) with their first day."""
    return (
        grouped.where(F.col("_set") == set_id)
        .groupBy("channel_title", F.col("_first_day").alias("_day"))
        .agg(F.count(F.lit(1)).alias(name))
    )


# Measures summed per day and then cumulated: short name -> column.
_SUMMED = {
    "views": "views", "likes": "likes", "dislikes": "dislikes",
    "comments": "comment_count", "eng": "engagement_rate", "lratio": "like_ratio",
    "lrate": "like_rate", "crate": "comment_rate", "dtt": "days_to_trend",
    "tl": "title_length", "dl": "description_length", "tc": "tag_count",
}


def cumulative_channel_states(
    enriched: DataFrame, first_day: dt.date | str, last_day: dt.date | str
) -> DataFrame:
    """Channel profile as of every day a channel trends, from ``first_day``
    (which also covers all earlier rows) to ``last_day``.

    Equals ``channel_state(enriched, day)`` for each such channel and day.
    One grouping-sets aggregation reads the rows once and yields per-day
    partial sums by category name plus the first day of every video, market,
    category and trending date of a channel; that small result is written
    once and the running profile is built from it with windows.
    """
    start = date_literal(first_day)
    rows = enriched.where(F.col("trending_date") <= date_literal(last_day)).withColumn(
        "_day", F.greatest(F.col("trending_date"), start)
    ).withColumn("_seen", F.col("_day"))
    keys = ["channel_title", "category_name", "_day", "video_id", "country_code",
            "category_id", "trending_date"]
    sets = [
        ["channel_title", "category_name", "_day"],
        ["channel_title", "video_id"],
        ["channel_title", "country_code"],
        ["channel_title", "category_id"],
        ["channel_title", "trending_date"],
    ]

    def set_id(grouped_cols):
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in grouped_cols)

    partial = [F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n"),
               F.min("_seen").alias("_first_day")]
    for short, col in _SUMMED.items():
        partial.append(F.sum(col).alias(f"s_{short}"))
        partial.append(F.count(col).alias(f"c_{short}"))
    partial += [
        F.max("views").alias("mx_views"),
        F.min("days_to_trend").alias("mn_dtt"),
        F.count_if(F.col("comments_disabled")).alias("n_cd"),
        F.count_if(F.col("ratings_disabled")).alias("n_rd"),
        F.min("trending_date").alias("mn_date"),
        F.max("trending_date").alias("mx_date"),
    ]
    grouped = materialize(rows.groupingSets(sets, *keys).agg(*partial))
    by_name = grouped.where(F.col("_set") == set_id(sets[0]))

    rollup = [F.sum("n").alias("n")]
    for short in _SUMMED:
        rollup += [F.sum(f"s_{short}").alias(f"s_{short}"), F.sum(f"c_{short}").alias(f"c_{short}")]
    rollup += [
        F.max("mx_views").alias("mx_views"), F.min("mn_dtt").alias("mn_dtt"),
        F.sum("n_cd").alias("n_cd"), F.sum("n_rd").alias("n_rd"),
        F.min("mn_date").alias("mn_date"), F.max("mx_date").alias("mx_date"),
    ]
    daily = by_name.groupBy("channel_title", "_day").agg(*rollup)

    dims = [
        _first_seen_counts(grouped.where(F.col("video_id").isNotNull()), set_id(sets[1]), "new_videos"),
        _first_seen_counts(grouped.where(F.col("country_code").isNotNull()), set_id(sets[2]), "new_countries"),
        _first_seen_counts(grouped.where(F.col("category_id").isNotNull()), set_id(sets[3]), "new_categories"),
        _first_seen_counts(grouped, set_id(sets[4]), "new_dates"),
    ]
    # Running mode of the category name: each name's running count, and the
    # running minimum of (-count, name) picks the most frequent, lowest name.
    per_name = Window.partitionBy("channel_title", "category_name").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_day = Window.partitionBy("channel_title").orderBy("_day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mode_key = F.when(
        F.col("category_name").isNotNull(),
        F.struct((-F.sum("n").over(per_name)).alias("neg"), F.col("category_name").alias("name")),
    )
    day_keys = ["channel_title", "_day"]
    modes = (
        by_name.withColumn("_key", mode_key)
        .withColumn("_best", F.min("_key").over(by_day))
        .groupBy(*day_keys)
        .agg(F.min("_best").alias("_best"))
    )
    joined = daily
    for extra in dims + [modes]:
        joined = null_safe_join(joined, extra, day_keys)

    run = Window.partitionBy("channel_title").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def cum(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).over(run)

    def mean(short: str) -> Column:
        count = cum(f"c_{short}")
        return F.when(count > 0, cum(f"s_{short}").cast("double") / count)

    def rate(c: str) -> Column:
        return cum(c).cast("double") / cum("n")

    first_date = F.min("mn_date").over(run)
    last_date = F.max("mx_date").over(run)
    avg_views = mean("views")
    states = joined.select(
        "channel_title",
        F.col("_day").alias("as_of"),
        cum("new_videos").cast("bigint").alias("total_videos"),
        cum("new_dates").cast("bigint").alias("total_trending_days"),
        cum("new_countries").cast("bigint").alias("countries_reached"),
        cum("new_categories").cast("bigint").alias("categories_used"),
        F.when(cum("c_views") > 0, cum("s_views")).cast("bigint").alias("total_views"),
        avg_views.alias("avg_views"),
        F.max("mx_views").over(run).alias("max_views"),
        F.when(cum("c_likes") > 0, cum("s_likes")).cast("bigint").alias("total_likes"),
        mean("likes").alias("avg_likes"),
        F.when(cum("c_dislikes") > 0, cum("s_dislikes")).cast("bigint").alias("total_dislikes"),
        mean("dislikes").alias("avg_dislikes"),
        F.when(cum("c_comments") > 0, cum("s_comments")).cast("bigint").alias("total_comments"),
        mean("comments").alias("avg_comments"),
        mean("eng").alias("avg_engagement_rate"),
        mean("lratio").alias("avg_like_ratio"),
        mean("lrate").alias("avg_like_rate"),
        mean("crate").alias("avg_comment_rate"),
        mean("dtt").alias("avg_days_to_trend"),
        F.min("mn_dtt").over(run).alias("min_days_to_trend"),
        mean("tl").alias("avg_title_length"),
        mean("dl").alias("avg_description_length"),
        mean("tc").alias("avg_tag_count"),
        rate("n_cd").alias("pct_comments_disabled"),
        rate("n_rd").alias("pct_ratings_disabled"),
        first_date.alias("first_trending_date"),
        last_date.alias("last_trending_date"),
        F.datediff(last_date, first_date).alias("trending_span_days"),
        F.col("_best.name").alias("primary_category"),
        channel_tier(avg_views).alias("channel_tier"),
    )
    return states.select(
        surrogate_key(F.col("channel_title"), F.col("as_of")).alias("channel_key"),
        *CHANNEL_PROFILE_COLUMNS[1:],
        "as_of",
    )


def history_replay(
    enriched: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    tolerance: float = 0.2,
) -> DataFrame:
    """The history that an initial build on ``first_day`` followed by one
    update per day up to ``last_day`` produces; each version's run time is
    the day after it opened."""
    # The states feed both the fold and the version rows; write them once.
    states = materialize(cumulative_channel_states(enriched, first_day, last_day))
    acc_type = "struct<tier:string,avg:double,starts:array<date>>"
    init = F.lit(None).cast(acc_type)

    def step(acc: Column, x: Column) -> Column:
        fresh = acc.isNull()
        move = fresh | changed(acc["tier"], acc["avg"], x["tier"], x["avg"], tolerance)
        starts = F.when(fresh, F.array(x["day"])).otherwise(F.array_append(acc["starts"], x["day"]))
        opened = F.struct(
            x["tier"].alias("tier"), x["avg"].alias("avg"), starts.alias("starts")
        )
        return F.when(move, opened).otherwise(acc)

    days = states.groupBy("channel_title").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("as_of").alias("day"),
                    F.col("channel_tier").alias("tier"),
                    F.col("avg_views").alias("avg"),
                )
            )
        ).alias("_days")
    )
    starts = days.select(
        "channel_title",
        F.explode(F.aggregate("_days", init, step)["starts"]).alias("as_of"),
    )
    versions = null_safe_join(starts, states.drop("channel_key"), ["channel_title", "as_of"], "inner")
    nxt = F.lead("as_of").over(Window.partitionBy("channel_title").orderBy("as_of"))
    first = date_literal(first_day)
    return versions.select(
        surrogate_key(F.col("channel_title"), F.col("as_of")).alias("channel_key"),
        *CHANNEL_PROFILE_COLUMNS[1:],
        F.when(F.col("as_of") == first, F.col("first_trending_date"))
        .otherwise(F.col("as_of"))
        .alias("valid_from"),
        F.coalesce(nxt, date_literal(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        F.date_add("as_of", 1).cast("timestamp_ntz").alias("updated_at"),
    )
