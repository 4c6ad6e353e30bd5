"""Reports over the trending fact and the staged rows.

Each report groups by its natural keys and orders only within bounded
groups: a video's days in one market, a channel's weeks, a market's tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.calendar import iso_week, iso_week_start, iso_year
from trendspark.functions.keys import surrogate_key
from trendspark.functions.labels import ACCEPTED_COUNTRIES
from trendspark.functions.stats import (
    exact_percentiles,
    null_safe_join,
    rank_desc,
    rank_table,
)
from trendspark.sources.tables import materialize


def video_trending_runs(fact: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive trending days per video and market.

    Consecutive dates minus their position in the pair's date order give the
    same anchor date, so each run is one group of (pair, anchor).
    """
    pair = Window.partitionBy("video_id", "country_code").orderBy("trending_date")
    anchored = fact.select(
        "video_id", "country_code", "trending_date", "views",
        F.date_sub("trending_date", F.row_number().over(pair)).alias("_anchor"),
    )
    runs = anchored.groupBy("video_id", "country_code", "_anchor").agg(
        F.min("trending_date").alias("run_start"),
        F.max("trending_date").alias("run_end"),
        F.min_by("views", "trending_date").alias("views_start"),
        F.max_by("views", "trending_date").alias("views_end"),
    )
    return runs.select(
        "video_id", "country_code", "run_start", "run_end",
        (F.datediff("run_end", "run_start") + 1).alias("run_days"),
        "views_start", "views_end",
        (F.col("views_end") - F.col("views_start")).alias("views_growth"),
    )


def normalized_tags(clean: DataFrame) -> DataFrame:
    """(country_code, video_id, tag) for every tag piece of every row.

    Pieces are trimmed, one pair of enclosing double quotes is removed, the
    rest trimmed again and lower-cased; empty pieces and ``[none]`` go.
    """
    piece = F.explode(F.split(F.col("tags"), "[|]", -1)).alias("_piece")
    pieces = clean.select("country_code", "video_id", piece)
    unquoted = F.regexp_replace(F.trim("_piece"), '(?s)^"(.*)"$', "$1")
    tag = F.lower(F.trim(unquoted))
    return pieces.select("country_code", "video_id", tag.alias("tag")).where(
        (F.col("tag") != "") & (F.col("tag") != "[none]")
    )


def top_tags_by_country(clean: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` tags carried by the most distinct videos in each market."""
    counts = (
        normalized_tags(clean)
        .groupBy("country_code", "tag")
        .agg(F.count_distinct("video_id").alias("videos"))
    )
    w = Window.partitionBy("country_code").orderBy(F.col("videos").desc(), F.col("tag").asc())
    return (
        counts.withColumn("tag_rank", F.row_number().over(w))
        .where(F.col("tag_rank") <= top)
        .select("country_code", "tag", "videos", "tag_rank")
    )


def country_pair_overlap(fact: DataFrame, markets: list[str] = ACCEPTED_COUNTRIES) -> DataFrame:
    """Distinct videos per market pair, shared videos and Jaccard index.

    Each video becomes one bit mask of its markets; videos are counted per
    mask (at most 2^len(markets) rows), and every pair is read off the mask
    counts, so no per-video pairs are produced.
    """
    markets = sorted(markets)
    index = {m: i for i, m in enumerate(markets)}
    position = F.array_position(F.array(*[F.lit(m) for m in markets]), F.col("country_code")) - 1
    masks = (
        fact.where(F.col("country_code").isin(markets))
        .select("video_id", F.pow(F.lit(2), position).cast("bigint").alias("_bit"))
        .distinct()
        .groupBy("video_id")
        .agg(F.bit_or("_bit").alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = [
        F.struct(F.lit(a).alias("country_a"), F.lit(b).alias("country_b"),
                 F.lit(index[a]).alias("ia"), F.lit(index[b]).alias("ib"))
        for i, a in enumerate(markets) for b in markets[i + 1:]
    ]

    def has(bit_col: str):
        return F.col("mask").bitwiseAND(F.pow(F.lit(2), F.col(bit_col)).cast("bigint")) != 0

    per_pair = (
        masks.select("mask", "n", F.inline(F.array(*pairs)))
        .groupBy("country_a", "country_b")
        .agg(
            F.sum(F.when(has("ia"), F.col("n")).otherwise(0)).alias("videos_a"),
            F.sum(F.when(has("ib"), F.col("n")).otherwise(0)).alias("videos_b"),
            F.sum(F.when(has("ia") & has("ib"), F.col("n")).otherwise(0)).alias("shared_videos"),
        )
    )
    all_pairs = masks.sparkSession.range(1).select(F.inline(F.array(*pairs))).select(
        "country_a", "country_b"
    )
    joined = all_pairs.join(per_pair, ["country_a", "country_b"], "left")
    va = F.coalesce(F.col("videos_a"), F.lit(0)).cast("bigint")
    vb = F.coalesce(F.col("videos_b"), F.lit(0)).cast("bigint")
    sh = F.coalesce(F.col("shared_videos"), F.lit(0)).cast("bigint")
    return joined.select(
        "country_a", "country_b", va.alias("videos_a"), vb.alias("videos_b"),
        sh.alias("shared_videos"),
        F.when(sh > 0, sh / (va + vb - sh)).otherwise(F.lit(0.0)).alias("jaccard"),
    )


def viral_breakouts(fact: DataFrame, threshold: int = 10_000_000) -> DataFrame:
    """First day each video reached ``threshold`` views in a market."""
    pair = Window.partitionBy("video_id", "country_code")
    hit = F.col("views") >= threshold
    marked = fact.select(
        "video_id", "country_code", "trending_date", "views",
        F.min(F.when(hit, F.col("trending_date"))).over(pair).alias("breakout_date"),
    ).where(F.col("breakout_date").isNotNull())
    return marked.groupBy("video_id", "country_code").agg(
        F.first("breakout_date").alias("breakout_date"),
        F.max(F.when(F.col("trending_date") == F.col("breakout_date"), F.col("views"))).alias("views"),
        F.min("trending_date").alias("first_trending_date"),
        F.count_if(F.col("trending_date") < F.col("breakout_date")).alias("days_before"),
    )


def channel_weekly_momentum(fact: DataFrame) -> DataFrame:
    """Week-over-week change in each channel's trending views (ISO weeks)."""
    d = F.col("trending_date")
    weekly = fact.groupBy(
        "channel_title",
        iso_year(d).alias("iso_year"),
        iso_week(d).alias("iso_week"),
        iso_week_start(d).alias("_week_start"),
    ).agg(
        F.sum("views").alias("views"),
        F.count_distinct("video_id").alias("videos"),
    )
    w = Window.partitionBy("channel_title").orderBy("_week_start")
    prev_views = F.lag("views").over(w)
    prev_start = F.lag("_week_start").over(w)
    return weekly.select(
        "channel_title", "iso_year", "iso_week", "views", "videos",
        prev_views.alias("prev_views"),
        (F.col("views") - prev_views).alias("views_change"),
        (F.datediff("_week_start", prev_start) / 7).cast("int").alias("weeks_gap"),
    )


def channel_retention(clean: DataFrame) -> DataFrame:
    """Share of a channel's trending videos that still trend a week later.

    One row per channel and ISO week that follows a week with trending videos
    of the channel, up to the latest week of the input.  A video counts once a
    week, in whatever markets it trends.
    """
    weeks = clean.select(
        "channel_title", "video_id", iso_week_start(F.col("trending_date")).alias("_week")
    )
    latest = weeks.select(F.max("_week")).scalar()
    seen = Window.partitionBy("channel_title", "video_id").orderBy("_week")
    following = F.date_add("_week", 7)
    steps = weeks.distinct().select(
        "channel_title",
        following.alias("_next"),
        (F.lead("_week").over(seen) == following).alias("_stayed"),
    )
    per = steps.where(F.col("_next") <= latest).groupBy("channel_title", "_next").agg(
        F.count(F.lit(1)).alias("previous_videos"),
        F.count_if("_stayed").alias("retained_videos"),
    )
    return per.select(
        "channel_title", iso_year(F.col("_next")).alias("iso_year"), iso_week(F.col("_next")).alias("iso_week"),
        "previous_videos", "retained_videos",
        (F.col("retained_videos") / F.col("previous_videos")).alias("retention"),
    )


def category_trend_lift(fact: DataFrame, weeks_before: int = 4) -> DataFrame:
    """A category's share of its market's trending rows this ISO week against
    its mean share in the ``weeks_before`` calendar weeks before.

    Weeks in which the market has no rows are left out of the mean; weeks in
    which only the category has none count as 0.  A category is listed in
    every week of its market that holds rows of it or follows such a week by
    ``weeks_before`` weeks at most.
    """
    week = iso_week_start(F.col("trending_date")).alias("_week")
    per = fact.groupBy("country_code", "category_name", week).agg(F.count(F.lit(1)).alias("_rows"))
    # From here on there is one small row per market, category and week.
    since = F.datediff("_week", F.lit("1970-01-05").cast("date"))
    before = Window.partitionBy("country_code").orderBy(since).rangeBetween(-7 * weeks_before, -7)
    markets = per.groupBy("country_code", "_week").agg(F.sum("_rows").alias("_total")).select(
        "country_code", "_week", F.count(F.lit(1)).over(before).alias("_weeks")
    )
    total = F.sum("_rows").over(Window.partitionBy("country_code", "_week"))
    spread = per.withColumn("_share", F.col("_rows") / total).withColumn(
        "_back", F.explode(F.sequence(F.lit(0), F.lit(weeks_before)))
    )
    now = F.col("_back") == 0
    per_week = spread.groupBy(
        "country_code", "category_name", F.date_add("_week", F.col("_back") * 7).alias("_week")
    ).agg(
        F.sum(F.when(now, F.col("_rows")).otherwise(0)).alias("trending_rows"),
        F.sum(F.when(now, F.col("_share")).otherwise(0.0)).alias("share"),
        F.sum(F.when(now, 0.0).otherwise(F.col("_share"))).alias("_earlier"),
    )
    joined = null_safe_join(per_week, markets, ["country_code", "_week"], "inner")
    baseline = F.try_divide("_earlier", "_weeks")
    return joined.select(
        "country_code", "category_name",
        iso_year(F.col("_week")).alias("iso_year"), iso_week(F.col("_week")).alias("iso_week"),
        "trending_rows", "share", baseline.alias("baseline_share"),
        F.try_divide(F.col("share"), baseline).alias("lift"),
    )


def video_country_path(fact: DataFrame) -> DataFrame:
    """Markets of each video in order of their first trending date; a video
    without a known market has an empty path."""
    firsts = fact.groupBy("video_id", "country_code").agg(F.min("trending_date").alias("first_date"))
    step = F.when(F.col("country_code").isNotNull(), F.struct("first_date", "country_code"))
    path = firsts.groupBy("video_id").agg(F.sort_array(F.collect_list(step)).alias("_steps"))
    return path.select(
        "video_id",
        F.transform("_steps", lambda s: s["country_code"]).alias("path"),
        F.transform("_steps", lambda s: s["first_date"]).alias("first_dates"),
        F.size("_steps").alias("markets"),
    )


def global_channel_leaderboard(fact: DataFrame) -> DataFrame:
    """Channels ranked across markets by views and by reach, once each."""
    channels = fact.groupBy("channel_title").agg(
        F.sum("views").alias("total_views"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("country_code").alias("countries"),
    )
    base = materialize(channels)
    ranked = null_safe_join(base, rank_table(base, "total_views", "views_rank"), ["total_views"])
    ranked = null_safe_join(ranked, rank_table(base, "countries", "reach_rank"), ["countries"])
    return ranked.select("channel_title", "total_views", "videos", "countries", "views_rank", "reach_rank")


def top_channels_by_country(fact: DataFrame, top: int = 10) -> DataFrame:
    """Channels of each market ranked by trending views; ranks up to ``top``
    (ties can return more rows)."""
    per = fact.groupBy("country_code", "channel_title").agg(
        F.sum("views").alias("total_views"),
        F.count_distinct("video_id").alias("videos"),
    )
    # Spark keeps only each task's first ranks before the shuffle.
    order = Window.partitionBy("country_code").orderBy(F.col("total_views").desc())
    return (
        per.withColumn("views_rank", F.rank().over(order))
        .where(F.col("views_rank") <= top)
        .select("country_code", "channel_title", "total_views", "videos", "views_rank")
    )


def video_lifecycle(fact: DataFrame) -> DataFrame:
    """First and last day, reach, peak and first market of each video."""
    video = Window.partitionBy("video_id")
    marked = fact.withColumn("_first", F.min("trending_date").over(video))
    on_first = F.col("trending_date") == F.col("_first")
    return marked.groupBy("video_id").agg(
        F.first("_first").alias("first_trending_date"),
        F.max("trending_date").alias("last_trending_date"),
        F.count(F.lit(1)).alias("trending_rows"),
        F.count_distinct("country_code").alias("countries"),
        F.max("views").alias("peak_views"),
        F.min(F.when(on_first, F.col("country_code"))).alias("first_country"),
        F.min(F.when(on_first, F.col("days_to_trend"))).alias("first_days_to_trend"),
    )


def weekly_country_trends(fact: DataFrame) -> DataFrame:
    """ISO-weekly volume, reach and engagement per market."""
    d = F.col("trending_date")
    return fact.groupBy("country_code", iso_year(d).alias("iso_year"), iso_week(d).alias("iso_week")).agg(
        F.count_distinct("trending_date").alias("days"),
        F.count(F.lit(1)).alias("trending_rows"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_title").alias("channels"),
        F.sum("views").alias("total_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
    )


def category_daily_share(fact: DataFrame) -> DataFrame:
    """Each category's share of a market's rows and views, day by day."""
    per = fact.groupBy("trending_date", "country_code", "category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("views").alias("views"),
    )
    day = Window.partitionBy("trending_date", "country_code")
    return per.select(
        "trending_date", "country_code", "category_name", "rows",
        (F.col("rows") / F.sum("rows").over(day)).alias("share"),
        "views",
        F.try_divide(F.col("views").cast("double"), F.sum("views").over(day).cast("double")).alias(
            "views_share"
        ),
    )


def first_appearances(fact: DataFrame, columns: list[str]) -> DataFrame:
    """Per (video, market): ``columns`` of the row with the earliest date."""
    first = F.min(F.struct("trending_date", *columns)).alias("_first")
    return fact.groupBy("video_id", "country_code").agg(first).select(
        "video_id", "country_code", *[F.col(f"_first.{c}").alias(c) for c in columns]
    )


def publish_time_heatmap(fact: DataFrame) -> DataFrame:
    """Spread of a market's videos over publish weekday and daypart; each
    video counts once per market, at its first trending row."""
    firsts = first_appearances(fact, ["publish_day_of_week", "publish_time_of_day"])
    cells = firsts.groupBy("country_code", "publish_day_of_week", "publish_time_of_day").agg(
        F.count(F.lit(1)).alias("videos")
    )
    market = Window.partitionBy("country_code")
    return cells.select(
        "country_code", "publish_day_of_week", "publish_time_of_day", "videos",
        (F.col("videos") / F.sum("videos").over(market)).alias("share"),
    )


def days_to_trend_by_country(fact: DataFrame) -> DataFrame:
    """Delay from publishing to first trending per market, one value per
    (video, market): count, exact median and p90, maximum, negative share."""
    firsts = first_appearances(fact, ["days_to_trend"])
    per = firsts.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("videos"),
        F.max("days_to_trend").alias("max_days"),
        F.avg(F.when(F.col("days_to_trend") < 0, 1.0).otherwise(0.0)).alias("negative_share"),
    )
    pcts = exact_percentiles(
        firsts, ["country_code"], "days_to_trend", {"median_days": 0.5, "p90_days": 0.9}
    )
    return null_safe_join(per, pcts, ["country_code"]).select(
        "country_code", "videos", "median_days", "p90_days", "max_days", "negative_share"
    )


def raw_duplicate_report(raw: DataFrame) -> DataFrame:
    """Raw keys delivered more than once: rows, loads and exact repeats.

    Rows are first collapsed to distinct full rows with their multiplicity
    (NULL equal to NULL).  A full row is compared through a SHA-256 digest of
    all its columns, so the long text columns are hashed where they are read
    and only keys and digests are shuffled.
    """
    cols = raw.columns
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    exact = {"ignoreNullFields": "false", "timestampFormat": micros, "timestampNTZFormat": micros}
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), exact), 256)
    distinct_rows = (
        raw.where(F.col("video_id").isNotNull())
        .groupBy("video_id", "country_code", "trending_date", "load_timestamp", digest.alias("_row"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_key = distinct_rows.groupBy("video_id", "country_code", "trending_date").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("load_timestamp").alias("loads"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_key.where(F.col("rows") > 1).select(
        "video_id", "country_code", "trending_date", "rows", "loads",
        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
    )


def category_name_conflicts(flat: DataFrame) -> DataFrame:
    """(market, id) pairs whose latest list gives more than one name."""
    pair = Window.partitionBy("country_code", "category_id")
    latest = flat.withColumn("_latest", F.max("load_timestamp").over(pair)).where(
        F.col("load_timestamp") == F.col("_latest")
    )
    names = latest.groupBy("country_code", "category_id", "load_timestamp").agg(
        F.sort_array(F.collect_set("category_name")).alias("names")
    )
    return names.where(F.size("names") > 1).select(
        "country_code", "category_id", "load_timestamp", "names",
        F.element_at("names", 1).alias("chosen"),
    )


def late_rows_report(clean_batch: DataFrame, fact: DataFrame, latest=None) -> DataFrame:
    """Rows of a delivery that a strict date-based load skips.

    Keys dated on or before the fact's latest date (``latest``, read from the
    fact when not given) are ``restated`` when the fact holds them and
    ``late`` otherwise.
    """
    if latest is None:
        latest = fact.agg(F.max("trending_date")).first()[0]
    if latest is None:
        return clean_batch.limit(0).select(
            "video_id", "country_code", "trending_date",
            F.lit(None).cast("string").alias("kind"),
            F.col("load_timestamp").alias("first_load"),
            F.lit(None).cast("int").alias("days_late"),
        )
    key = surrogate_key("video_id", "country_code", "trending_date")
    skipped = clean_batch.where(F.col("trending_date") <= F.lit(latest)).withColumn(
        "trending_video_key", key
    )
    per_key = skipped.groupBy("trending_video_key", "video_id", "country_code", "trending_date").agg(
        F.min("load_timestamp").alias("first_load")
    )
    # Only the fact partitions of the skipped rows' dates are read (a semi
    # join on a handful of dates, pruned at the scan of a stored fact).
    dates = per_key.select("trending_date").distinct()
    held = (
        fact.join(dates, "trending_date", "left_semi")
        .select("trending_video_key")
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    return per_key.join(held, "trending_video_key", "left").select(
        "video_id", "country_code", "trending_date",
        F.when(F.col("_held"), "restated").otherwise("late").alias("kind"),
        "first_load",
        F.datediff(F.to_date("first_load"), F.col("trending_date")).alias("days_late"),
    )


def retitled_videos(clean: DataFrame) -> DataFrame:
    """Videos seen under more than one title, with the first and last title."""
    titled = clean.where(F.col("title").isNotNull())
    seen = F.struct("trending_date", "load_timestamp", "title")
    per = titled.groupBy("video_id").agg(
        F.count_distinct("title").alias("titles"),
        F.min(seen).alias("_first"),
        F.max(seen).alias("_last"),
    )
    return per.where(F.col("titles") > 1).select(
        "video_id", "titles",
        F.col("_first.title").alias("first_title"),
        F.col("_last.title").alias("last_title"),
    )


def daily_country_counts(clean: DataFrame) -> DataFrame:
    """Rows (repeats included) and distinct videos per trending day and market."""
    return clean.groupBy("trending_date", "country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("video_id").alias("videos"),
    )


def approx_daily_unique_videos(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct videos per trending day and market."""
    return clean.groupBy("trending_date", "country_code").agg(
        F.approx_count_distinct("video_id", rsd).alias("approx_videos")
    )


def approx_category_view_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 of views per market and named category."""
    named = enriched.where(F.col("category_name").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return named.groupBy("country_code", "category_name").agg(q.alias("_q")).select(
        "country_code", "category_name",
        F.col("_q")[0].alias("approx_median_views"),
        F.col("_q")[1].alias("approx_p90_views"),
    )


def approx_daily_median_views(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median views per trending day."""
    return enriched.groupBy("trending_date").agg(
        F.percentile_approx("views", 0.5, accuracy).alias("approx_median_views")
    )


def channel_category_mix(fact: DataFrame) -> DataFrame:
    """Share of each channel's trending rows and views per category name
    (NULL name a group), to show how focused a channel is."""
    per = fact.groupBy("channel_title", "category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("views").alias("views"),
        F.count_distinct("video_id").alias("videos"),
    )
    channel = Window.partitionBy("channel_title")
    return per.select(
        "channel_title", "category_name", "rows", "videos", "views",
        (F.col("rows") / F.sum("rows").over(channel)).alias("row_share"),
        F.try_divide(F.col("views").cast("double"), F.sum("views").over(channel).cast("double")).alias(
            "view_share"
        ),
    )


def trending_velocity(fact: DataFrame) -> DataFrame:
    """Per fact row with an earlier trending day of the same video and
    market: views gained since that day and per day elapsed."""
    pair = Window.partitionBy("video_id", "country_code").orderBy("trending_date")
    prev_date = F.lag("trending_date").over(pair)
    prev_views = F.lag("views").over(pair)
    steps = fact.select(
        "video_id", "country_code", "trending_date", "views",
        prev_date.alias("previous_date"), prev_views.alias("previous_views"),
    ).where(F.col("previous_date").isNotNull())
    gap = F.datediff("trending_date", "previous_date")
    return steps.select(
        "video_id", "country_code", "trending_date", "previous_date",
        gap.alias("days_elapsed"),
        (F.col("views") - F.col("previous_views")).alias("views_gained"),
        ((F.col("views") - F.col("previous_views")) / gap).alias("views_per_day"),
    )


def market_first_movers(fact: DataFrame) -> DataFrame:
    """For videos trending in two or more markets (non-NULL codes): each
    market's first trending day, days after the video's first market, and
    whether it was among the first."""
    firsts = (
        fact.where(F.col("country_code").isNotNull())
        .groupBy("video_id", "country_code")
        .agg(F.min("trending_date").alias("first_date"))
    )
    video = Window.partitionBy("video_id")
    spread = firsts.select(
        "video_id", "country_code", "first_date",
        F.min("first_date").over(video).alias("_video_first"),
        F.count(F.lit(1)).over(video).alias("markets"),
    ).where(F.col("markets") >= 2)
    return spread.select(
        "video_id", "country_code", "first_date", "markets",
        F.datediff("first_date", "_video_first").alias("days_after_first"),
        (F.col("first_date") == F.col("_video_first")).alias("first_mover"),
    )


def trending_survival(fact: DataFrame) -> DataFrame:
    """Per market, the share of videos that trend longer than a number of days.

    A stay that reaches the latest day of the table may go on, so it counts as
    at risk for its days so far and never as ended.
    """
    latest = fact.agg(F.max("trending_date")).first()[0]
    stays = fact.groupBy("video_id", "country_code").agg(
        F.max("trending_date").alias("last_day"),
        (F.datediff(F.max("trending_date"), F.min("trending_date")) + 1).alias("days"),
    )
    lengths = stays.groupBy("country_code", "days").agg(
        F.count("*").alias("stays"), F.count_if(F.col("last_day") < F.lit(latest)).alias("ended")
    )
    # One row a length from here on, so a market's window stays small.
    market = Window.partitionBy("country_code")
    risks = lengths.withColumn("at_risk", F.sum("stays").over(market.orderBy(F.col("days").desc())))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(market.orderBy("days"))
    return risks.select("country_code", "days", "at_risk", "ended", survival.alias("survival"))
