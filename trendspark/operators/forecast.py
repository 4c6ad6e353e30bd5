"""Forecasts of trending videos' views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Least spread of growth rates between videos, so that few videos can differ.
MIN_SPREAD = 1e-6


def forecast_views(fact: DataFrame, days: int = 7) -> DataFrame:
    """Expected views of each video that trends on the latest day, in its
    market, for each of the next ``days`` days.

    While they trend, views grow by about the same share every day, with noise
    from day to day.  A line through the logarithm of a video's views gives its
    rate.  A short record says little, so its rate is drawn towards the mean of
    all videos, by how much rates really differ against how uncertain the
    line is.  Videos never seen with views are expected to have none.
    """
    latest = fact.agg(F.max("trending_date")).first()[0]
    keys = ["video_id", "country_code"]
    # Days are counted back from the latest, so the line's height is that day's.
    day = -F.datediff(F.lit(latest), "trending_date").cast("double")
    level = F.when(F.col("views") > 0, F.ln("views"))
    seen = F.when(F.col("views") > 0, day)
    lines = fact.groupBy(*keys).agg(
        F.max("trending_date").alias("last_day"),
        F.count(level).alias("n"),
        F.avg(seen).alias("mean_day"),
        F.avg(level).alias("mean_level"),
        F.regr_sxx(level, seen).alias("sxx"),
        F.regr_sxy(level, seen).alias("sxy"),
        F.regr_syy(level, seen).alias("syy"),
    )
    rate = F.try_divide("sxy", "sxx")
    noise, mean, spread = _rates(lines.withColumn("rate", rate))
    certainty = F.coalesce(F.col("sxx"), F.lit(0.0)) / noise
    own = (F.coalesce(F.col("sxy"), F.lit(0.0)) / noise + mean / spread) / (certainty + 1 / spread)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    current = lines.where(F.col("last_day") == F.lit(latest)).select("*", own.alias("own_rate"), ahead)
    views = F.exp(F.col("mean_level") + F.col("own_rate") * (F.col("ahead") - F.col("mean_day")))
    return current.select(
        *keys,
        F.date_add(F.lit(latest), F.col("ahead")).alias("forecast_date"),
        F.least(F.coalesce(views, F.lit(0.0)), F.lit(1e15)).alias("forecast_views"),
    )


def _rates(lines: DataFrame) -> tuple[float, float, float]:
    """Variance of daily noise, and mean and variance of the growth rates.

    Medians, as a few counter glitches would dominate means of squares."""
    residual = (F.col("syy") - F.col("rate") * F.col("sxy")) / (F.col("n") - 2)
    long = lines.where("n >= 5 and sxx > 0")
    noise, mean = long.agg(F.percentile_approx(residual, 0.5), F.percentile_approx("rate", 0.5)).first()
    if noise is None:
        return 1.0, 0.0, MIN_SPREAD
    noise = max(noise, MIN_SPREAD)
    # The median square of a normal variable is 0.455 times its variance.
    wide = long.agg(F.percentile_approx((F.col("rate") - mean) ** 2, 0.5) / 0.455 - F.percentile_approx(noise / F.col("sxx"), 0.5)).first()[0]
    return noise, mean, max(wide, MIN_SPREAD)
