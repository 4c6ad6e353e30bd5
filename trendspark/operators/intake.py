"""Which delivered rows are usable, and why the others are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.labels import ACCEPTED_COUNTRIES

COUNTERS = ("views", "likes", "dislikes", "comment_count")
MAX_VIEWS = 1_000_000_000  # more than any video had; a counter glitch


def rejection_reasons() -> Column:
    """The reasons to set a raw row aside, as texts; none for a usable row."""
    country = F.col("country_code")
    problems = {f"{c} is missing": F.col(c).isNull() for c in ("video_id", "country_code", "channel_title")}
    problems["country_code is no accepted market"] = country.isNotNull() & ~country.isin(list(ACCEPTED_COUNTRIES))
    problems |= {f"{c} is negative": F.col(c) < 0 for c in COUNTERS}
    problems[f"views exceed {MAX_VIEWS}"] = F.col("views") > MAX_VIEWS
    return F.array_compact(F.array(*[F.when(found, F.lit(text)) for text, found in problems.items()]))


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable rows of a delivery, and the others with their ``reasons``."""
    judged = raw.withColumn("reasons", rejection_reasons())
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)
