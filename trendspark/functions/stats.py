"""Exact statistics that scale: percentiles and global ranks from value counts.

Both helpers first reduce rows to one row per distinct value (with partial,
map-side aggregation), then give each value an order-preserving bucket, so
the ordering work spreads over many tasks even when one group holds a third
of all rows; a position is a running count inside a bucket plus the counts
of the lower buckets.  Buckets are a pure function of the value, so results
do not depend on sampling or on how a retried task reads its input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps ``left``'s keys."""
    renamed = right
    cond: Column | None = None
    for i, k in enumerate(keys):
        alias = f"__k{i}"
        renamed = renamed.withColumnRenamed(k, alias)
        c = left[k].eqNullSafe(renamed[alias])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__k{i}" for i in range(len(keys))])


# Buckets per doubling of magnitude in ``order_bucket``.
BUCKETS_PER_OCTAVE = 8


def order_bucket(value: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """Order-preserving bucket number of a numeric value.

    Equal steps of log2(1 + |v|), negative values below zero, so ``a <= b``
    implies ``bucket(a) <= bucket(b)``.  Long-tailed values spread over a few
    hundred buckets, and the bucket is a pure function of the value, so the
    split is the same on every run and every retry.
    """
    x = value.cast("double")
    magnitude = F.floor(F.log2(F.abs(x) + 1) * per_octave)
    return F.when(x < 0, -magnitude - 1).otherwise(magnitude).cast("long")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group.

    For ``n`` non-NULL values sorted ascending, quantile ``q`` sits at the
    0-based position ``q * (n - 1)``; between two ranks the result is
    interpolated.  NULL values are skipped; a group without values is absent.
    Returns ``keys`` plus one double column per entry of ``quantiles``.

    Rows are reduced to counts per (group, value), and each value gets an
    order-preserving bucket.  Running counts are taken inside each (group,
    bucket), so a group holding most rows spreads its values over many
    tasks; a value's position adds the counts of the group's lower buckets.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", order_bucket(F.col(value)))
    )
    bucket = Window.partitionBy(*keys, "_b")
    inside = bucket.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Running counts and bucket totals share one partitioning; only one row
    # per bucket moves on to compute the offsets of lower buckets.
    local = counts.select(
        *keys, value, "_b", "_c",
        F.sum("_c").over(inside).alias("_local"),
        F.sum("_c").over(bucket).alias("_bc"),
    )
    per_bucket = local.groupBy(*keys, "_b").agg(F.first("_bc").alias("_bc"))
    group = Window.partitionBy(*keys)
    lower = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_b",
        F.coalesce(F.sum("_bc").over(lower), F.lit(0)).alias("_offset"),
        F.sum("_bc").over(group).alias("_n"),
    )
    located = null_safe_join(local, offsets, [*keys, "_b"], "inner").select(
        *keys, value, "_n",
        (F.col("_offset") + F.col("_local")).alias("_hi"),
        (F.col("_offset") + F.col("_local") - F.col("_c")).alias("_lo"),
    )
    aggs = [F.first("_n").alias("_n")]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        for tag, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_lo") <= k) & (k < F.col("_hi"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{name}_{tag}"))
    picked = located.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.col(f"_{name}_lo").cast("double")
        v_hi = F.col(f"_{name}_hi").cast("double")
        out.append(
            F.when(lo == hi, v_lo)
            .otherwise((hi - pos) * v_lo + (pos - lo) * v_hi)
            .alias(name)
        )
    return picked.select(*out)


def with_modes(measures: DataFrame, df: DataFrame, keys: Sequence[str], modes: Mapping[str, str]) -> DataFrame:
    """Add to ``measures`` (one row per ``keys``) the most frequent value of
    columns of ``df``: output name -> column.

    NULL is skipped and the lowest of equally frequent values wins, as in
    Spark's ``mode``.  That one keeps a map of values in every group, which
    makes Spark sort all rows of an aggregation; here values are counted first.
    """
    for out, value in modes.items():
        counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
        best = F.min(F.struct((-F.col("_c")).alias("less"), F.col(value).alias("value")))
        measures = null_safe_join(measures, counts.groupBy(*keys).agg(best["value"].alias(out)), keys)
    return measures


# Bucket that sorts above every value bucket, for NULL in descending ranks.
_NULL_BUCKET = 1 << 40


def rank_desc(df: DataFrame, value: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 1 + number of rows of ``df`` (within the same ``keys``)
    with a greater ``value``; see ``rank_table``."""
    return null_safe_join(df, rank_table(df, value, out, keys), [*keys, value])


def rank_table(df: DataFrame, value: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (``keys``, ``value``) of ``df`` with ``out`` =
    1 + number of rows of ``df`` (within the same ``keys``) with a greater
    ``value``.

    NULL counts as the greatest value, so NULL rows rank first and every
    other row counts them.  Ties share a rank and gaps follow, as ``rank()``
    over a window partitioned by ``keys`` would give, but no step orders a
    whole partition in one task: rows are reduced to counts per distinct
    value, each value's rank counts the greater values inside its
    order-preserving bucket plus all rows of higher buckets (one small row
    per bucket), so a key holding a third of all rows still spreads out.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_b",
        F.when(F.col(value).isNull(), F.lit(_NULL_BUCKET)).otherwise(order_bucket(F.col(value))),
    )
    inside = Window.partitionBy(*keys, "_b").orderBy(F.col(value).desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bucket = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *keys, "_b", F.coalesce(F.sum("_bc").over(higher), F.lit(0)).alias("_offset")
    )
    local = counts.select(*keys, value, "_b", F.coalesce(F.sum("_c").over(inside), F.lit(0)).alias("_before"))
    if keys:
        located = null_safe_join(local, offsets, [*keys, "_b"], "inner")
    else:
        # One row per bucket: at most a few thousand, a fixed bound.
        located = local.join(F.broadcast(offsets), "_b")
    return located.select(
        *keys, F.col(value),
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(out),
    )
