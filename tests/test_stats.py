"""Exact percentiles and global ranks against Spark's direct forms."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendspark.functions.stats import exact_percentiles, rank_desc, with_modes


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        value = None if i % 97 == 0 else rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10**9)])
        rows.append((group, value))
    return spark.createDataFrame(rows, "g string, v long")


def test_percentiles_match_spark(skewed):
    mine = exact_percentiles(skewed, ["g"], "v", {"p50": 0.5, "p75": 0.75, "p90": 0.9})
    direct = skewed.groupBy("g").agg(F.percentile("v", [0.5, 0.75, 0.9]).alias("p"))
    got = {r.g: (r.p50, r.p75, r.p90) for r in mine.collect()}
    want = {r.g: tuple(r.p) for r in direct.collect() if r.p is not None}
    assert got.keys() == want.keys()
    for g in got:
        assert got[g] == pytest.approx(want[g], rel=1e-12)


def test_percentiles_small_case(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v long").withColumn("g", F.lit(1))
    r = exact_percentiles(df, ["g"], "v", {"m": 0.5, "p75": 0.75, "p90": 0.9}).first()
    assert (r.m, r.p75, r.p90) == pytest.approx((2.5, 4.75, 7.9))


def test_rank_desc_matches_rank(skewed):
    mine = rank_desc(skewed.withColumn("id", F.monotonically_increasing_id()), "v", "r")
    direct = skewed.withColumn("id", F.monotonically_increasing_id()).withColumn(
        "r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first()))
    )
    assert sorted((r.v is None, r.v or 0, r.r) for r in mine.collect()) == sorted(
        (r.v is None, r.v or 0, r.r) for r in direct.collect()
    )


def test_rank_ties_leave_gaps(spark):
    df = spark.createDataFrame([("x", 9), ("y", 9), ("z", 9), ("w", 4)], "k string, v long")
    got = {r.k: r.r for r in rank_desc(df, "v", "r").collect()}
    assert got == {"x": 1, "y": 1, "z": 1, "w": 4}


def test_order_bucket_is_monotone(spark):
    from trendspark.functions.stats import order_bucket

    rnd = random.Random(3)
    values = sorted({rnd.choice([-1, 1]) * rnd.randint(0, 10 ** rnd.randint(0, 12)) for _ in range(2000)} | {0, -1, 1})
    df = spark.createDataFrame([(v,) for v in values], "v long").select("v", order_bucket(F.col("v")).alias("b"))
    buckets = [r.b for r in df.orderBy("v").collect()]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 100


def test_percentiles_with_negative_values(spark):
    rows = [("g", v) for v in [-40, -3, -3, 0, 2, 7, 7, 7, 90, 1000]] + [("h", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    mine = exact_percentiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()
    direct = df.groupBy("g").agg(F.percentile("v", [0.1, 0.5, 0.9]).alias("p")).collect()
    assert [(r.g, r.p10, r.p50, r.p90) for r in mine] == [(r.g, *r.p) for r in direct if r.p is not None]


def test_keyed_rank_matches_window_rank(skewed):
    keyed = skewed.withColumn("id", F.monotonically_increasing_id())
    mine = rank_desc(keyed, "v", "r", ["g"])
    direct = keyed.withColumn(
        "r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first()))
    )
    key = lambda r: (r.id, r.r)
    assert sorted(map(key, mine.collect())) == sorted(map(key, direct.collect()))


def test_modes_match_spark_without_sorting_rows(spark):
    rows = [("a", "x"), ("a", "y"), ("a", "y"), ("a", None), ("b", "z"), ("b", "w"), (None, "q"), ("n", None), ("n", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    found = with_modes(df.groupBy("k").agg(F.count("*").alias("n")), df, ["k"], {"most": "v"})
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in df.groupBy("k").agg(F.count("*"), F.mode("v", True)).collect()}
