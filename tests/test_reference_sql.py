"""Each job against its reference SQL, run by DuckDB over the same tables.

The ``odd`` folder holds NULLs, repeated rows and repeated keys, so it
exercises the dirty-data rules; results are compared as multisets with
doubles rounded to 6 places.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from trendspark.plans import daily, jobs, streams
from trendspark.plans.oracle import oracle_queries

RAW_TABLES = ["raw_videos", "raw_videos_batch", "raw_videos_wide", "raw_categories"]
SQL = oracle_queries()


def job(name):
    for module in (jobs, streams, daily):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        path = f"{data_root}/sf0.001"
    return path


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, odd_dir, name):
    got = Counter(tuple(norm(v) for v in r) for r in job(name)(spark, odd_dir).collect())
    want = Counter(tuple(norm(v) for v in r) for r in duck.sql(SQL[name]).fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want
