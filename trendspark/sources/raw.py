"""Declared-schema readers for the raw deliveries.

Types are never inferred.  The stored schema of every file is compared with
the declared one first: a declared column that is missing, or stored with
another type, fails the read instead of silently reading as NULL.  Columns
beyond the declared ones are not read at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendspark.schemas import RAW_CATEGORY_SCHEMA, RAW_VIDEO_SCHEMA
from trendspark.sources.footers import first_unlike_file, schema_problems

STREAM_BATCH_BYTES = 64 * 2**30


class SchemaMismatch(ValueError):
    """Stored columns do not match the declared schema."""


def _require_declared(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every file holds the declared columns."""
    stored = spark.read.parquet(path)
    problems = schema_problems(declared, stored.schema)
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    files = stored.inputFiles()
    if len(files) > 1:  # the schema of a single one is known by now
        unlike = first_unlike_file(spark, files, declared)
        if unlike:
            raise SchemaMismatch(": ".join(unlike))


def _read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    _require_declared(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def read_raw_videos(spark: SparkSession, path: str, further: Sequence[T.StructField] = ()) -> DataFrame:
    """The raw trending rows with the declared 18-column schema, unchanged;
    ``further`` declares columns that only some deliveries have."""
    return _read_declared(spark, path, T.StructType([*RAW_VIDEO_SCHEMA.fields, *further]))


def read_raw_categories(spark: SparkSession, path: str) -> DataFrame:
    """The raw per-market category documents (country, JSON text, load time)."""
    return _read_declared(spark, path, RAW_CATEGORY_SCHEMA)


def stream_raw_videos(
    spark: SparkSession, path: str, max_bytes_per_trigger: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Raw trending deliveries as a file stream with the declared schema.

    ``path`` is a folder or a glob of delivery files; files are taken oldest
    first, as many at a time as ``max_bytes_per_trigger`` allows, so many
    small deliveries share a micro-batch and a backlog is cut into several.
    Files that are there when the stream is made must hold the declared columns.
    """
    try:
        _require_declared(spark, path, RAW_VIDEO_SCHEMA)
    except AnalysisException:
        pass  # no delivery has arrived yet
    return (
        spark.readStream.schema(RAW_VIDEO_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )
