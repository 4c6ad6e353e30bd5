"""Readers of the raw deliveries and writers of the built tables."""

from trendspark.sources.raw import (
    SchemaMismatch,
    read_raw_categories,
    read_raw_videos,
    stream_raw_videos,
)
from trendspark.sources.tables import (
    SchemaDrift,
    apply_schema_change,
    materialize,
    publish_view,
    read_table,
    table_exists,
    upsert_partitions,
    write_table,
)

__all__ = [
    "SchemaDrift",
    "SchemaMismatch",
    "apply_schema_change",
    "materialize",
    "publish_view",
    "read_raw_categories",
    "read_raw_videos",
    "read_table",
    "stream_raw_videos",
    "table_exists",
    "upsert_partitions",
    "write_table",
]
