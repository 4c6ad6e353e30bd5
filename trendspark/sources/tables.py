"""Writers for the built tables on plain Parquet.

* ``write_table``        replaces a whole table.
* ``overwrite_partitions``  replaces or adds single partitions.
* ``overwrite_partition``  replaces or adds one partition, however large.
* ``replace_partitions``  replaces given partitions, those left empty too.
* ``upsert_partitions``  merges rows by key and rewrites only the touched
  partitions.  The merged rows are first written to a staging folder, so a
  partition is never overwritten while the same plan still reads it.

Partition replacement uses Spark's dynamic partition overwrite: output is
staged and each partition folder is swapped in at job commit, so a stopped
job leaves stored partitions intact and a rerun of the same merge rewrites
them to the same content.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


WRITTEN_SCHEMA = "_written_schema"


def write_note(spark: SparkSession, path: str, name: str, text: str) -> None:
    """Keep a line of text with a table; reads of the table skip it."""
    spark.range(1).select(F.lit(text).alias("value")).coalesce(1).write.mode("overwrite").text(f"{path}/{name}")


def read_note(spark: SparkSession, path: str, name: str) -> str | None:
    """The text kept with a table, or None."""
    try:
        row = spark.read.text(f"{path}/{name}").first()
    except AnalysisException:
        return None
    return row and row[0]


class RepeatedKey(ValueError):
    """Rows that should hold each key once repeat one."""


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``RepeatedKey`` if a key occurs more than once."""
    repeated = rows.groupBy(key).count().where("count > 1").select(key).first()
    if repeated is not None:
        raise RepeatedKey(f"{key} {repeated[0]} is repeated")


class SchemaDrift(ValueError):
    """Incoming columns differ from the stored table's under a 'fail' policy."""


def apply_schema_change(
    incoming: DataFrame, stored: DataFrame | None, policy: str = "fail"
) -> tuple[DataFrame, DataFrame | None]:
    """Reconcile an incoming batch with a stored table's columns.

    ``fail``: any column missing on either side, or typed differently, raises
    ``SchemaDrift``.  ``append_new_columns``: columns new in the batch are
    added to the stored rows as NULL (and columns the batch lacks are added to
    it as NULL), so both can be unioned by name.  ``ignore``: the batch is cut
    to the stored columns.  Returns the (batch, stored) pair to union.
    """
    if stored is None:
        return incoming, None
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    incoming_types = {f.name: f.dataType for f in incoming.schema.fields}
    if policy == "ignore":
        return incoming.select(*stored.columns), stored
    retyped = [c for c in stored_types if c in incoming_types and stored_types[c] != incoming_types[c]]
    if policy == "fail":
        if set(stored_types) != set(incoming_types) or retyped:
            raise SchemaDrift(
                f"columns differ: added {sorted(set(incoming_types) - set(stored_types))}, "
                f"missing {sorted(set(stored_types) - set(incoming_types))}, retyped {retyped}"
            )
        return incoming.select(*stored.columns), stored
    if policy != "append_new_columns":
        raise ValueError(f"unknown schema-change policy {policy!r}")
    if retyped:
        raise SchemaDrift(f"columns change type: {retyped}")
    widened = stored
    for name, dtype in incoming_types.items():
        if name not in stored_types:
            widened = widened.withColumn(name, F.lit(None).cast(dtype))
    aligned = incoming
    for name, dtype in stored_types.items():
        if name not in incoming_types:
            aligned = aligned.withColumn(name, F.lit(None).cast(dtype))
    return aligned.select(*widened.columns), widened


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage: write ``df`` once as Parquet under the shared folder and
    read it back.  Branches of a plan then reuse it (each reading only its own
    columns), and a lost executor does not rerun the inputs.  The folder is
    removed when the session's JVM ends."""
    from trendspark.session import new_work_dir

    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a stored table; with ``schema`` the columns come in its order."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema as a table was written, or None if there is no table."""
    written = read_note(spark, path, WRITTEN_SCHEMA)
    if written:
        return T.StructType.fromJson(json.loads(written))
    try:  # not partitioned: the files hold every column's type
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _clustered(df: DataFrame, partition_by: str | None, cluster_by: Sequence[str]) -> DataFrame:
    if not partition_by:
        return df
    order = [partition_by, *[c for c in cluster_by if c != partition_by]]
    # Range-partition on the partition column plus the clustering columns, so
    # each task writes few date folders and a hot (date, market) range still
    # splits across tasks.
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Replace (or with ``mode='append'`` extend) a Parquet table."""
    writer = _clustered(df, partition_by, cluster_by).write.mode(mode)
    if partition_by:
        # The whole table is replaced, whatever the session's overwrite mode.
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    if partition_by and mode == "overwrite":
        # Folder names lose the partition column's type; reads skip this file.
        write_note(df.sparkSession, path, WRITTEN_SCHEMA, df.schema.json())


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str] = ()
) -> None:
    """Replace exactly the partitions present in ``df``; leave the rest."""
    _swap_in(_clustered(df, partition_by, cluster_by), path, partition_by)


def overwrite_partition(df: DataFrame, path: str, partition_by: str, value: str) -> None:
    """Replace the partition ``value`` by all rows of ``df``; leave the rest.

    Each task writes its own file, so that a large partition is written, and
    later read, by many tasks.
    """
    _swap_in(df.withColumn(partition_by, F.lit(value)), path, partition_by)


def _swap_in(df: DataFrame, path: str, partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, values: DataFrame, cluster_by: Sequence[str] = ()
) -> None:
    """Make ``df`` the whole content of the partitions in ``values``.

    ``df`` may be computed from the table itself.  A partition that keeps no
    row is replaced by an empty file, as its folder may be in use.
    """
    rows = materialize(df, "partitions")
    left = values.select(partition_by).distinct().join(rows.select(partition_by).distinct(), partition_by, "left_anti")
    emptied = [row[0] for row in left.where(F.col(partition_by).isNotNull()).collect()]  # one value a partition
    overwrite_partitions(rows, path, partition_by, cluster_by)
    for value in emptied:
        folder = f"{path}/{partition_by}={value}"
        if table_exists(df.sparkSession, folder):
            rows.drop(partition_by).limit(0).write.mode("overwrite").parquet(folder)


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: str,
    partition_by: str,
    staging_root: str,
    schema: T.StructType,
    order_by: Sequence = (),
    cluster_by: Sequence[str] = (),
) -> None:
    """Merge ``updates`` into the table at ``path`` by ``key``.

    Each key ends up with one row: among the stored row and the update rows
    of that key, the first by ``order_by`` wins; by default an update always
    replaces the stored row.  Only partitions that ``updates`` touches are
    read and rewritten (dynamic partition pruning through a semi join on the
    touched partition values).  A key must keep its partition value.
    """
    cols = schema.fieldNames()
    incoming = updates.select(*cols).withColumn("_src", F.lit(1))
    if table_exists(spark, path):
        touched = updates.select(partition_by).distinct()
        stored = (
            read_table(spark, path, schema)
            .join(touched, partition_by, "left_semi")
            .withColumn("_src", F.lit(0))
        )
        candidates = stored.unionByName(incoming)
    else:
        candidates = incoming
    ordering = list(order_by) + [F.col("_src").desc()]
    w = Window.partitionBy(key).orderBy(*ordering)
    merged = (
        candidates.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*cols)
    )
    staging = f"{staging_root}/merge-{uuid.uuid4().hex[:12]}"
    _clustered(merged, partition_by, cluster_by).write.partitionBy(partition_by).parquet(staging)
    overwrite_partitions(read_table(spark, staging, schema), path, partition_by, cluster_by)
