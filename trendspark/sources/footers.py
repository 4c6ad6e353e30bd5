"""Schema of each file of a Parquet table, read from the footers in tasks.

Spark infers a table's schema from one file.  The others may lack a column,
which then reads as NULL, so each file's own footer is compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

FILES_PER_TASK = 500


def schema_problems(declared: T.StructType, stored: T.StructType) -> list[str]:
    """Describe every declared column that is missing or differently typed."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _open(uri: str) -> tuple[FileSystem, str]:
    for hadoop, plain in (("s3a://", "s3://"), ("s3n://", "s3://"), ("file:///", "/")):
        if uri.startswith(hadoop):
            uri = plain + uri.removeprefix(hadoop)
    return FileSystem.from_uri(uri)


def _footer(uri: str, names: Sequence[str]) -> T.StructType:
    """The named columns of one file with the types Spark reads them as."""
    system, path = _open(uri)
    with system.open_input_file(path) as file:
        stored = pq.read_schema(file)
    columns = [stored.field(name) for name in names if name in stored.names]
    return T.StructType([T.StructField(c.name, from_arrow_type(c.type, prefer_timestamp_ntz=True)) for c in columns])


def unlike_files(spark: SparkSession, files: Sequence[str], declared: T.StructType) -> DataFrame:
    """``file`` and ``problem`` of every file that does not hold the declared
    columns.  Only the footers are read."""
    names = declared.fieldNames()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch.column("file").to_pylist()
            problems = ["; ".join(schema_problems(declared, _footer(uri, names))) for uri in uris]
            yield pa.RecordBatch.from_pydict({"file": pa.array(uris, pa.string()), "problem": pa.array(problems, pa.string())})

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(len(files) // FILES_PER_TASK + 1)
    return listed.mapInArrow(compare, "file string, problem string").where(F.col("problem") != "")


def first_unlike_file(spark: SparkSession, files: Sequence[str], declared: T.StructType) -> tuple[str, str] | None:
    """One file that does not hold the declared columns, with what is wrong.

    Storage that only Spark can open is read by Spark itself, file by file.
    """
    try:
        _open(files[0])
    except (pa.ArrowInvalid, OSError):
        for file in files:
            problems = schema_problems(declared, spark.read.parquet(file).schema)
            if problems:
                return file, "; ".join(problems)
        return None
    row = unlike_files(spark, files, declared).first()
    return row and (row.file, row.problem)
