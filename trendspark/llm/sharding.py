"""Size-bounded shards by extendible hashing.

A directory is indexed by the leading bits of a document's hash.  A bucket
over the byte limit splits on its next bit; all others stay as they are, so
the number of shards follows the bytes, not the largest key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.sources.tables import materialize

DIRECTORY_BITS = 18


def split_depths(cell_bytes: np.ndarray, max_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For every cell of a full directory (a power of two of them): the bits
    its shard is named by, and that shard's bytes."""
    bits = int(len(cell_bytes)).bit_length() - 1
    depth = np.full(len(cell_bytes), -1)
    size = np.zeros(len(cell_bytes), np.int64)
    for d in range(bits + 1):
        total = np.repeat(cell_bytes.reshape(2**d, -1).sum(1), 2 ** (bits - d))
        leaf = (depth < 0) & ((total <= max_bytes) | (d == bits))
        depth[leaf], size[leaf] = d, total[leaf]
    return depth, size


def _bits(column: str, n) -> Column:
    """The first ``n`` bits of a 64-bit hash as text."""
    return F.substring(F.lpad(F.conv(F.hex(column), 16, 2), 64, "0"), F.lit(1), n)


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Assign every row to a shard of at most ``max_bytes`` bytes of text.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_bytes``, ``shard``
    (the bits that name it, empty while all fits one shard) and ``shard_bytes``.
    The directory holds at most 2^18 sizes, whatever the input.

    Buckets that are still too large at full depth go on splitting on further
    bits of the hash, by joins, so a document's shard never depends on how the
    input was read.

    A NULL text has 0 bytes; a NULL doc_id hashes like any other value.  Rows
    that repeat a doc_id share all bits of its hash; if they exceed the limit,
    they alone are split on bits drawn per row (after a ``+``).  Only a single
    text over the limit makes a larger shard.
    """
    rows = materialize(
        documents.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64("doc_id").alias("hash"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-sizes",
    )
    cell = F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS)
    sizes = rows.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("n")).toPandas()
    cell_bytes = np.zeros(2**DIRECTORY_BITS, np.int64)
    cell_bytes[sizes["cell"]] = sizes["n"]
    depth, size = split_depths(cell_bytes, max_bytes)
    used = np.sort(sizes["cell"].to_numpy(np.int64))
    directory = rows.sparkSession.createDataFrame(
        pd.DataFrame({"cell": used, "depth": depth[used].astype(np.int32), "shard_bytes": size[used]}),
        "cell long, depth int, shard_bytes long",
    )
    placed = rows.withColumn("cell", cell).join(directory, "cell").withColumn("shard", _bits("hash", F.col("depth")))
    columns = ["doc_id", "n_bytes", "shard", "shard_bytes"]
    done = placed.where(F.col("shard_bytes") <= max_bytes).select(columns)
    if not (size[used] > max_bytes).any():
        return done

    over = placed.where(F.col("shard_bytes") > max_bytes).select("doc_id", "n_bytes", "hash", "row")
    for depth in range(DIRECTORY_BITS + 1, 65):
        fitting, over = _split_rows(over, _bits("hash", F.lit(depth)), max_bytes)
        done = done.union(fitting.select(columns))
        # Rows with one hash part no more; the others go on.
        alike = over.where("alike")
        if not alike.isEmpty():
            done = done.union(_split_alike(alike, max_bytes).select(columns))
        over = over.where("not alike")
        if over.isEmpty():
            break
    return done


def _split_rows(over: DataFrame, name: Column, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose shard by ``name`` fits, and the rest, ``alike`` where its
    shard holds a single hash."""
    totals = over.groupBy(name.alias("part")).agg(
        F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("n"), (F.min("hash") == F.max("hash")).alias("alike")
    )
    rows = over.select("doc_id", "n_bytes", "hash", "row", name.alias("part")).join(totals, "part")
    fits = (F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1)
    rows = materialize(rows.withColumn("fits", fits), "shard-overflow")
    rows = rows.withColumn("shard", F.col("part"))
    return rows.where("fits"), rows.where("not fits")


def _split_alike(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Shards of rows that share a hash, by bits drawn per row."""
    done, over = None, rows
    for depth in range(1, 65):
        spare = _bits("spare", F.lit(depth))
        over = over.withColumn("spare", F.xxhash64("row")).withColumn("base", F.split("shard", "[+]")[0])
        named = over.withColumn("shard", F.concat("base", F.lit("+"), spare))
        fitting, over = _split_rows(named, F.col("shard"), max_bytes)
        done = fitting if done is None else done.union(fitting)
        if over.isEmpty():
            break
    return done


def write_shards(documents: DataFrame, shards: DataFrame, path: str) -> None:
    """Write documents as one folder per shard.  ``doc_id`` must be unique."""
    placed = documents.join(shards.select("doc_id", "shard"), "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
