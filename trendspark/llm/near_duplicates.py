"""Near-duplicate groups by one-permutation MinHash.

One hash per shingle gives the whole signature: the hash range is cut into
bins, each bin keeps its smallest hash, and an empty bin borrows the value of
a bin drawn by a hash of its own number (optimal densification).  Documents
that agree on a whole band of bins share a bucket.

A bucket proposes a star of candidate edges, from one hub to its members,
never all pairs.  Candidates are confirmed on full shingle sets.  Members that
the stars leave outside their bucket's largest group are compared with the
rest of the bucket in blocks of bounded size, which return only the links that
join two groups: no link inside a bucket is lost, and no pairs are emitted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.components import connected_components
from trendspark.llm.shingles import mix, shingle_set
from trendspark.sources.tables import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
BLOCK = 1024
FILTER_BITS = 1 << 25


def densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill every row's empty bins from bins that hold a value.  The n-th draw
    of a bin is the same for all documents, so equal sets borrow alike."""
    row, bin_ = np.nonzero(~filled)
    draw = 0
    while len(row):
        draw += 1
        source = (mix(bin_.astype(np.uint64) + np.uint64(draw * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        values[row[found], bin_[found]] = values[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
    return values


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each non-empty sorted shingle set."""
    values = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    starts = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    for i, hashes in enumerate(sets):
        at = np.searchsorted(hashes, starts)
        filled[i] = at < np.append(at[1:], len(hashes))
        values[i] = hashes[np.minimum(at, len(hashes) - 1)]
    parts = densify(values, filled).reshape(len(sets), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for r in range(ROWS):
        keys = mix(keys + parts[:, :, r])
    return keys.view(np.int64)


def _set_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingle_set(t.as_py(), SHINGLE_WORDS) for t in part.column("text")]
            some = [s for s in sets if len(s)]
            keys = iter(band_keys(some).tolist() if some else [])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            sets = [shingle_set(t.as_py(), SHINGLE_WORDS) for t in batch.column("text").slice(at, 1000)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"],
            )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("one"), batch.column("two")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids``.  Most others go before any shuffle: the
    ids are hashed into a bitmap that takes 4 MiB at most, however many there
    are, so it can be broadcast.  An exact join follows."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    ids = ids.select("doc_id", bit.alias("bit")).distinct()
    part = F.bitmap_bucket_number("bit").alias("part")
    maps = ids.groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = texts.withColumn("bit", bit).join(F.broadcast(maps), F.bitmap_bucket_number("bit") == F.col("part"))
    found = found.where(
        "shiftright(cast(conv(hex(substring(bits, cast(bitmap_bit_position(bit) div 8 as int) + 1, 1)), 16, 10) as int),"
        " cast(bitmap_bit_position(bit) % 8 as int)) % 2 = 1"
    ).select(*texts.columns, "part")
    # Asking for the bitmap's own column keeps Spark from moving the exact join
    # in front of the bitmap, where it would shuffle every text.
    exact = F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.part") == F.col("w.part"))
    return found.alias("t").join(ids.select("doc_id", part).alias("w"), exact, "left_semi").select(*texts.columns)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are similar enough."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("two"))
    return pairs.join(one, "a").join(two, "b").mapInArrow(_confirm, "a long, b long")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with their present group; buckets inside one group go."""
    groups = connected_components(links)
    members = members.select("band", "set_id").join(groups, members.set_id == groups.node, "left")
    members = members.select("band", "set_id", F.coalesce("component", "set_id").alias("grp"))
    several = members.groupBy("band").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).where("x != y")
    return materialize(members.join(several.select("band"), "band"), "open-buckets")


def _star(members: DataFrame, turn: int) -> DataFrame:
    """Candidate pairs from one hub of each bucket to members of other groups.
    Of several hubs a member takes the one it shares most buckets with."""
    order = F.struct(F.xxhash64("set_id", F.lit(turn)).alias("o"), "set_id", "grp")
    hubs = members.groupBy("band").agg(F.min(order).alias("hub"))
    pairs = members.join(hubs, "band").where("grp != hub.grp")
    shared = pairs.groupBy(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).count()
    return shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _outside(members: DataFrame) -> tuple[DataFrame, int]:
    """Members outside their bucket's largest group, with the bucket's counts,
    and the number of comparisons that pairing them with their bucket takes."""
    sizes = members.groupBy("band", "grp").count()
    whole = sizes.groupBy("band").agg(
        F.max_by("grp", F.struct("count", "grp")).alias("main"),
        F.sum("count").alias("n"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    )
    rows = whole.agg(F.sum(F.col("n") * F.col("n_outside"))).first()[0] or 0
    return members.join(whole, "band"), rows


def shared_counts(sets: list[np.ndarray], n_left: int) -> np.ndarray:
    """Intersection sizes of the first ``n_left`` sets with all the others."""
    lengths = [len(s) for s in sets]
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1
    number = np.cumsum(several) - 1
    use = several[column]
    owner, column = np.repeat(np.arange(len(sets)), lengths)[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n_left, len(sets) - n_left), np.float32)
    step = 4096
    for start in range(0, int(several.sum()), step):
        low, high = np.searchsorted(column, (start, start + step))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        total += has[:n_left] @ has[n_left:].T
    return total


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between groups, from rows sorted by block with the outside first."""

    def rows():
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("band", "i", "j", "inside", "set_id", "grp")))
            yield from zip(keys, batch.column("shingles"))

    for _, block in groupby(rows(), key=lambda r: r[0][:3]):
        block = list(block)
        inside, ids, groups = (np.array([r[0][k] for r in block]) for k in (3, 4, 5))
        n = int((~inside).sum())
        if n == 0 or n == len(block):
            continue
        sets = [np.frombuffer(r[1].as_buffer(), np.uint64) for r in block]
        size = np.array([len(x) for x in sets])
        shared = shared_counts(sets, n)
        alike = 100 * shared >= MIN_PERCENT * (size[:n, None] + size[None, n:] - shared)
        one, two = np.nonzero(alike & (groups[:n, None] != groups[None, n:]))
        if len(one):
            links = np.unique(np.stack([ids[one], groups[n + two]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (set, group) between the groups that meet in a bucket."""
    # Buckets with the same members ask the same question; one answers it.
    same = members.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("sum"))
    once = same.groupBy("n", "sum").agg(F.min("band").alias("band")).select("band")
    rows, _ = _outside(members.join(once, "band"))
    left, right = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n_outside", "n"))
    spread = F.xxhash64("set_id", "band")
    outside = rows.where("grp != main").select(
        "band", F.pmod(spread, left).alias("i"), F.explode(F.sequence(F.lit(0), right - 1)).alias("j"), F.lit(False).alias("inside"), "set_id", "grp"
    )
    whole = rows.select(
        "band", F.explode(F.sequence(F.lit(0), left - 1)).alias("i"), F.pmod(spread, right).alias("j"), F.lit(True).alias("inside"), "set_id", "grp"
    )
    blocks = outside.unionByName(whole).join(sets, "set_id").repartition("band", "i", "j")
    return blocks.sortWithinPartitions("band", "i", "j", "inside").mapInArrow(_compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose word shingles overlap by 75 % or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of its group) and ``kept`` (true for that document).

    A NULL, empty or blank text has no shingles and links with nothing, so it
    is kept.  Rows with one text form one group however often they repeat;
    rows repeating a doc_id and its text stay or go together.  A NULL doc_id
    never names a group that has another id.
    """
    texts = documents.select("doc_id", "text")
    signed = materialize(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_id long, bands array<long>"), "signatures"
    )
    # Exact copies meet here, combined before the shuffle.
    distinct = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    distinct = materialize(distinct, "distinct-sets")
    entries = distinct.select(F.explode("bands").alias("band"), "set_id")
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(entries.join(shared.select("band"), "band").withColumn("grp", F.col("set_id")), "buckets")

    # Texts of the sets that share a bucket; Spark picks the join by size.
    wanted = materialize(
        members.select("set_id").distinct().join(distinct, "set_id").select("set_id", F.col("first_id").alias("doc_id")),
        "candidates",
    )
    sets = _texts_of(texts, wanted).mapInArrow(_shingle, "set_id long, shingles binary").dropDuplicates(["set_id"])
    sets = materialize(sets, "shingle-sets")

    # Stars settle large groups, for as long as each round halves what is left.
    links, left = _confirmed(_star(members, 0), sets), None
    for turn in range(1, 99):
        links = materialize(links, "links")
        members = _grouped(members, links)
        _, rows = _outside(members)
        if rows <= 4 * distinct.count() or (left and rows > left / 2):
            break
        links, left = links.union(_confirmed(_star(members, turn), sets)), rows
    links = materialize(links.union(_across(members, sets)), "links")

    groups = connected_components(links)
    named = groups.join(distinct.select(F.col("set_id").alias("node"), "first_id"), "node")
    names = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = groups.join(names, "component").select(F.col("node").alias("set_id"), "group_id")
    repeated = distinct.join(linked, "set_id", "left").select("set_id", F.coalesce("group_id", "first_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(repeated, "set_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
