"""Ranked search for many query texts over all documents.

Every text is read once, into a forward index of its query terms.  The search
then turns a few thousand documents at a time into posting lists.  A query sums
its short lists into accumulators first.  These then count as one more list
with a known bound, beside the long ones, while the search moves through the
documents in order: where all bounds together cannot reach the query's worst
kept score, it skips ahead in every list.  The result is exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.sources.tables import materialize

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Bytes of terms with A-Z lower-cased; all others separate terms.
TERM_BYTES = bytes(b if TERM.fullmatch(bytes([b])) else 32 for b in bytes(range(256)).lower())

QUERY_BYTES = 4 * 2**20  # query text searched at once; more takes further passes
SEGMENT_POSTINGS = 1_000_000  # bounds a task's memory
RUN = 256  # documents skipped or scored together
SHORT_SHARE = 16  # a list is short if it holds one document in so many, or fewer


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order, with repeats."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _forward_index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of every text, and its query terms with their counts."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                sizes.append(len(words))
                for word, count in Counter(words).items():
                    if word in vocabulary:
                        found.append(vocabulary[word])
                        counts.append(count)
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string("n_terms long, terms array<int>, counts array<int>").fields])
    return documents.select("doc_id", "text").mapInArrow(index, schema)


class Segment:
    """Posting lists of a few thousand documents, with scores and bounds."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray, found: np.ndarray, counts: np.ndarray, weights: np.ndarray, scale: tuple[int, int]):
        n_documents, n_terms = scale
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        owner = np.repeat(np.arange(len(ids)), np.diff(ends))
        length = 50 + (50 * sizes * n_documents) // max(n_terms, 1)
        tf = counts.astype(np.int64)
        score = weights[found] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[owner]))
        by_term = np.lexsort((place[owner], found))
        self.docs, self.scores = place[owner][by_term], score[by_term]
        self.starts = np.searchsorted(found[by_term], np.arange(len(weights) + 1))
        self.runs = -(-len(ids) // RUN)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.scores[part]

    def bounds(self, docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of a list: where each run of documents begins, and its best score."""
        skips = np.searchsorted(docs, np.arange(self.runs + 1) * RUN)
        best = np.zeros(self.runs, np.int64)
        held = np.flatnonzero(np.diff(skips))
        if len(held):
            best[held] = np.maximum.reduceat(scores, skips[held])
        return skips, best


class Best:
    """The highest scores of one query so far, equal ones by lower id."""

    def __init__(self, size: int):
        self.size, self.worst = size, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.worst
        if enough.any():
            ids, scores = np.concatenate([self.ids, ids[enough]]), np.concatenate([self.scores, scores[enough]])
            kept = np.lexsort((ids, -scores))[: self.size]
            self.ids, self.scores = ids[kept], scores[kept]
            if len(kept) == self.size:
                self.worst = int(self.scores[-1])


def search_segment(segment: Segment, query: list[int], best: Best, bounds: dict) -> None:
    """Offer the segment's documents to ``best``; ``bounds`` keeps the long
    lists' bounds for the next queries."""
    short, long = [], []
    for term in query:
        docs, scores = segment.postings(term)
        if len(docs) * SHORT_SHARE > len(segment.ids):
            if term not in bounds:
                bounds[term] = segment.bounds(docs, scores)
            long.append((docs, scores, *bounds[term]))
        elif len(docs):
            short.append((docs, scores))
    if short:
        docs, where = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, where, np.concatenate([s for _, s in short]))
        long.append((docs, sums, *segment.bounds(docs, sums)))
    if not long:
        return
    reach = np.sum([best_of for *_, best_of in long], axis=0)
    run = 0
    while run < segment.runs:
        ahead = np.flatnonzero(reach[run:] >= best.worst)
        if not len(ahead):
            return
        run += int(ahead[0])
        first = run * RUN
        total = np.zeros(min(RUN, len(segment.ids) - first), np.int64)
        for docs, scores, skips, _ in long:
            part = slice(skips[run], skips[run + 1])
            total[docs[part] - first] += scores[part]
        best.offer(segment.ids[first : first + RUN], total)
        run += 1


def _search(index: DataFrame, queries: list[list[int]], weights: list[int], scale: tuple[int, int], size: int) -> DataFrame:
    """The best documents of each query in each part of the index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in queries]
        weight = np.array(weights, np.int64)
        for batch in batches:
            ids, sizes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n_terms"))
            lists = batch.column("terms")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            found, counts = (batch.column(c).values.to_numpy() for c in ("terms", "counts"))
            start = 0
            while start < len(ids):
                stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SEGMENT_POSTINGS, "right")) - 1)
                part = slice(offsets[start], offsets[stop])
                ends = offsets[start : stop + 1] - offsets[start]
                segment = Segment(ids[start:stop], sizes[start:stop], ends, found[part], counts[part], weight, scale)
                bounds: dict = {}
                for query, own in zip(queries, best):
                    search_segment(segment, query, own, bounds)
                start = stop
        for number, own in enumerate(best):
            if len(own.ids):
                columns = [pa.array(np.full(len(own.ids), number), pa.int32()), pa.array(own.ids), pa.array(own.scores)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query int, doc_id long, score long")


def _ranked(found: DataFrame, key: str, size: int) -> DataFrame:
    """Rank by score, then id.  Parts of a query's rows come first, so that the many
    tasks that found something do not meet in one."""
    order = [F.col("score").desc(), F.col("doc_id")]
    part: Column = F.pmod(F.hash("doc_id"), F.lit(64))
    rank = lambda *by: F.row_number().over(Window.partitionBy(key, *by).orderBy(*order))
    return found.withColumn("rank", rank(part)).where(F.col("rank") <= size).withColumn("rank", rank()).where(F.col("rank") <= size)


def _blocks(queries: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Query texts in blocks of bounded size."""
    block, size = [], 0
    for item, text in queries.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(documents: DataFrame, queries: DataFrame, size: int = 50) -> DataFrame:
    """The ``size`` best documents of every query: ``item_id``, ``rank`` from
    1, ``doc_id``, ``score``.

    A document scores for each term that it shares with the query: more for
    rare terms, for terms it repeats, and in a short text.  Equal scores rank
    by ``doc_id``.  Queries without terms, or whose terms no document holds,
    have no rows, and documents without terms appear in none.  Texts that
    share an item_id are one query; documents that share a doc_id are ranked
    each for itself.  Other columns are not read.  Queries are searched in
    blocks of bounded size, each written before the next is read.
    """
    spark = documents.sparkSession
    wanted = queries.where("text is not null").groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    result = None
    for block in _blocks(wanted):
        vocabulary: dict[bytes, int] = {}
        numbered = [[vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(text))] for _, text in block]
        index = materialize(_forward_index(documents, vocabulary), "forward-index")
        n_documents, n_terms = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a query term
        weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))]
        found = _search(index, numbered, weights, (n_documents, n_terms), size)
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)], T.StructType([T.StructField("query", T.IntegerType()), wanted.schema["item_id"]]))
        ranked = materialize(_ranked(found.join(F.broadcast(names), "query"), "item_id", size), "ranked")
        result = ranked if result is None else result.union(ranked)
    if result is None:
        return spark.createDataFrame([], T.StructType([wanted.schema["item_id"], *T._parse_datatype_string("rank int, doc_id long, score long").fields]))
    return result.select("item_id", "rank", "doc_id", "score")
