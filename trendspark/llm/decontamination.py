"""Benchmark passages in documents, found despite small edits.

An item with an error budget of k edits is cut into k + 1 pieces.  By the
pigeonhole principle any copy within the budget holds one piece unchanged, so
exact piece hits find every candidate place.  There the edit distance is
computed bit-parallel (Myers): one machine step a character for all rows of
the distance table's column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.sources.tables import materialize

# One edit for every 16 characters; shorter items must match exactly.
CHARS_PER_EDIT = 16
# Shorter items could be part of other words, so they match whole words only.
WORDLIKE_CHARS = 32
BLOCK_CHARS = 4_000_000
# White space other than a single blank, so plain text is not cut into words.
SPACES = re.compile(r"\s{2,}|[^\S ]")


def normalize(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return SPACES.sub(" ", (text or "").lower()).strip()


def pieces(item: str) -> list[tuple[int, str]]:
    """Budget-plus-one pieces that cover the item, with their places."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [len(item) * k // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and the
    first place where such a part ends."""
    m = len(item)
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = full, 0, m
    best, end = m, 0
    for place, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        zero = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(zero | plus) & full
        down = plus & zero
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(zero | up) & full
        minus = up & zero
        if score < best:
            best, end = score, place
    return best, end


def whole_words(item: str, text: str, end: int, budget: int) -> bool:
    """Whether a copy of ``item`` that ends at ``end`` can begin and end with a
    word; edits may have moved its beginning."""
    apart = lambda at: not (0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum())
    begin = end - len(item)
    return apart(end) and any(apart(max(0, begin + k)) for k in range(-budget, budget + 1))


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for at, piece in pieces(item):
                places.setdefault(piece, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, hits in places.items():
            self.automaton.add_word(piece, (len(piece), hits))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, distance, start, end) of the best copy of each item.  The
        start is approximate where a copy has insertions or deletions."""
        near: dict[int, set[int]] = {}
        for last, (size, hits) in self.automaton.iter(text):
            for number, at in hits:
                near.setdefault(number, set()).add(last + 1 - size - at)
        for number, begins in near.items():
            item_id, item = self.items[number]
            budget = len(item) // CHARS_PER_EDIT
            best, until = None, -1
            for begin in sorted(begins):
                if begin <= until and best is not None and best[0] == 0:
                    break
                low = max(0, begin - budget)
                distance, end = best_match(item, text[low : begin + len(item) + budget])
                if len(item) < WORDLIKE_CHARS and not whole_words(item, text, low + end, distance):
                    continue
                if distance <= budget and (best is None or distance < best[0]):
                    best, until = (distance, low + end), low + end
            if best:
                yield item_id, best[0], max(0, best[1] - len(item)), best[1]


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds.

    Takes documents (``doc_id``, ``text``) and items (``item_id``, ``text``);
    returns ``doc_id``, ``item_id``, ``distance`` (edits), ``start`` and ``end``
    in the normalised text.  Items are read in blocks of bounded size, and each
    block scans all documents; with several blocks each one's result is written
    before the next is read.

    NULL and empty texts hold nothing.  Items under 32 characters are found as
    whole words, with one edit, or none under 16; a common phrase then has
    many hits, which the caller can count.  Repeated items and rows give
    repeated results.
    """
    out = None
    for matcher in _blocks(benchmark):

        def match(batches: Iterator[pa.RecordBatch], matcher=matcher) -> Iterator[pa.RecordBatch]:
            block = Matcher(matcher)
            for batch in batches:
                rows = [
                    (doc.as_py(), *hit)
                    for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                    for hit in block.find(normalize(text.as_py()))
                ]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                    names = ["doc_id", "item_id", "distance", "start", "end"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        found = documents.select("doc_id", "text").mapInArrow(match, "doc_id long, item_id long, distance int, start int, end int")
        if sum(len(item) for _, item in matcher) > BLOCK_CHARS // 2:
            found = materialize(found, "benchmark-text")
        out = found if out is None else out.union(found)
    if out is None:
        nothing = F.lit(None)
        out = documents.limit(0).select("doc_id", nothing.cast("long").alias("item_id"), *(nothing.cast("int").alias(c) for c in ("distance", "start", "end")))
    return out


def leaked_documents(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Ids of the documents whose hits in ``found`` show benchmark text.

    A short item that more than one document in a thousand holds (and more than
    ten) is a common phrase, which tells nothing; longer items always count.
    """
    found = materialize(found, "benchmark-text")
    short = found.where(F.col("end") - F.col("start") < WORDLIKE_CHARS)
    limit = max(10, documents.count() // 1000)
    common = short.groupBy("item_id").agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") > limit)
    return found.join(common, "item_id", "left_anti").select("doc_id").distinct()


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = normalize(row.text)
        if not item:
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, item))
        size += len(item)
    if block:
        yield block
