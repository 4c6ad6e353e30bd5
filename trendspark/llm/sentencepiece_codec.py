"""SentencePiece encoding of texts of any length, and decoding.

A short text is encoded whole.  A giant one is split into chunks at fixed
places, where a piece may lie across the cut.  Each chunk yields a max-plus
transfer matrix: the best score of its inside for every piece that may lie on
its first cut and on its last.  These products are associative, so runs of
chunks are combined side by side and their products then give the pieces on the
runs' borders.  From these each run is traced back on its own, and every chunk
encodes its part between true piece ends.  The result equals encoding the text
at once, for unigram and for BPE models.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.sources.tables import materialize

CHUNK_CHARS = 32_768
# Chunks whose matrices are combined in one task.  The longest text that Spark
# holds has 65,536 chunks, so 256 such runs.
RUN_CHUNKS = 256
KNOWN_PAIRS = 200_000
# Encoded alone in front of a later part of a text, it keeps the model from
# taking that part for the text's beginning.  No piece holds it.
GUARD = ""
Cut = tuple[int, int]  # first and end place of the piece that lies on a cut
Matrix = dict[Cut, dict[Cut, float]]
MATRIX_COLUMNS = "cuts array<long>, scores array<double>"

_codecs: dict[int, Codec] = {}
_processors: dict[int, sentencepiece.SentencePieceProcessor] = {}


class Codec:
    """A loaded model with what chunk-wise encoding needs to know of it."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = ("is_control", "is_unknown", "is_byte", "is_unused")
        ids = [i for i in range(len(self.model)) if not any(getattr(self.model, s)(i) for s in special)]
        self.scores = {self.model.id_to_piece(i).replace("▁", " "): self.model.get_score(i) for i in ids}
        # BPE scores are merge ranks, so whole numbers.
        self.ranked = all(s == int(s) for s in self.scores.values())
        self.guard = len(self.model.encode(GUARD))
        if self.ranked:
            # Some pieces are no result of any merges and never appear.
            self.scores = {p: s for p, s in self.scores.items() if len(self.encode(p, first=False)) == 1}
        self.longest = max(map(len, self.scores))
        self.unknown = min(self.scores.values()) - 10
        # Whether a word's first space always begins a piece.
        self.spaced = not any(" " in piece.lstrip(" ") for piece in self.scores)
        # The space that the model puts before every text.
        self.prefix = " " if self.model.id_to_piece(self.model.encode("x"))[0].startswith("▁") else ""
        self.pairs: dict[tuple[str, str], bool] = {}

    def encode(self, text: str, first: bool = True) -> list[int]:
        """Ids of a text, or of a later part that begins with a piece."""
        return self.model.encode(text) if first else self.model.encode(GUARD + text)[self.guard :]

    def neighbours(self, one: str | None, two: str) -> bool:
        """Whether BPE leaves the two pieces apart.  Pieces of which all
        neighbours do are the encoding of their text."""
        if one is None or not self.ranked:
            return True
        if (one, two) not in self.pairs:
            if len(self.pairs) > KNOWN_PAIRS:
                self.pairs.clear()
            ids = self.encode(one + two, first=False)
            left = self.encode(one, first=False)
            self.pairs[one, two] = ids == left + self.encode(two, first=False)
        return self.pairs[one, two]

    def paths(self, text: str, begin: int, before: str | None, stop: int) -> dict[Cut, float]:
        """Best scores of the ways from ``begin`` to each piece that reaches
        ``stop``, after the piece ``before``."""
        best: dict[int, tuple[float, str | None]] = {begin: (0.0, before)}
        exits: dict[Cut, float] = {}
        for at in range(begin, stop):
            if at not in best:
                continue
            score, last = best.pop(at)
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                piece = text[at:end]
                if (end > at + 1 and piece not in self.scores) or not self.neighbours(last, piece):
                    continue
                total = score + (0.0 if self.ranked else self.scores.get(piece, self.unknown))
                if end >= stop:
                    exits[at, end] = max(total, exits.get((at, end), total))
                elif end not in best or total > best[end][0]:
                    best[end] = (total, piece)
        return exits

    def _space(self, text: str, low: int, high: int, step: int) -> int | None:
        """The first or last place in a range where a piece must begin."""
        places = range(low, high) if step > 0 else range(high - 1, low - 1, -1)
        return next((p for p in places if self.spaced and p and text[p] == " " and text[p - 1] != " "), None)

    def transfer(self, text: str, low: int, high: int) -> Matrix:
        """The matrix of chunk ``low:high`` of ``text``, which has context on
        both sides.  Where words are apart, its inside is the same for all
        entries and only the words on the cuts count."""
        entries: list[Cut] = [(0, 0)] if low == 0 else [
            (a, b)
            for a in range(max(0, low - self.longest), low)
            for b in range(low, min(a + self.longest, len(text)) + 1)
            if b - a == 1 or text[a:b] in self.scores
        ]
        first, last = self._space(text, low + 1, high, 1), self._space(text, low + 1, high, -1)
        shared = self.paths(text, last, None, high) if last else None
        rows = {}
        for a, b in entries:
            before = text[a:b] or None
            if shared is None:
                ways = {(a, b): 0.0} if b >= high else self.paths(text, b, before, high)
            elif b == first:
                ways = shared
            else:
                inner = max(self.paths(text, b, before, first).values(), default=None)
                ways = {} if inner is None else {cut: inner + s for cut, s in shared.items()}
            if ways:
                rows[a, b] = ways
        return rows


def _codec(model: bytes) -> Codec:
    """The worker's codec for a model, loaded once."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = Codec(model)
    return _codecs[key]


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The bare model, all that whole texts and decoding need."""
    key = hash(model)
    if key not in _processors:
        _processors[key] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _processors[key]


def _packed(matrix: Matrix) -> tuple[list[int], list[float]]:
    """A matrix as flat columns: four places and a score for each entry."""
    entries = [(*cut, *after, score) for cut, ways in matrix.items() for after, score in ways.items()]
    return [place for entry in entries for place in entry[:4]], [entry[4] for entry in entries]


def _unpacked(cuts: Iterable[int], scores: Iterable[float]) -> Matrix:
    matrix: Matrix = {}
    places = map(int, cuts)
    for a, b, c, d, score in zip(places, places, places, places, scores):
        matrix.setdefault((a, b), {})[c, d] = score
    return matrix


def combine(one: Matrix, two: Matrix) -> Matrix:
    """Max-plus product: the best scores through two neighbouring stretches."""
    product: Matrix = {}
    for cut, ways in one.items():
        best: dict[Cut, float] = {}
        for middle, score in ways.items():
            for after, more in two.get(middle, {}).items():
                if after not in best or score + more > best[after]:
                    best[after] = score + more
        if best:
            product[cut] = best
    return product


def trace(matrices: list[Matrix], first: Cut = (0, 0), last: Cut | None = None) -> list[Cut]:
    """The pieces on the cuts of the best way through neighbouring stretches,
    from piece ``first`` to ``last``, or to the best one at the text's end."""
    reach: dict[Cut, float] = {first: 0.0}
    came: list[dict[Cut, Cut]] = []
    for matrix in matrices:
        now: dict[Cut, float] = {}
        back: dict[Cut, Cut] = {}
        for cut, score in reach.items():
            for after, more in matrix.get(cut, {}).items():
                if after not in now or score + more > now[after]:
                    now[after], back[after] = score + more, cut
        reach = now
        came.append(back)
    cuts = [last or max(reach, key=reach.get)]
    for back in reversed(came):
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def _product(frame: pd.DataFrame) -> pd.DataFrame:
    """One matrix for a run of chunks."""
    frame = frame.sort_values("chunk")
    cuts, scores = _packed(reduce(combine, map(_unpacked, frame["cuts"], frame["scores"])))
    return pd.DataFrame({"row": frame["row"].iloc[:1], "run": frame["run"].iloc[:1], "cuts": [cuts], "scores": [scores]})


def _borders(frame: pd.DataFrame) -> pd.DataFrame:
    """The pieces on the first and last cut of each run of a text."""
    frame = frame.sort_values("run")
    cuts = [list(cut) for cut in trace(list(map(_unpacked, frame["cuts"], frame["scores"])))]
    return pd.DataFrame({"row": frame["row"], "run": frame["run"], "first": cuts[:-1], "last": cuts[1:]})


def _parts(frame: pd.DataFrame) -> pd.DataFrame:
    """Where the pieces of each chunk of a run begin and end."""
    frame = frame.sort_values("chunk")
    first, last = (tuple(map(int, frame[c].iloc[0])) for c in ("first", "last"))
    ends = [end for _, end in trace(list(map(_unpacked, frame["cuts"], frame["scores"])), first, last)]
    return pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "begin": ends[:-1], "end": ends[1:]})


def _small(batches: Iterator[pa.RecordBatch], rows: int = 100) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ids fit memory as Python numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _split(texts: DataFrame, size: int, margin: int, prefix: str) -> DataFrame:
    """Chunks with ``margin`` characters of context on both sides."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                text = prefix + text.as_py()
                for chunk, low in enumerate(range(0, len(text), size)):
                    high, start = min(len(text), low + size), max(0, low - margin)
                    values = [row.as_py(), doc.as_py(), chunk, start, low, high, text[start : high + margin]]
                    kinds = [pa.int64()] * 6 + [pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], k) for v, k in zip(values, kinds)],
                        ["row", "doc_id", "chunk", "start", "low", "high", "text"],
                    )

    return texts.mapInArrow(split, "row long, doc_id long, chunk long, start long, low long, high long, text string")


def encode_documents(
    documents: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS, run_chunks: int = RUN_CHUNKS, decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` (the piece ids of the whole text) of every row.
    With ``decoded``, also the ``text`` that the ids decode to, from the same
    Python workers.

    ``model`` is the content of a SentencePiece model file that does not
    rewrite text.  A NULL text has NULL ids and an empty one has none.  Rows
    that repeat a doc_id are encoded each for itself.
    """
    codec = _codec(model)
    if codec.model.decode(codec.model.encode("ﬁ  A")) != "ﬁ  A":
        raise ValueError("the model normalises text; chunks need one that keeps it")
    texts = documents.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _processor(model)
        for batch in _small(batches):
            ids = [None if t is None else own.encode(t) for t in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if decoded:
                columns["text"] = _decoded(own, ids)
            yield pa.RecordBatch.from_pydict(columns)

    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = texts.where(~giant).mapInArrow(encode, "doc_id long, ids array<int>" + (", text string" if decoded else ""))
    numbered = texts.where(giant).withColumn("row", F.monotonically_increasing_id())
    chunks = materialize(_split(numbered, chunk_chars, codec.longest, codec.prefix), "text-chunks")

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _codec(model)
        for batch in batches:
            for r in batch.to_pylist():
                at = r["start"]
                cuts, scores = _packed(own.transfer(r["text"], r["low"] - at, r["high"] - at))
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": pa.array([r["row"]], pa.int64()),
                        "chunk": pa.array([r["chunk"]], pa.int64()),
                        "cuts": pa.array([[place + at for place in cuts]], pa.list_(pa.int64())),
                        "scores": pa.array([scores], pa.list_(pa.float64())),
                    }
                )

    matrices = materialize(chunks.mapInArrow(transfer, f"row long, chunk long, {MATRIX_COLUMNS}"), "chunk-matrices")
    matrices = matrices.withColumn("run", F.floor(F.col("chunk") / run_chunks))
    products = matrices.groupBy("row", "run").applyInPandas(_product, f"row long, run long, {MATRIX_COLUMNS}")
    borders = products.groupBy("row").applyInPandas(_borders, "row long, run long, first array<long>, last array<long>")
    parts = matrices.join(borders, ["row", "run"]).groupBy("row", "run").applyInPandas(_parts, "row long, chunk long, begin long, end long")

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _codec(model)
        for batch in batches:
            ids = [
                own.encode(r["text"][r["begin"] - r["start"] : r["end"] - r["start"]], first=False) if r["end"] > r["begin"] else []
                for r in batch.select(["text", "begin", "end", "start"]).to_pylist()
            ]
            columns = [batch.column(c) for c in ("row", "doc_id", "chunk")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))], ["row", "doc_id", "chunk", "ids"])

    coded = chunks.join(parts, ["row", "chunk"]).mapInArrow(encode_part, "row long, doc_id long, chunk long, ids array<int>")
    # One text's chunks meet again; together they are as long as its row was.
    whole = coded.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    whole = whole.select("doc_id", F.flatten("parts.ids").alias("ids"))
    return short.union(decode_documents(whole, model) if decoded else whole)


def _decoded(own: sentencepiece.SentencePieceProcessor, ids: list[list[int] | None]) -> pa.Array:
    return pa.array([None if i is None else own.decode(i) for i in ids], pa.string())


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``; NULL ids give a NULL text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _processor(model)
        for batch in _small(batches):
            texts = _decoded(own, batch.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))
