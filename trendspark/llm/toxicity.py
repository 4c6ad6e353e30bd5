"""Toxic passages as maximum-scoring segments.

Each word has a log-odds score between toxic and clean documents, smoothed by
a Dirichlet prior that is centred on the word's first letters, so inflected
and unseen forms borrow from their stem.  A linear-time scan finds every
maximal segment of positive total.  Chance produces high segments in long
texts, too: their totals follow an extreme-value law, which is fitted on clean
documents and turns a segment's total into a length-free significance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.labels import labelled_sample
from trendspark.sources.tables import materialize

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
PRIOR = 4.0
LEAST = 1.5
DRIFT = 0.05
SAMPLE_PER_CLASS = 6000


def segments(scores: list[float], places: list[int], drift: float) -> list[tuple[float, int, int]]:
    """Every maximal segment (total, first place, last place) of a text whose
    words at ``places`` score ``scores`` and all others ``-drift``.

    One pass keeps candidates with the running totals before and after them; a
    new one joins back to the last candidate that began lower.  Each candidate
    knows the last one that began lower than itself, so the search jumps over
    those between, and the whole pass takes linear time.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, -1
    for score, place in zip(scores, places):
        before = total - drift * (place - at - 1)
        total, at = before + score, place
        low, first = before, place
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                found.append((low, total, first, place, k))
                break
            low, _, first, _, lower = found[k]
            del found[k:]
            k = lower
    return [(high - low, first, last) for low, high, first, last, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words and stems; the extreme-value law's rate and constant;
    slope and offset from significance to log-odds."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float = 1.0
    constant: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, text: str | None) -> tuple[list[tuple[float, int, int]], int]:
        """Maximal segments in word places, and the number of words."""
        words = WORD.findall((text or "").lower())
        known, stems = self.words, self.stems
        scores, places = [], []
        for place, word in enumerate(words):
            score = known.get(word)
            if score is None:
                score = stems.get(word[:STEM], 0.0)
            if score > 0:
                scores.append(score)
                places.append(place)
        return segments(scores, places, DRIFT), len(words)

    def significance(self, found: list[tuple[float, int, int]], n: int) -> float:
        """Minus the log of the number of segments as high as those ``found``
        that chance gives a clean text of ``n`` words; further significant
        segments add theirs.  A text without any segment has none."""
        chance = np.log(self.constant * max(n, 1))
        each = sorted((self.rate * s[0] - chance for s in found), reverse=True)
        return float(each[0] + sum(x for x in each[1:] if x > 0)) if each else 0.0

    def score(self, found: list[tuple[float, int, int]], n: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.significance(found, n) + self.offset, -30, 30))))


def _word_scores(sample: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Positive log-odds by word and by stem.  A word counts once a text."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    seen = sample.select("label", F.explode(words).alias("word"))
    both = seen.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not both[0] or not both[1]:
        return {}, {}
    ratio = both[0] / both[1]
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label")) * ratio
    by_word = seen.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))
    by_stem = by_word.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    by_stem = by_stem.withColumn("odds", (F.col("t") + PRIOR) / (F.col("c") + PRIOR))
    joined = by_word.join(by_stem, F.substring("word", 1, STEM) == F.col("stem"))
    score = F.log((F.col("toxic") + PRIOR * F.col("odds")) / (F.col("clean") + PRIOR))
    # A word that its stem misjudges is kept with its own low score.
    listed = joined.select("word", score.alias("score"), F.log("odds").alias("stem_score")).where((F.col("score") >= LEAST) | (F.col("stem_score") >= LEAST))
    words = {r.word: r.score if r.score >= LEAST else 0.0 for r in listed.toLocalIterator()}
    stems = {r.stem: r.score for r in by_stem.select("stem", F.log("odds").alias("score")).where(F.col("score") >= LEAST).toLocalIterator()}
    return words, stems


def fit_toxicity(documents: DataFrame, labels: DataFrame, train: Column, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of each ``toxic`` label.

    Without examples of both classes no word scores and every text is clean.
    """
    sample = materialize(labelled_sample(documents, labels, "toxic", per_class, train), "toxicity-sample")
    model = ToxicityModel(*_word_scores(sample), offset=-3.0)
    if not model.stems and not model.words:
        return model

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t.as_py()) for t in batch.column("text")]
            top = pa.array([max((s[0] for s in f), default=0.0) for f, _ in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("label"), top, pa.array([n for _, n in found], pa.int64())], ["label", "top", "n"])

    rows = sample.select("label", "text").mapInArrow(tops, "label int, top double, n long").toPandas()
    clean = rows[(rows["label"] == 0)]
    high = clean.loc[clean["top"] > 0, "top"]
    # Exceedances of an extreme-value law are exponential; its constant is the
    # number of segments a word that clean texts have above the lowest score.
    model.rate = float(min(1.0, 1 / max(high.mean() - LEAST, 1e-3))) if len(high) else 1.0
    model.constant = float((len(high) + 1) / max(clean["n"].sum(), 1) * np.exp(model.rate * LEAST))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([model.significance(*model.passages(t.as_py())) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("label"), x], ["label", "x"])

    rows = sample.select("label", "text").mapInArrow(rate, "label int, x double").toPandas()
    model.slope, model.offset = _logistic(rows["x"].to_numpy(), rows["label"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton steps."""
    both = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(both @ w, -30, 30)))
        slope = both.T @ (p - y) + penalty * w
        step = np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + penalty * np.eye(2), slope)
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``passages``
    (total, first and last word place) of every row's whole text.  A NULL or
    empty text has no passage and scores low."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("total", pa.float64()), ("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            read = [model.passages(t.as_py()) for t in batch.column("text")]
            scores = pa.array([model.score(*r) for r in read], pa.float64())
            passages = pa.array([[dict(zip(("total", "first", "last"), s)) for s in found] for found, _ in read], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, passages], ["doc_id", "score", "passages"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<total:double,first:int,last:int>>"
    )
