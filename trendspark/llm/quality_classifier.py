"""Text quality from learned subword embeddings.

Character n-grams, words and word pairs are hashed to vectors.  A document is
the average of its vectors, and a softmax layer turns it into a probability.
Vectors and layer are trained together by stochastic gradient descent on a
bounded sample.  After training only the product of vectors and layer matters,
so scoring looks up one number per feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.labels import labelled_sample
from trendspark.llm.shingles import mix, word_hashes

BUCKET_BITS = 16
CHAR_NGRAMS = (3, 5)
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5
SAMPLE_PER_CLASS = 1500


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's character n-grams, and of its words and pairs of
    neighbouring words.  A word next to itself gives one bucket for all words."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint32(32 - BUCKET_BITS)
    chars = []
    for n in CHAR_NGRAMS:
        if len(codes) >= n:
            h = np.full(len(codes) - n + 1, n, np.uint32)
            for k in range(n):
                h = (h ^ codes[k : k + len(h)]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            chars.append((h * np.uint32(0x85EBCA77)) >> shift)
    words = word_hashes(text, lower=False)
    pairs = mix(words[1:] - words[:-1])
    words = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate(chars or [np.empty(0, np.uint32)]).astype(np.int64), words.astype(np.int64)


@dataclass
class QualityModel:
    """Log-odds of label 1 per feature bucket, and those of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias
        for ids in features(text):
            if len(ids):
                total += float(self.weights[ids].mean()) / 2
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


# Features travel to the trainer as packed numbers, not as lists of objects.
def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, shares = [], []
            for part in features(row["text"]):
                found, count = np.unique(part, return_counts=True)
                ids.append(found)
                shares.append(count / (2 * max(1, len(part))))
            yield pa.RecordBatch.from_pydict(
                {
                    "label": pa.array([row["label"]], pa.int32()),
                    "ids": pa.array([np.concatenate(ids).astype(np.uint16).tobytes()], pa.binary()),
                    "shares": pa.array([np.concatenate(shares).astype(np.float32).tobytes()], pa.binary()),
                    "words": pa.array([len(ids[0])], pa.int32()),  # where those of words begin
                }
            )


def fit_quality(documents: DataFrame, labels: DataFrame, train: Column, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on at most ``per_class`` documents of each ``quality`` label.

    Classes weigh alike in training; the labels' true ratio is put back into
    the bias.  Without examples of both classes every text scores that ratio.
    """
    counts = {r["quality"]: r["count"] for r in labels.where(train).where("quality in (0, 1)").groupBy("quality").count().collect()}
    prior = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    sample = labelled_sample(documents, labels, "quality", per_class, train).select("label", "text")
    rows = sample.mapInArrow(_featurize, "label int, ids binary, shares binary, words int").toPandas()
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (2**BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    if rows["label"].nunique() < 2:
        return QualityModel(np.zeros(2**BUCKET_BITS, np.float32), prior)
    truth = rows["label"].to_numpy()
    weight = len(truth) / (2 * np.bincount(truth, minlength=2))
    # Document ids arrive in any order; sort for one result per sample.
    rank = np.lexsort((rows["ids"].map(zlib.crc32).to_numpy(), truth))
    packed = zip(rows["ids"], rows["shares"], rows["words"])
    inputs = [(np.frombuffer(i, np.uint16), np.frombuffer(s, np.float32), w) for i, s, w in packed]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(rank):
            ids, shares, words = inputs[i]
            hidden = shares @ vectors[ids]
            logits = layer @ hidden + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[truth[i]] -= 1
            wrong *= weight[truth[i]]
            back = wrong @ layer
            layer -= rate * np.outer(wrong, hidden)
            bias -= rate * 0.1 * wrong
            # Shares are small; sparse features take a step that offsets that.
            steps = (rate * np.minimum(1, 50 * shares))[:, None] * back
            # Characters and words may share a bucket, which then takes both steps.
            vectors[ids[:words]] -= steps[:words]
            vectors[ids[words:]] -= steps[words:]
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]) + prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, over
    its whole text.  A NULL text counts as empty and scores the bias."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
