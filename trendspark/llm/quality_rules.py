"""Rule-based text quality, with robust outlier rejection.

Fixed rules reject short and repetitive texts.  The others are judged against
their own language and source: their statistics, transformed to be roughly
normal, are compared with a minimum-covariance-determinant estimate, the mean
and covariance of the most central three quarters of the group.  Texts beyond
a far Mahalanobis distance are rejected.  Every estimation step is a grouped
aggregate over all rows, so no group is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.shingles import mix, word_hashes
from trendspark.sources.tables import materialize

MIN_WORDS = 50
MIN_GROUP = 100
CENTRAL = 0.75
STEPS = 3
PARTS = 32
# For five statistics: the subset's covariance is this much too small for
# normal data, and a normal text is farther out once in a million (chi-square).
CONSISTENCY = 1.41
FAR = 35.89
# Spread that a statistic has at least; many are zero on most texts.
LEAST_SPREAD = (0.3, 0.05, 0.05, 0.05, 0.1)
SYMBOLS, SPACES = "#*$%&|<>", " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``.  Words are runs without ASCII white space."""
    text = text or ""
    words = word_hashes(text, lower=False)
    repeated = 0
    if len(words) >= 3:
        windows = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(windows)] |= count[which] > 1
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
        names = ["doc_id", "lang", "source"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *map(pa.array, counts.T)], [*names, *COUNTS])


def _statistics() -> list:
    """Roughly normal statistics.  One repeated line is a large share of a short
    text by chance, so repetition is set against ``MIN_WORDS`` more words."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / (words + MIN_WORDS)),
        F.sqrt(F.col("n_repeat_words") / (words + MIN_WORDS)),
    ]


def _distance(p: int):
    """Squared Mahalanobis distance of columns x0.. from ``center``."""
    apart = [F.col(f"x{i}") - F.col("center")[i] for i in range(p)]
    return sum((apart[i] * apart[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def _inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group, from its moments."""
    p = len(LEAST_SPREAD)
    for frame in frames:
        center = np.array(frame["means"].tolist()).reshape(-1, p)
        products = np.array(frame["products"].tolist()).reshape(-1, p, p)
        spread = (products - center[:, :, None] * center[:, None, :]) * CONSISTENCY + np.diag(np.square(LEAST_SPREAD))
        yield pd.DataFrame({"lang_": frame["lang_"], "source_": frame["source_"], "center": list(center), "inverse": list(np.linalg.inv(spread).reshape(-1, p * p))})


def _per_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with the one row of their language and source.  Each group's
    rows are dealt over ``PARTS`` tasks, so a source that holds a third of all
    texts is never in one."""
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(copies, ["lang_", "source_", "part"], how)


def _levels(sizes: DataFrame) -> DataFrame:
    """For each language and source: the group whose estimate judges its texts
    (``judged_by``), and all groups whose estimates they take part in."""
    sizes = materialize(sizes, "quality-sizes")
    langs = sizes.groupBy("lang_").agg(F.sum("count").alias("texts"), F.min("count").alias("smallest"))
    group = lambda lang, source: F.struct(lang.alias("lang_"), source.alias("source_"))
    every = F.lit("*")  # no language or source: those begin with "=" or are empty
    own, language, table = group(F.col("lang_"), F.col("source_")), group(F.col("lang_"), every), group(every, every)
    large, common = F.col("count") >= MIN_GROUP, F.col("texts") >= MIN_GROUP
    some_rare = not langs.where(~common).isEmpty()
    member_of = F.array(F.when(large, own), F.when(common & (F.col("smallest") < MIN_GROUP), language), F.when(F.lit(some_rare), table))
    return sizes.join(langs, "lang_").select(
        "lang_", "source_", F.when(large, own).when(common, language).otherwise(table).alias("judged_by"), F.array_compact(member_of).alias("member_of")
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every row.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; returns ``doc_id``, the
    counts, ``base_failed`` (under 50 words, or over half of them in repeated
    three-word windows), ``distance`` and ``kept``.

    A NULL or empty text has no words and fails the rules.  NULL languages and
    sources are groups of their own.  Texts of a source with under 100 passing
    ones are judged by their whole language, and those of a language with under
    100 by all texts.  Only where the table itself has too few, they are kept
    and ``distance`` is NULL.
    """
    p = len(LEAST_SPREAD)
    kinds = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = documents.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string")).mapInArrow(_count, kinds)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumns({f"x{i}": x for i, x in enumerate(_statistics())})
    counted = materialize(counted, "text-counts")

    passing = counted.where("not base_failed")
    key = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(f"{c}_") for c in ("lang", "source")]
    levels = _levels(passing.groupBy(*key).count())
    part = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(PARTS)).cast("int").alias("part")
    groups = _per_group(counted.select("*", *key, part), levels, "left").drop("lang", "source")
    groups = groups.withColumns({c: F.col(f"judged_by.{c}") for c in ("lang_", "source_")}).drop("judged_by")
    groups = materialize(groups, "quality-groups")

    xs = [F.col(f"x{i}") for i in range(p)]
    moments = [
        F.count("*").alias("n"),
        F.array(*map(F.avg, xs)).alias("means"),
        F.array(*(F.avg(a * b) for a in xs for b in xs)).alias("products"),
    ]
    columns = "lang_ string, source_ string, center array<double>, inverse array<double>"
    members = groups.where("not base_failed").select("part", *xs, F.explode("member_of").alias("group")).select("part", *xs, "group.*")
    central, fitted = members, None
    for _ in range(STEPS + 1):
        shape = central.groupBy("lang_", "source_").agg(*moments).where(F.col("n") >= CENTRAL * MIN_GROUP * 0.9)
        fitted = materialize(shape.mapInPandas(_inverted, columns), "quality-shape")
        ranked = _per_group(members, fitted).withColumn("distance", _distance(p))
        cut = ranked.groupBy("lang_", "source_").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("cut"))
        central = _per_group(ranked, cut).where("distance <= cut")
    judged = _per_group(groups, fitted, "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(p)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
