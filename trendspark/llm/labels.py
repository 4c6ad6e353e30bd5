"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, train: Column) -> DataFrame:
    """At most ``per_class`` documents of each label value, as ``doc_id``,
    ``text`` and ``label``, from the ids for which ``train`` holds.

    A document whose label is NULL or contradicts itself is left out.  The ids
    are bounded by ``per_class``, so they are broadcast and texts stay put.
    """
    known = labels.where(train & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
    known = known.where("label = other").select("doc_id", "label")
    picked = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    return documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
