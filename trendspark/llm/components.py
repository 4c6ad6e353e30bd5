"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.sources.tables import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """One round: first every node hands its larger neighbours to its smallest
    one, then its smaller neighbours and itself.  Connectivity never changes;
    edges converge to stars around each component's smallest node."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    smaller = larger.groupBy("a").agg(F.min("b").alias("low"))
    joined = larger.join(smaller, "a")
    return (
        joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(smaller.select("a", F.col("low").alias("b")))
        .where("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its
    smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-loops do not matter.  Works by repeated star contraction: joins and
    grouped minima only, a logarithmic number of rounds, no node's neighbours
    gathered anywhere.
    """
    left, right = edges.columns
    edges = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a != b")
    mark = None
    while True:
        edges = materialize(_stars(edges), "components")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
