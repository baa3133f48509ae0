"""Connected components by alternating large-star and small-star steps.

A large-star step hangs every larger neighbour of a vertex on the smallest
vertex of its neighbourhood; a small-star step does so with the vertex itself
and its smaller neighbours.  Repeated in turn, they leave one star for each
component, with its smallest vertex in the middle, after about log(n) rounds.

The smallest neighbours are summed up per vertex before they meet the edges
again, and both are read from stored tables, so Spark can split the edges of a
vertex that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.llm.common import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest of u and its neighbours v as ``m``."""
    smallest = stored(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components")
    return edges.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = stored(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), "components")
    return _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _hang(edges)
    moved = hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(hung.select("u", F.col("m").alias("v")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def star_components(links: DataFrame) -> DataFrame:
    """Each linked vertex (``node``) with the smallest vertex of its component (``component``).

    ``links`` has two long columns ``a`` and ``b`` in any order; loops,
    repeats and NULLs are ignored.  Vertices without links are not returned.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "components")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(stored(_large_star(edges).distinct(), "components")).distinct(), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
