"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines, and each line keeps its projections in
a sorted array.  A query opens a window around its own projection on every
line and widens all windows step by step (virtual rehashing: nothing is hashed
again).  A vector that lies in enough of the windows is a candidate, and
candidates are verified by their true inner product.  The windows have been
widened enough once a vector as near as the query's k-th best would be in
enough of them with near certainty.

Queries and vectors meet in blocks of bounded size.  Spark deals out the pairs
of blocks and merges the best of each query over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from grosz.llm.common import table

LINES = 128
MIN_COLLISIONS = 77  # lines on which a candidate has to be close to the query
MISSED = 0.03  # chance for a vector as near as the k-th best to be in too few windows
FIRST_RADIUS, GROWTH = 0.8, 1.3  # in units of the longest vector
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
QUERIES_AT_ONCE = 64

_FOUND = "query_id long, vec_id long, score double"


def _radius_per_distance() -> float:
    """How wide a window has to be for vectors at distance 1 to be in enough windows."""
    share = need = MIN_COLLISIONS / LINES
    for _ in range(20):
        share = need - NormalDist().inv_cdf(MISSED) * math.sqrt(share * (1 - share) / LINES)
    return NormalDist().inv_cdf((1 + share) / 2)


class SortedLines:
    """The projections of a block of vectors, in sorted order on each line.

    One more dimension brings all vectors to the same length, so that the
    largest inner product is also the smallest distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        self.lines = np.random.default_rng(17).normal(size=(vectors.shape[1] + 1, LINES))
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        places = (np.column_stack([vectors, rest]) @ self.lines).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, axis=1)
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))  # the smaller the numbers, the faster they compare
        np.put_along_axis(self.ranks, order, np.arange(len(ids), dtype=self.ranks.dtype)[None], axis=1)

    def _collisions(self, queries: np.ndarray, radius: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, on how many lines each vector is within the query's radius."""
        asked = list(zip(self.places, queries.T, strict=True))
        low = np.array([np.searchsorted(places, q - radius, "left") for places, q in asked], self.ranks.dtype)
        high = np.array([np.searchsorted(places, q + radius, "right") for places, q in asked], self.ranks.dtype)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            first, width = (x[:, at : at + QUERIES_AT_ONCE, None] for x in (low, high - low))
            counts = np.zeros((first.shape[1], len(self.ids)), np.uint8)
            above, inside = np.empty(counts.shape, self.ranks.dtype), np.empty(counts.shape, bool)
            for line, ranks in enumerate(self.ranks):
                # The numbers are unsigned, so ranks below the window become large ones.
                np.subtract(ranks, first[line], out=above)
                np.less(above, width[line], out=inside)
                counts += inside.view(np.uint8)
            yield from counts

    def _nearest(self, query_id: int, query: np.ndarray, close: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        close = close[self.ids[close] != query_id]
        products = np.take(self.vectors, close, axis=0)
        products *= query
        scores = products.sum(axis=1)  # row by row, so that equal vectors tie exactly
        if len(close) > k:
            best = scores >= np.partition(scores, -k)[-k]  # with all that tie for the last place
            close, scores = close[best], scores[best]
        best = np.lexsort((self.ids[close], -scores))[:k]
        return self.ids[close[best]], scores[best]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """For each query, the ids and scores of its ``k`` nearest."""
        norms = np.sqrt((queries**2).sum(axis=1))
        projected = (queries * (self.length / norms)[:, None]) @ self.lines[:-1]
        found: list[tuple] = [()] * len(queries)
        radius = np.full(len(queries), FIRST_RADIUS * self.length)
        enough = _radius_per_distance()
        open_queries = np.arange(len(queries))
        while len(open_queries):
            still = []
            for q, row in zip(open_queries, self._collisions(projected[open_queries], radius[open_queries]), strict=True):
                close = np.flatnonzero(row >= MIN_COLLISIONS)
                found[q] = self._nearest(query_ids[q], queries[q], close, k)
                wanted = radius[q] * GROWTH
                if len(found[q][0]) == k:
                    cosine = found[q][1][-1] / norms[q] / self.length
                    wanted = enough * self.length * math.sqrt(max(2 - 2 * cosine, 0))
                if wanted > radius[q] and len(close) < len(self.ids):
                    radius[q] = wanted
                    still.append(q)
            open_queries = np.array(still, np.int64)
        return found


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, not zero, all components finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query is not its own
    neighbour.  Vectors that are NULL, zero or hold NULL or non-finite
    components take no part, nor do rows without an id; vectors meet those of
    their own dimension only.  Columns: ``query_id``, ``rank`` (from 1, ties
    to the smaller id), ``vec_id``, ``score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        return df.select("vec_id", F.col("embedding").cast("array<double>"), F.size("embedding").alias("size"))

    vectors, queries = usable(vectors), usable(queries)
    vector_blocks = math.ceil(vectors.count() / BLOCK_VECTORS) or 1
    query_blocks = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    vectors = vectors.withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))
    queries = queries.withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        lines = SortedLines(some.vec_id.to_numpy(), np.stack(some.embedding))
        found = lines.search(asked.vec_id.to_numpy(), np.stack(asked.embedding), k)
        return pd.DataFrame(
            {
                "query_id": np.repeat(asked.vec_id.to_numpy(), [len(ids) for ids, _ in found]),
                "vec_id": np.concatenate([ids for ids, _ in found]),
                "score": np.concatenate([scores for _, scores in found]),
            }
        )

    pairs = vectors.groupBy("size", "q", "v").cogroup(queries.groupBy("size", "q", "v")).applyInPandas(search, _FOUND)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
