"""Exact top-k search by inner product, reading sorted lists only.

Vectors are held in blocks. A block has one list per component, sorted by value. For a query
all lists are read from their better ends, some entries at a time; what has been read
gives every vector a lower and an upper bound of its score. Reading stops when no vector
outside the best k can still qualify; only those in doubt have their scores worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.sources.tables import read_raw

#: Vectors in one block of candidates, and queries in one block.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 1_024
#: Shares of the lists after which the bounds are compared; vectors still in doubt after the last are scored.
STOPS = (0.8, 0.95)

_EXACT = 2**52


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null for a vector that is null or holds null or non-finite ones."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


class SortedLists:
    """A block of vectors with its components in sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rising = np.argsort(self.vectors, axis=0, kind="stable").T
        values = np.take_along_axis(self.vectors.T, rising, axis=1).astype(np.float64)
        # Lists from the lowest value on, and from the highest on.
        self.order, self.values = np.stack([rising, rising[:, ::-1]]), np.stack([values, values[:, ::-1]])

    def best(self, query: np.ndarray, k: int, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id; ``own`` is left out."""
        n, use = len(self.ids), np.flatnonzero(query)
        doubt = self._in_doubt(query, use, k + 1) if n > 4 * k and len(use) else np.arange(n)
        if own is not None:
            doubt = doubt[self.ids[doubt] != own]
        scores = self.vectors[doubt] @ query
        top = np.lexsort((self.ids[doubt], -scores))[:k]
        return self.ids[doubt][top], scores[top]

    def _in_doubt(self, query: np.ndarray, use: np.ndarray, k: int) -> np.ndarray:
        """Vectors that the bounds can't rule out."""
        n, weights = len(self.ids), query[use].astype(np.float64)
        end = (weights > 0).astype(int)
        best, worst = self.values[end, use, 0] * weights, self.values[end, use, -1] * weights
        if np.maximum(np.abs(best), np.abs(worst)).sum() > _EXACT:
            return np.arange(n)
        lower, read = np.full(n, worst.sum()), 0
        for share in STOPS:
            upto = int(n * share)
            gains = self.values[end, use, read:upto] * weights[:, None] - worst[:, None]
            lower += np.bincount(self.order[end, use, read:upto].ravel(), gains.ravel(), n)
            read = upto
            # In a list that hasn't shown a vector yet, it can have the next value at best.
            room = self.values[end, use, upto] * weights - worst
            upper = lower + np.bincount(self.order[end, use, upto:].ravel(), np.repeat(room, n - upto), n)
            doubt = np.flatnonzero(upper >= np.partition(lower, n - k)[n - k])
            if len(doubt) <= max(4 * k, n // 10):
                break
        return doubt


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, values in zip(out, column.to_pylist(), strict=True):
        row[: len(values)] = values
    return out


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if queries.num_rows and candidates.num_rows:
            width = max(len(x) for t in (queries, candidates) for x in t["vector"])
            lists = SortedLists(candidates["id"].to_numpy(), _matrix(candidates["vector"], width))
            for own, query in zip(queries["id"].to_pylist(), _matrix(queries["vector"], width), strict=True):
                ids, scores = lists.best(query, k, own)
                found += zip([own] * len(ids), ids.tolist(), scores.tolist(), strict=True)
        columns = zip(*found, strict=True) if found else [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both inputs have ``id`` (whole number) and ``vector`` (array of whole numbers); rows where
    either is null take no part, and a candidate with the query's own id is left out. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and
    there are fewer rows if there are fewer candidates. Every block of queries meets every
    block of candidates in one task, and each block gives at most ``k`` rows per query.
    """
    queries, candidates = (x.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector") for x in (queries, candidates))
    n_queries, n_candidates = 1 + queries.count() // BLOCK_QUERIES, 1 + candidates.count() // BLOCK_VECTORS
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", block(n_queries)).withColumn("c", every(n_candidates))
    right = candidates.withColumn("c", block(n_candidates)).withColumn("q", every(n_queries))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    ranked = found.selectExpr("query_id", "CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every hundredth vector."""
    vectors = read_raw(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors.where("id % 100 = 0"), vectors, k=10)
