"""Top-k search against all scores of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from learnrank.llm import vector_search
from learnrank.llm.vector_search import exact_top_k, whole_components


def best(rows, query_id, query, k):
    scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("spread", [3, 1000, 2**40])
def test_equals_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(spread)
    scale = np.geomspace(1, 0.01, 6)
    rows = [(i, np.floor(rng.normal(size=6) * scale * min(spread, 2**28)).astype(int).tolist()) for i in range(700)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    queries = vectors.where("id % 40 = 0")
    got = {}
    for r in exact_top_k(queries, vectors, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {i: best(rows, i, v, 7) for i, v in rows if i % 40 == 0}


def test_odd_vectors_and_few_candidates(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [0.5, 0.5]), (None, [1.0, 1.0]), (7, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("vec_id AS id", "embedding")
    whole = vectors.select("id", whole_components(vectors.embedding).alias("vector"))
    assert {r.id: r.vector for r in whole.collect() if r.vector}[1] == [512, -1]
    found = exact_top_k(whole.where("id = 1"), whole, k=10).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 6, 512 * 512 - 512), (2, 7, 0)]
    assert exact_top_k(whole.limit(0), whole).collect() == []
