"""Ranked search against a plain scan of all pairs of small made-up documents and items."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from learnrank.llm import lexical_search
from learnrank.llm.lexical_search import lexical_search_job, rank_documents
from tests.llm.samples import sample_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [x.translate(FOLD) for x in TERM.findall(text or "")]


def plain_ranking(docs, items, k=10):
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c, c.total()) for d, c in held if c]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts, n in held:
            m = 100 - 75 + (75 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows)


ITEMS = [(1, "W1 w2 w2, w3-W4"), (2, None), (3, "..."), (4, "Été ÉTÉ “q” w300"), (5, "unknown"), (6, "same"), (7, " ".join(f"w{k}" for k in range(400))), (8, "w1 w2 w5")]


@pytest.mark.parametrize(("queries", "scores"), [(2000, 2_000_000), (2, 40)])
def test_equals_plain_scan(spark, monkeypatch, queries, scores):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", queries)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", scores)
    docs = sample_texts(seed=9, count=150) + [(4000, "x y w1w2 w7é"), (4001, "w1 w2")]
    table = spark.createDataFrame([(d, t, -1) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    got = rank_documents(table, spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, ITEMS)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, None), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (None, "a")], "item_id long, text string")
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == plain_ranking([(1, "a b"), (1, "a b"), (3, "c")], [(1, "a c")])
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_job_reads_documents_and_benchmark(spark, scratch_dir):
    for name, key, rows in (("documents", "doc_id", [(1, "a b"), (2, "b c")]), ("benchmark", "item_id", [(5, "A")])):
        spark.createDataFrame(rows, f"{key} int, text string").write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    got = lexical_search_job(spark, scratch_dir)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == plain_ranking([(1, "a b"), (2, "b c")], [(5, "A")])
