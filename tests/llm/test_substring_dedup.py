"""Passage removal against a brute-force version on small made-up documents."""

from __future__ import annotations

import hashlib

import pytest

from learnrank.llm import substring_dedup
from tests.llm.samples import sample_texts, words


def brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        w = words(text)
        cut = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < doc_id:
                cut.update(range(k, k + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in cut)
        out[doc_id] = (len(w), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block_bytes", [2_000, 8_000_000])
def test_equals_brute_force_for_any_block_size(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_RANGE", block_bytes)
    rows = sample_texts()
    docs = spark.createDataFrame([(d, t, "kept") for d, t in rows], "doc_id long, text string, n_words string")
    found = substring_dedup.remove_repeated_passages(docs).withColumn("digest", substring_dedup.words_digest(substring_dedup.F.col("kept_text")))
    got = {r.doc_id: (r.n_words, r.n_removed, r.digest) for r in found.collect()}
    assert got == brute_force(rows, 13)
    for r in found.collect():
        assert sum(b - a for a, b in r.removed) == r.n_removed
        assert all(b1 < a2 for (_, b1), (a2, _) in zip(r.removed, r.removed[1:]))


def test_null_and_repeated_ids_and_empty_input(spark):
    text = " ".join(f"t{k}" for k in range(15))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.kept_text or "") for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert got == [(0, 15, ""), (5, 0, text), (5, 0, text), (7, 0, "")]
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).collect() == []
