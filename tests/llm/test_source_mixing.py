"""Mixtures of small made-up sources: weights, budgets and complete epochs."""

from __future__ import annotations

from collections import Counter

import pytest

from learnrank.llm.source_mixing import entropy, exponent_for, mix_sources, mixture, most_repeated


def test_exponent_meets_its_target():
    totals = {"a": 1000, "b": 100, "c": 10}
    for limit in (1.0, 2.0, 10.0, 100.0):
        assert most_repeated(totals, mixture(totals, exponent_for(totals, max_repeats=limit))) == pytest.approx(limit, rel=1e-6)
    assert exponent_for(totals, max_repeats=1000.0) == 0
    assert entropy(mixture(totals, exponent_for(totals, target_entropy=1.2))) == pytest.approx(1.2)


def test_every_document_occurs_and_budgets_hold(spark):
    rows = [(k, "one two three", "big") for k in range(3000)] + [(k, "a b c d", None) for k in range(3000, 3500)] + [(9000, None, "big"), (9001, "", "none")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, epoch int")
    found = mix_sources(docs, max_repeats=1.5).collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) == {r[0] for r in rows}
    assert all(times[k] == 1 for k in range(3000)) and times[9000] == times[9001] == 1
    assert 1.4 * 500 < sum(times[k] for k in range(3000, 3500)) <= 1.5 * 500
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found)
    half = Counter(r.source for r in found if r.mix_position < 0.5 and r.n_tokens)
    assert half["big"] / half[None] == pytest.approx(3000 / 740, rel=0.15)
    again = mix_sources(docs.repartition(7), max_repeats=1.5).collect()
    assert sorted((r.doc_id, r.epoch, r.mix_position) for r in again) == sorted((r.doc_id, r.epoch, r.mix_position) for r in found)
    assert mix_sources(docs.limit(0)).collect() == []
