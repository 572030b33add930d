"""Near-duplicate groups against all pairs of small made-up documents."""

from __future__ import annotations

import itertools
import random

import pytest

from learnrank.llm import near_dedup
from learnrank.llm.components import component_roots
from tests.llm.samples import sample_texts, words


def roots_of(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_force(rows, size):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, text in rows:
        w = [x.translate(fold) for x in words(text)]
        sets[doc_id] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    alike = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = roots_of(sets, alike)
    return {d: (len(s), roots[d], roots[d] == d) for d, s in sets.items()}


def test_equals_all_pairs(spark):
    rows = sample_texts(seed=4)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(docs, shingle_words=4).collect()}
    assert got == brute_force(rows, 4)


@pytest.mark.parametrize("limit", [300, 3000])
def test_dense_regions_equal_all_pairs(spark, monkeypatch, limit):
    """Regions too large for one task lose no pair, whether or not one text's copies fill them."""
    monkeypatch.setattr(near_dedup, "REGION_SHINGLES", limit)
    rows = sample_texts(seed=4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()}
    assert got == brute_force(rows, 4)


def test_deep_regions_keep_links_at_the_threshold(spark, monkeypatch):
    """Many variants of one template, with pairs among them that are only just alike enough."""
    monkeypatch.setattr(near_dedup, "REGION_SHINGLES", 5000)
    monkeypatch.setattr(near_dedup, "_other_chunks", lambda crowded, roots: crowded.selectExpr("leader", "doc_id", "0L AS chunk").limit(0))
    rnd = random.Random(1)
    template, rows = [f"w{k}" for k in range(300)], []
    for pair in range(300):
        text = [f"p{pair}w{k}" if rnd.random() < 0.12 else w for k, w in enumerate(template)]
        other = list(text)
        for k in range(8):
            other[15 + 36 * k] = f"p{pair}edit{k}"
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs, shingle_words=4).collect()}
    expected = brute_force(rows, 4)
    linked = [d for d, (_, root, _) in expected.items() if root != d]
    assert len(linked) >= 290
    assert sum(got[d] == expected[d][1] for d in linked) >= 0.99 * len(linked)


def test_alike_documents_of_different_chunks_stay_linked(spark, monkeypatch):
    """Pairs of texts that are all close to one another, but close enough for a link only within a pair."""
    monkeypatch.setattr(near_dedup, "REGION_SHINGLES", 1000)
    rows = []
    for pair in range(20):
        text = [f"w{k}" for k in range(400)]
        text[20 * pair + 4] = f"pair{pair}"
        rows.append((2 * pair, " ".join(text)))
        text[20 * pair + 14] = "edited"
        rows.append((2 * pair + 1, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicate_groups(docs, shingle_words=4, percent=97).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 2 for d, _ in rows}


def test_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (3, "A b c d e f"), (3, "A b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(docs).collect())
    assert got == [(0, None, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    assert near_dedup.near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_of_chains_and_random_links(spark):
    rnd = random.Random(3)
    chain = [(k, k + 1) for k in range(100, 160)]
    links = chain + [(rnd.randrange(80), rnd.randrange(80)) for _ in range(50)] + [(7, 7)]
    nodes = {n for link in links for n in link}
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: r for n, r in roots_of(nodes, links).items() if n != r}
