"""The stages of the corpus pipeline on small made-up corpora."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from corpus_pipeline import STAGES, mix_to_weights, pack_windows, run
from learnrank.llm.store import stored


def test_copies_of_a_document_lie_apart(spark):
    """The second pass over a small source begins after the first has ended."""
    rows = [(k, f"text {k} " + "of some words " * 30, "small" if k % 10 == 0 else "large") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = stored(mix_to_weights(spark, docs, ""), "mixed")
    places = defaultdict(list)
    for r in pack_windows(spark, mixed, "").where("start = 0").collect():
        places[r.doc_id].append(r.sequence_id * 2048 + r.offset)
    assert set(places) == {d for d, _, _ in rows}
    last = max(max(x) for x in places.values())
    gaps = [max(x) - min(x) for x in places.values() if len(x) > 1]
    assert len(gaps) > 250
    assert sum(gap > last / 10 for gap in gaps) > 0.9 * len(gaps)
    assert min(gaps) > 2048


def odd_documents():
    """Made-up prose with copies, shared passages, nulls, blanks, a long text and columns named like measures."""
    rnd = random.Random(6)
    words = "the of and a to in is was for on that with as his they be at one have this from or had by not but what all were we".split()
    prose = lambda n: " ".join(rnd.choice(words) if rnd.random() < 0.5 else f"{rnd.choice('bcdfg')}{rnd.choice('aeiou')}{rnd.choice('lmnrst')}{rnd.choice('aeiou')}n" for _ in range(n))
    shared = prose(60)
    rows = [(k, prose(rnd.randint(60, 200)), "en", "a" if k % 7 else None) for k in range(40)]
    rows += [(100 + k, rows[3][1], "en", "b") for k in range(5)] + [(200 + k, f"{prose(80)} {shared} {prose(50)}", "en", "b") for k in range(6)]
    rows += [(300, None, "en", "a"), (301, "", None, "a"), (302, "too short", "en", "a"), (303, prose(9000), "en", "c"), rows[5], (None, prose(90), "en", "a")]
    return [(*r, len(r[1] or ""), -7, "kept") for r in rows]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words int, kept string"


def test_all_stages_on_odd_rows(spark, scratch_dir):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    held = {}
    for name, stage in STAGES:
        docs = held[name] = stored(stage(spark, docs, scratch_dir), "stage")
        if name != "packing":
            assert docs.columns[:7] == SCHEMA.replace(",", "").split()[::2]
            assert {(r.n_words, r.kept) for r in docs.collect()} == {(-7, "kept")}
    ids = {name: {r.doc_id for r in rows.collect()} for name, rows in held.items()}
    assert not ids["quality rules"] & {300, 301, 302} and {*range(40), 303, None} <= ids["quality rules"]
    assert ids["near duplicates"] == ids["quality rules"] - {*range(100, 105)}
    texts = {r.doc_id: r.text for r in held["repeated passages"].collect()}
    shared = [d for d in range(200, 206) if len(texts[d].split()) > 150]
    assert shared == [200] and ids["packing"] == ids["source mixing"] == ids["near duplicates"]


def test_runs_over_equal_tables_give_equal_windows(spark, scratch_dir):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    results = []
    for k, table in enumerate((docs.repartition(7), docs.coalesce(1), docs.limit(0))):
        folder = os.path.join(scratch_dir, str(k))
        table.write.parquet(os.path.join(folder, "documents.parquet"))
        results.append(sorted(map(str, run(spark, folder).collect())))
    assert results[0] == results[1] != [] and results[2] == []
