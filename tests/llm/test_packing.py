"""Packed windows read back as whole documents, full windows and the wanted mixture."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnrank.llm.packing import pack_documents, schedule, turn_of
from learnrank.llm.tokens import vocabulary_path
from tests.llm.samples import sample_texts

PATH = vocabulary_path("byte_bpe_50k.json")


def test_turns_are_a_permutation_close_to_the_targets():
    turns = {"a": 500, "b": 33, "c": 1, "d": 166}
    order = {turn_of(k, s, turns): s for s, n in turns.items() for k in range(n)}
    assert sorted(order) == list(range(700))
    for upto in (70, 350, 630):
        seen = Counter(order[k] for k in range(upto))
        assert all(abs(seen[s] - upto * n / 700) <= len(turns) for s, n in turns.items())


def test_dry_queues_leave_their_share_to_the_others():
    turns, targets = {"a": 10, "b": 40, "c": 0}, {"a": 1, "b": 1, "c": 1}
    phases = schedule(turns, targets)
    places = []
    for s, n in turns.items():
        for k in range(n):
            phase = [p for p in phases if p.served[s] <= k and s in p.weights][-1]
            places.append(phase.start + turn_of(k - phase.served[s], s, phase.weights))
    assert sorted(places) == list(range(50))


@pytest.mark.parametrize("targets", [None, {"": 1, "x": 5, "y": 1}])
def test_windows_hold_every_token_once(spark, targets):
    rows = [(d, t, ["x", "x", "y", None][d % 4]) for d, t in sample_texts()]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, source string, ids string").repartition(5)
    found = pack_documents(docs, PATH, window=128, turn=32, targets=targets).collect()
    whole = Tokenizer.from_file(PATH)
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    for doc_id, text, _ in rows:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for number, pieces in by_window.items():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == 128 or number == max(by_window)
    assert pack_documents(docs.limit(0), PATH).collect() == []
