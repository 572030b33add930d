"""The conversation trie against a plain one built from all prefixes of made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from learnrank.llm import prefix_trie
from learnrank.llm.prefix_trie import build_trie, trie_report


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        below = [sums[x] for x in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        sums[path] = (sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below))
    rows = []
    for path, held in members.items():
        ends = ",".join(str(c) for c in held if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows.append((held[0], len(path), parent, len(held), len(children[path]), *sums[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(count=300):
    """Chats of a few phrases, so that many begin alike; a third are one and the same."""
    rnd = random.Random(2)
    phrases = ["hi", "", "Été ?", "ok then", "no"]
    out = {}
    for c in range(-5, count):
        n = rnd.choice([0, 1, 2, 3, 4, 9])
        out[c * 3] = [("user" if k % 2 else "assistant", rnd.choice(phrases)) for k in range(n)] if c % 3 else [("user", "hi"), ("assistant", "hello")]
    return out | {5000: [("user", f"turn {k}") for k in range(400)]}


SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_equals_plain_trie(spark, monkeypatch, shard):
    conversations = made_up_conversations()
    turns = [(c, k, role, text or None) for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    random.Random(3).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    monkeypatch.setattr(prefix_trie.build_trie, "__defaults__", (None, shard))
    got = trie_report(spark.createDataFrame(turns, SCHEMA), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert {kind for _, kind in got.dtypes[:-1]} == {"bigint"}
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None, 9), (1, 0, "user", "a", 9), (2, 0, "user", "a", 9), (2, None, "", "", 9), (None, 0, "user", "a", 9), (3, 1, "us", "era", 9), (4, 1, "user", "a", 9)]
    turns = spark.createDataFrame(rows, SCHEMA + ", path int")
    expected = plain_trie({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("us", "era")], 4: [("user", "a")]})
    assert sorted(map(tuple, trie_report(turns).collect()), key=str) == expected
    assert trie_report(turns.limit(0)).collect() == []
    ends = build_trie(turns).ends.collect()
    assert sorted(r.conv_ids for r in ends) == [[1, 2], [3], [4]]
