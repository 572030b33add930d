"""Peer recommendations against their SQL statement, with one block and with many."""

from __future__ import annotations

import pytest

from learnrank import config
from learnrank.plans import peers
from tests.helpers import assert_matches_sql, rows_of_spark


def test_same_rows_as_sql(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        assert_matches_sql(peers.peer_outcome_topk_job(spark, folder), folder, peers.PEER_OUTCOME_TOPK_SQL)


def test_same_rows_in_small_blocks_without_broadcasts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(config, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(peers, "LEARNERS_PER_BLOCK", 9)
    monkeypatch.setattr(peers, "ITEMS_PER_STEP", 7)
    assert_matches_sql(peers.peer_outcome_topk_job(spark, odd_dir), odd_dir, peers.PEER_OUTCOME_TOPK_SQL)


def test_equal_learners_tie_on_the_smaller_id(spark):
    # Made-up clicks: learners 1 to 4 study alike, learner 5 shares nothing with them.
    rows = [("A_1", u, [7, 8], [3, 4]) for u in (1, 2, 3, 4)] + [("A_1", 5, [9], [1])]
    vectors = spark.createDataFrame(rows, "scope string, user_id long, items array<long>, clicks array<long>")
    found = {(r[1], r[2]) for r in rows_of_spark(peers.nearest_learners(vectors, 2))}
    assert found == {(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (4, 1), (4, 2)}
    assert rows_of_spark(peers.nearest_learners(vectors.limit(0), 2)) == []


def test_settings_are_checked(spark, small_dir):
    with pytest.raises(ValueError):
        peers.peer_outcome_topk_job(spark, small_dir, k=0)
    with pytest.raises(ValueError):
        peers.peer_outcome_topk_job(spark, small_dir, n_peers=0)
