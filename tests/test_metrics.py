"""Ranking metrics on hand-computed lists (string user ids on purpose)."""

from __future__ import annotations

import math

import pytest

from learnrank.operators.metrics import evaluate, user_metrics


def frames(spark, recommended, relevant):
    """``recommended`` / ``relevant``: dict of user to item list; list position is the rank."""
    recs = [(u, int(i), r + 1) for u, items in recommended.items() for r, i in enumerate(items)]
    rel = [(u, int(i)) for u, items in relevant.items() for i in items]
    return (
        spark.createDataFrame(recs, "user_id string, item_id long, rank int"),
        spark.createDataFrame(rel, "user_id string, item_id long"),
        spark.createDataFrame([(u,) for u in recommended], "user_id string"),
    )


def metric(spark, name, recommended, relevant, k):
    recs, rel, users = frames(spark, {"u": recommended}, {"u": relevant})
    rows = user_metrics(recs, rel, [k], users=users).collect()
    assert len(rows) == 1
    return rows[0][name]


# One list of six items against four relevant ones; hits at ranks 2, 3 and 6.
SHOWN, WANTED = [50, 11, 12, 60, 70, 13], [11, 12, 13, 14]
GAIN = {rank: 1 / math.log2(rank + 1) for rank in range(1, 7)}


@pytest.mark.parametrize("k,precision,recall,hit_rate,ndcg", [
    (1, 0.0, 0.0, 0.0, 0.0),
    (2, 1 / 2, 1 / 4, 1.0, GAIN[2] / (GAIN[1] + GAIN[2])),
    (4, 2 / 4, 2 / 4, 1.0, (GAIN[2] + GAIN[3]) / (GAIN[1] + GAIN[2] + GAIN[3] + GAIN[4])),
    (6, 3 / 6, 3 / 4, 1.0, (GAIN[2] + GAIN[3] + GAIN[6]) / (GAIN[1] + GAIN[2] + GAIN[3] + GAIN[4])),
])
def test_all_metrics_as_the_list_grows(spark, k, precision, recall, hit_rate, ndcg):
    recs, rel, users = frames(spark, {"ada": SHOWN}, {"ada": WANTED})
    row = user_metrics(recs, rel, [k], users=users).first()
    assert (row["precision"], row["recall"], row["hit_rate"], row["ndcg"]) == pytest.approx((precision, recall, hit_rate, ndcg))


def test_order_among_hits_does_not_matter(spark):
    assert metric(spark, "ndcg", [14, 13, 11, 12], WANTED, 4) == pytest.approx(1.0)


def test_no_relevant_items_score_zero(spark):
    assert [metric(spark, name, SHOWN, [], 5) for name in ("recall", "ndcg")] == [0.0, 0.0]


def test_zero_k_is_refused(spark):
    recs, rel, _ = frames(spark, {"ada": SHOWN}, {"ada": WANTED})
    with pytest.raises(ValueError):
        user_metrics(recs, rel, [0])


def test_means_run_over_learners_with_relevant_items(spark):
    """``cy`` has nothing relevant and doesn't count; ``di`` has no list and counts as zero."""
    recs, rel, _ = frames(spark, {"ada": [11, 90, 12, 91], "bo": [92, 93, 94, 21], "cy": [95]}, {"ada": [11, 12], "bo": [21, 22], "di": [31]})
    row = evaluate(user_metrics(recs, rel, [4]), [4]).collect()[0]
    assert row["n_users"] == 3
    assert row["precision"] == pytest.approx((2 / 4 + 1 / 4 + 0) / 3)
    assert row["recall"] == pytest.approx((1 + 1 / 2 + 0) / 3)
    assert row["hit_rate"] == pytest.approx(2 / 3)


def test_no_evaluated_learners_give_zeros(spark):
    recs, rel, _ = frames(spark, {"ada": SHOWN}, {})
    row = evaluate(user_metrics(recs, rel, [6]), [6]).collect()[0]
    assert tuple(row[c] for c in ("n_users", "precision", "recall", "ndcg", "hit_rate")) == (0, 0.0, 0.0, 0.0, 0.0)
