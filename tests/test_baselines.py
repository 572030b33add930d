"""Popularity and Random baselines on a small click table."""

from __future__ import annotations

import pytest

from learnrank.models.base import NotFittedError, serve
from learnrank.models.popularity import PopularityRecommender
from learnrank.models.random_baseline import RandomRecommender
from learnrank.operators.candidates import Pools, unscoped_pools

# Clicks of four learners on seven items. Totals: 101: 9, 103: 6, 106: 5, 102: 4, 105: 4, 104 and 107: 0.
TRAIN = [(11, 101, 5), (11, 102, 4), (12, 103, 6), (12, 101, 1), (13, 106, 5), (13, 105, 4), (14, 101, 3)]
ITEMS = range(101, 108)


@pytest.fixture(scope="module")
def data(spark):
    train = spark.createDataFrame(TRAIN, "user_id long, item_id long, weight long")
    users = spark.createDataFrame([(u,) for u in range(11, 15)], "user_id long")
    items = spark.createDataFrame([(i,) for i in ITEMS], "item_id long")
    return train, users, items


def lists(recs):
    out = {}
    for r in sorted(recs.collect(), key=lambda r: (r["user_id"], r["rank"])):
        out.setdefault(r["user_id"], []).append(r["item_id"])
    return out


def pool_of(spark, user, items):
    return Pools(
        spark.createDataFrame([(user, "p")], "user_id long, scope string"),
        spark.createDataFrame([(i, "p") for i in items], "item_id long, scope string"),
    )


def test_popularity_ranks_by_clicks_then_id(spark, data):
    train, users, items = data
    model = PopularityRecommender().fit(train, items)
    unseen = lists(model.recommend(unscoped_pools(users, items), 5))
    assert unseen == {11: [103, 106, 105, 104, 107], 12: [106, 102, 105, 104, 107], 13: [101, 103, 102, 104, 107], 14: [103, 106, 102, 105, 104]}
    everything = lists(model.recommend(unscoped_pools(users, items), 4, exclude_seen=False))
    assert set(map(tuple, everything.values())) == {(101, 103, 106, 102)}


def test_popularity_keeps_to_the_pool(spark, data):
    train, _, items = data
    model, pool = PopularityRecommender().fit(train, items), pool_of(spark, 13, [107, 105, 102, 101])
    assert lists(model.recommend(pool, 6)) == {13: [101, 102, 107]}
    assert lists(model.recommend(pool, 6, exclude_seen=False)) == {13: [101, 102, 105, 107]}


@pytest.mark.parametrize("k", [2, 4, 50])
def test_random_draws_unseen_items_repeatably(spark, data, k):
    train, users, items = data
    draw = lambda: lists(RandomRecommender(19).fit(train, items).recommend(unscoped_pools(users, items), k))
    got = draw()
    assert got == draw()
    for user in range(11, 15):
        unseen = set(ITEMS) - {i for u, i, _ in TRAIN if u == user}
        assert len(got[user]) == len(set(got[user])) == min(k, len(unseen))
        assert set(got[user]) <= unseen


def test_random_gives_the_whole_of_a_short_pool(spark, data):
    train, _, items = data
    got = lists(RandomRecommender(3).fit(train, items).recommend(pool_of(spark, 12, [103, 104, 106, 107]), 9))
    assert {u: sorted(x) for u, x in got.items()} == {12: [104, 106, 107]}


@pytest.mark.parametrize("model", [PopularityRecommender, RandomRecommender])
def test_models_need_training_data(spark, data, model):
    with pytest.raises(NotFittedError):
        model().recommend(unscoped_pools(*data[1:]), 2)


class Spy:
    """Records the pairs it is asked to score."""

    def __init__(self):
        self.seen = None

    def score(self, pairs):
        self.seen = pairs
        return pairs.withColumn("score", pairs["item_id"].cast("double"))


def test_any_model_scores_unseen_pool_items_only(spark, data):
    train, users, items = data
    pools = Pools(
        spark.createDataFrame([(11, "maths"), (11, "law"), (13, "law")], "user_id long, scope string"),
        spark.createDataFrame([(101, "maths"), (104, "maths"), (105, "law"), (107, "law")], "item_id long, scope string"),
    )
    spy = Spy()
    assert lists(serve(spy, pools, train, 2)) == {11: [107, 105], 13: [107]}
    assert sorted((r["user_id"], r["item_id"]) for r in spy.seen.collect()) == [(11, 104), (11, 105), (11, 107), (13, 107)]
    serve(spy, unscoped_pools(users, items), train, 2).collect()
    assert spy.seen.count() == 4 * 7 - len(TRAIN)
