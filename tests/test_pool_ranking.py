"""Lists from whole pools against lists from single pairs, on made-up clicks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from learnrank.operators.candidates import Pools
from learnrank.operators.metrics import evaluate, evaluate_hits, relevant_items, user_metrics
from learnrank.operators.pool_ranking import Component, rank_pools


def test_only_wanted_places_give_the_same_means(spark):
    # Made-up scores: an item's id modulo 7, upside down for the second key. Learner 5 has no pool, learner 4 no held-out item.
    pools = Pools(spark.createDataFrame([(u, "a") for u in range(5)], "user_id long, scope string"),
                  spark.createDataFrame([(i, "a") for i in range(20)], "item_id long, scope string"))
    train = spark.createDataFrame([(u, u, 1) for u in range(5)], "user_id long, item_id long, weight long")
    held_out = spark.createDataFrame([(u, i) for u in (0, 1, 2, 3, 5) for i in range(u, 20, 3)], "user_id long, item_id long")
    component = Component(lambda learner, items: {"s": items["item_id"] % 7.0}, spark.range(20).select(F.col("id").alias("item_id")))
    ranks = lambda **more: rank_pools(pools, train, [component], lambda pool: [((0,), pool["s"]), ((1,), -pool["s"])], 6, "key int", **more)
    relevant, keys = relevant_items(held_out), spark.createDataFrame([(0,), (1,), (2,)], "key int")
    hits = ranks(only=relevant)
    assert hits.count() == ranks().join(relevant, ["user_id", "item_id"], "left_semi").count() > 0
    expected = evaluate(user_metrics(ranks(), relevant.crossJoin(keys), [3, 6], by=["key"]), [3, 6], by=["key"], key_rows=keys)
    found = {(r["key"], r["k"]): r[2:] for r in evaluate_hits(hits, relevant, [3, 6], ["key"], keys).collect()}
    assert found == {(r["key"], r["k"]): pytest.approx(r[2:]) for r in expected.collect()} and len(found) == 6
