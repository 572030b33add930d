"""A twenty-row log small enough to check the split and the evaluation by hand."""

from __future__ import annotations

import pytest

from learnrank.models.popularity import PopularityRecommender
from learnrank.operators.interactions import interaction_log
from learnrank.operators.metrics import evaluate, relevant_items, user_metrics
from learnrank.plans.split import build_split

# (user, item, day, clicks); presentation A holds items 10-14, B holds 20 and 21.
LOG = [
    (1, 10, -5, 2), (1, 10, -5, 3), (2, 10, 0, 1), (2, 11, 1, 4), (3, 20, 2, 9),
    (2, 20, 3, 1), (4, 12, 4, 4), (3, 21, 5, 2), (1, 10, 6, 1), (2, 11, 7, 1),
    (4, 12, 8, 1), (3, 20, 9, 1), (1, 10, 10, 1), (2, 10, 10, 1), (3, 21, 10, 1),
    (3, 20, 10, 1), (1, 12, 14, 1), (1, 10, 15, 1), (5, 13, 16, 1), (4, 11, 17, 1),
]
REGISTRATIONS = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (5, "A"), (6, "A")]
SITES = [(10, "A"), (11, "A"), (12, "A"), (13, "A"), (14, "A"), (20, "B"), (21, "B")]


@pytest.fixture(scope="module")
def split(spark):
    vle_rows = [(i, m, "x", "page", None, None) for i, m in SITES]
    vle = spark.createDataFrame(
        vle_rows, "id_site long, code_module string, code_presentation string, activity_type string, "
                  "week_from int, week_to int")
    reg = spark.createDataFrame([(u, m, "x", -10, None) for u, m in REGISTRATIONS],
                                "id_student long, code_module string, code_presentation string, "
                                "date_registration int, date_unregistration int")
    site_scope = dict(SITES)
    clicks = spark.createDataFrame(
        [(u, site_scope[i], "x", i, d, c) for u, i, d, c in LOG],
        "id_student long, code_module string, code_presentation string, id_site long, date int, sum_click long")
    return build_split(interaction_log(clicks), vle, reg, 0.2)


def test_cutoff_and_shape(split):
    assert split.cutoff == 10
    assert split.users.count() == 5 and split.items.count() == 6
    assert split.train.count() == 7 and split.test.count() == 4


def test_item_totals(split):
    model = PopularityRecommender().fit(split.train, split.items)
    totals = {r["item_id"]: r["score"] for r in model.item_scores.collect()}
    assert totals == {20: 12, 10: 9, 11: 5, 12: 5, 21: 3, 13: 0}


def test_popularity_lists(split):
    recs = PopularityRecommender().fit(split.train, split.items).recommend(split.pools, 4)
    got = {}
    for r in sorted(recs.collect(), key=lambda r: (r["user_id"], r["rank"])):
        got.setdefault(r["user_id"], []).append(r["item_id"])
    assert got == {1: [11, 12, 13], 2: [12, 21, 13], 5: [10, 11, 12, 13]}


@pytest.mark.parametrize("k,expected", [
    (2, (0.166667, 0.166667, 0.128951, 0.333333, 3)),
    (4, (0.166667, 0.5, 0.272510, 0.666667, 3)),
])
def test_evaluation(split, k, expected):
    recs = PopularityRecommender().fit(split.train, split.items).recommend(split.pools, 4)
    row = evaluate(user_metrics(recs, relevant_items(split.test), [k]), [k]).collect()[0]
    got = (round(row["precision"], 6), round(row["recall"], 6), round(row["ndcg"], 6), round(row["hit_rate"], 6),
           row["n_users"])
    assert got == expected


def test_train_and_test_clicks_add_up(split):
    dated = sum(c for _, _, d, c in LOG if d is not None)
    total = split.train.groupBy().sum("weight").first()[0] + split.test.groupBy().sum("weight").first()[0]
    assert total == dated
