"""Lists and reports of all models against scores worked out with NumPy on the smallest tables."""

from __future__ import annotations

import csv
import glob
import math
import os
import tempfile
from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from learnrank.plans import evaluation, models_jobs


def scaled(values: dict) -> dict:
    low, high = min(values.values()), max(values.values())
    return {i: (v - low) / (high - low) if high > low else 0.0 for i, v in values.items()}


def ranked(values: dict, k: int = 10) -> list:
    return sorted(values, key=lambda i: (-round(values[i], 6), i))[:k]


@pytest.fixture(scope="module")
def world(small_dir):
    """Training cells, held-out items, pools and every model's scores, all as plain dictionaries."""
    def table(name):
        return pd.read_parquet(os.path.join(small_dir, f"{name}.parquet"))

    log, vle, reg, marks = (table(t) for t in ("student_vle", "vle", "student_registration", "student_assessment"))
    cutoff = math.trunc(np.quantile(log.date.dropna(), 0.8))
    train = log[log.date <= cutoff].groupby(["id_student", "id_site"]).sum_click.sum()
    test = defaultdict(set)
    for u, i in log[log.date > cutoff][["id_student", "id_site"]].drop_duplicates().itertuples(index=False):
        test[u].add(i)
    users, items = sorted(log.id_student.unique()), sorted(log.id_site.unique())
    row, col = {u: n for n, u in enumerate(users)}, {i: n for n, i in enumerate(items)}
    matrix = np.zeros((len(users), len(items)))
    for (u, i), w in train.items():
        matrix[row[u], col[i]] = w - train.mean()
    a, s, b = np.linalg.svd(matrix, full_matrices=False)
    low_rank = train.mean() + (a[:, :20] * s[:20]) @ b[:20]

    types = vle.activity_type.value_counts()
    vectors = defaultdict(dict)
    for v in vle.itertuples():
        vectors[v.id_site]["type:" + (v.activity_type if types[v.activity_type] >= 10 else "other")] = 1.0
        vectors[v.id_site][f"scope:{v.code_module}_{v.code_presentation}"] = 1.0
        for c in ("week_from", "week_to"):
            if not pd.isna(getattr(v, c)):
                spread = vle[c].max() - vle[c].min()
                vectors[v.id_site][c] = (getattr(v, c) - vle[c].min()) / spread if spread else 0.0
    features = pd.DataFrame.from_dict(vectors, orient="index").fillna(0.0)

    used = defaultdict(set)
    for u, i in train.index:
        used[u].add(i)
    known = marks[marks.score.notna() & (marks.date_submitted <= cutoff)].groupby("id_student").score.mean()
    outcome = {i: np.nanmean([known.get(u, np.nan) for u in users if i in used[u]] or [0.0]) / 100 for i in items}
    pools = defaultdict(set)
    for r in reg.itertuples():
        same = (vle.code_module == r.code_module) & (vle.code_presentation == r.code_presentation)
        pools[r.id_student] |= set(vle[same].id_site) & set(items)

    popularity = train.groupby("id_site").sum()

    def lists(u, pool):
        profile = features.loc[[i for i in sorted(used[u]) if i in features.index]].mean().fillna(0.0)
        norms = np.linalg.norm(features, axis=1) * np.linalg.norm(profile)
        cosine = dict(zip(features.index, np.divide(features @ profile, norms, out=np.zeros(len(norms)), where=norms > 0)))
        cf = {i: round(low_rank[row[u], col[i]], 6) for i in pool}
        content = {i: round(cosine[i], 6) for i in pool}
        out = {i: round(float(np.nan_to_num(outcome[i])), 6) for i in pool}
        parts = [scaled(x) for x in (cf, content, out)]
        return {"Popularity": ranked({i: popularity.get(i, 0) for i in pool}), "SVD": ranked(cf),
                "Content": ranked(content), "Hybrid": ranked({i: sum(p[i] for p in parts) / 3 for i in pool})}

    hidden = {u: lists(u, pools[u] - used[u]) for u in users if pools[u] - used[u]}
    kept = {u: lists(u, pools[u]) for u in users if pools[u]}
    return SimpleNamespace(test=test, used=used, hidden=hidden, kept=kept, users=users, cutoff=cutoff, marks=marks,
                           features=features, catalogue=set().union(*pools.values()))


def as_lists(df) -> dict:
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r["user_id"], r["rank"])):
        out[r["user_id"]].append(r["item_id"])
    return dict(out)


def test_switching_and_comparison_put_the_single_lists_together(spark, small_dir, world):
    switched = models_jobs.switching_topk_job(spark, small_dir, threshold=12)
    expected = {u: x["SVD" if len(world.used[u]) > 12 else "Content"] for u, x in world.hidden.items()}
    assert {u: set(x) for u, x in as_lists(switched).items()} == {u: set(x) for u, x in expected.items()}
    for r in models_jobs.model_comparison_job(spark, small_dir).collect():
        mine = world.hidden[r["user_id"]]
        assert r["popularity_item"] == mine["Popularity"][r["rank"] - 1]
        assert r["content_item"] in mine["Content"] and r["svd_item"] in mine["SVD"]


def test_als_lists_are_whole_and_unseen(spark, small_dir, world):
    lists = as_lists(models_jobs.als_topk_job(spark, small_dir))
    assert {u: len(x) for u, x in lists.items()} == {u: len(x["SVD"]) for u, x in world.hidden.items()}
    assert all(len(set(x)) == len(x) and not set(x) & world.used[u] for u, x in lists.items())


@pytest.mark.parametrize("scoped,name", [(True, "baseline_results.csv"), (False, "baseline_results_no_course_scoping.csv")])
def test_leaderboard_and_its_csv(spark, small_dir, scratch_dir, world, scoped, name):
    rows = evaluation.evaluation_run(spark, small_dir, scoped=scoped, results_dir=scratch_dir).collect()
    assert sorted((r["model"], r["k"]) for r in rows) == [(m, k) for m in ("Popularity", "Random") for k in (5, 10, 20)]
    assert all(r["n_users"] == len(world.test) for r in rows)
    if scoped:
        hits = [len(set(world.hidden.get(u, {}).get("Popularity", [])) & rel) for u, rel in world.test.items()]
        found = next(r for r in rows if (r["model"], r["k"]) == ("Popularity", 10))
        assert found["precision"] == pytest.approx(np.mean(hits) / 10)
    part, = glob.glob(os.path.join(scratch_dir, name, "part-*.csv"))
    with open(part) as fh:
        header, *table = csv.reader(fh)
    metrics = ["precision", "recall", "ndcg", "hit_rate"]
    assert header == ["model", "k", *(f"{m}@5" for m in metrics), "n_users",
                      *(f"{m}@{k}" for k in (10, 20) for m in metrics)]
    assert [line[:2] for line in table] == [[m, k] for m in ("Popularity", "Random") for k in ("5", "10", "20")]
    for line in table:
        assert all((value != "") == column.endswith(f"@{line[1]}") for column, value in zip(header, line) if "@" in column)
