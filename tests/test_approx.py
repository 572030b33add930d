"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnrank.operators.candidates import scoped_pools
from learnrank.operators.interactions import distinct_users, interaction_log
from learnrank.plans import approx
from learnrank.sources.tables import read_table


def rank_ok(values, x, q, eps):
    n = len(values)
    at_most = sum(1 for v in values if v <= x)
    below = sum(1 for v in values if v < x)
    return at_most >= (q - eps) * n and below <= (q + eps) * n


def test_approx_cutoff_rank(spark, mid_dir):
    cutoff = approx.approx_temporal_cutoff_job(spark, mid_dir).first()["cutoff"]
    days = [r[0] for r in read_table(spark, mid_dir, "student_vle").where("date IS NOT NULL").select("date").collect()]
    assert cutoff in set(days)
    assert rank_ok(days, cutoff, 0.8, 0.01)


def test_approx_cutoff_rejects_bad_fraction(spark, mid_dir):
    with pytest.raises(ValueError):
        approx.approx_temporal_cutoff_job(spark, mid_dir, test_fraction=1.0)


@pytest.mark.parametrize("job,key,exact_key,where", [
    (approx.approx_item_reach_job, "item_id", "id_site", None),
    (approx.approx_daily_active_students_job, "day", "date", "date IS NOT NULL"),
])
def test_distinct_estimates(spark, mid_dir, job, key, exact_key, where):
    clicks = read_table(spark, mid_dir, "student_vle")
    if where:
        clicks = clicks.where(where)
    exact = {r[0]: r[1] for r in clicks.groupBy(exact_key).agg(F.count_distinct("id_student")).collect()}
    got = {r[key]: r["n_students"] for r in job(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(1 for e in errors if e <= 0.05) >= 0.95 * len(errors)


def test_pool_size_quantiles(spark, mid_dir):
    log = interaction_log(read_table(spark, mid_dir, "student_vle"))
    users = distinct_users(log)
    pools = scoped_pools(log, read_table(spark, mid_dir, "vle"), read_table(spark, mid_dir, "student_registration"), users)
    sizes = [r["pool_size"] for r in pools.sizes(users).collect()]
    got = {r["q"]: r["pool_size"] for r in approx.approx_pool_size_quantiles_job(spark, mid_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert rank_ok(sizes, v, q, 0.01)
