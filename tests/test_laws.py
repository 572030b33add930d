"""Properties that must hold whatever the data: pools, sampling, ordinals, joins."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnrank import config
from learnrank.functions.columns import student_t_two_sided_p
from learnrank.models.random_baseline import RandomRecommender
from learnrank.operators.candidates import Pools, flagged_pairs, remove_seen, unseen_pairs
from learnrank.operators.joins import hot_keys, join_catalogue
from learnrank.operators.ordinals import ordinal_by
from learnrank.plans.evaluation import model_recommendations
from learnrank.plans.split import split_from_folder


@pytest.fixture(scope="module")
def odd_split(spark, odd_dir):
    return split_from_folder(spark, odd_dir)


def test_recommendations_are_unseen_and_in_pool(odd_split):
    recs = model_recommendations(odd_split, "Popularity", 10)
    pool = odd_split.pools.pairs()
    assert recs.join(odd_split.train, ["user_id", "item_id"], "left_semi").count() == 0
    assert recs.join(pool, ["user_id", "item_id"], "left_anti").count() == 0


def test_ranks_have_no_gaps(odd_split):
    recs = model_recommendations(odd_split, "Popularity", 10)
    bad = recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).where("m <> n")
    assert bad.count() == 0


@pytest.mark.parametrize("scoped", [True, False])
def test_random_sample_laws(spark, odd_split, scoped):
    k = 10
    recs = model_recommendations(odd_split, "Random", k, scoped=scoped, seed=3)
    pools = odd_split.pools_for(scoped)
    unseen = remove_seen(pools.pairs(), odd_split.train)
    sizes = unseen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    got = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.count_distinct("item_id").alias("d"))
    joined = sizes.join(got, "user_id", "left").fillna(0)
    assert joined.where(F.col("c") != F.least(F.col("n"), F.lit(k))).count() == 0
    assert joined.where(F.col("c") != F.col("d")).count() == 0
    assert recs.join(unseen, ["user_id", "item_id"], "left_anti").count() == 0


def test_random_ignores_partitioning_and_depends_on_seed(spark, odd_split):
    a = {tuple(r) for r in model_recommendations(odd_split, "Random", 5, seed=1).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in model_recommendations(odd_split, "Random", 5, seed=1).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = {tuple(r) for r in model_recommendations(odd_split, "Random", 5, seed=2).collect()}
    assert a == b
    assert a != c


def test_floyd_sample_is_roughly_uniform(spark):
    users = spark.range(4000).select(F.col("id").alias("user_id"))
    items = spark.range(10).select(F.col("id").alias("item_id"))
    train = spark.createDataFrame([(u, 0, 1) for u in range(4000)], "user_id long, item_id long, weight long")
    from learnrank.operators.candidates import unscoped_pools

    recs = RandomRecommender(5).fit(train, items).recommend(unscoped_pools(users, items), 3)
    counts = {r["item_id"]: r["count"] for r in recs.groupBy("item_id").count().collect()}
    assert 0 not in counts
    expected = 4000 * 3 / 9
    assert all(abs(c - expected) < 0.15 * expected for c in counts.values())


def test_ordinals_with_many_buckets(spark):
    ids = spark.createDataFrame([(i * 7 % 1000,) for i in range(1000)], "id long").distinct()
    got = ordinal_by(ids, [F.col("id").asc()], F.col("id"), rows_per_bucket=37)
    rows = sorted((r["id"], r["ordinal"]) for r in got.collect())
    assert rows == [(v, n) for n, v in enumerate(sorted(r[0] for r in rows))]


def test_ordinals_spread_a_common_score_over_buckets(spark):
    # Two thirds of the items score 0.
    items = spark.range(900).select(F.col("id").alias("item_id"), F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(0).alias("score"))
    order = [F.col("score").desc(), F.col("item_id").asc()]
    got = ordinal_by(items, order, -F.col("score"), rows_per_bucket=50, tie_key=F.col("item_id"))
    rows = sorted(got.collect(), key=lambda r: (-r["score"], r["item_id"]))
    assert [r["ordinal"] for r in rows] == list(range(900))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_broadcast_join(spark, how):
    # Two thirds of the large side share one key, so the sample marks it hot.
    big = spark.range(20000).select(
        F.col("id").alias("user_id"),
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 11).cast("string")))
        .alias("scope"))
    small = spark.createDataFrame([(i, "hot" if i < 20 else f"s{i % 7}") for i in range(60)],
                                  "item_id long, scope string")
    a = sorted(tuple(r) for r in join_catalogue(big, small, ["scope"], how, ["user_id"], small_fits=True).collect())
    b = sorted(tuple(r) for r in join_catalogue(big, small, ["scope"], how, ["user_id"], small_fits=False).collect())
    assert a == b and len(a) > 0
    assert hot_keys(big, ["scope"]).collect()[0]["scope"] == "hot"
    before = config.BROADCAST_MAX_ROWS
    config.BROADCAST_MAX_ROWS = 0
    try:
        c = sorted(tuple(r) for r in join_catalogue(big, small, ["scope"], how, ["user_id"]).collect())
    finally:
        config.BROADCAST_MAX_ROWS = before
    assert a == c


def test_pools_expanded_by_learner_hold_the_same_pairs(spark):
    user_scope = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "b"), (4, "none")], "user_id long, scope string")
    item_scope = spark.createDataFrame([(10, "a"), (11, "a"), (12, "a"), (20, "b")], "item_id long, scope string")
    train = spark.createDataFrame([(1, 10, 3), (1, 20, 1), (2, 99, 1), (3, 20, 2)], "user_id long, item_id long, weight long")
    pools = Pools(user_scope, item_scope)
    pairs = unseen_pairs(pools, train)
    expected = {(1, 11), (1, 12), (2, 10), (2, 11), (2, 12)}
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)
    assert {tuple(r) for r in flagged_pairs(pools, train).collect()} == {(u, i, False) for u, i in expected} | {
        (1, 10, True), (1, 20, True), (3, 20, True)}
    assert {r["n"] for r in pairs.withColumn("p", F.spark_partition_id()).groupBy("user_id").agg(
        F.count_distinct("p").alias("n")).collect()} == {1}


@pytest.mark.parametrize("t,dof,p", [(2.776445, 4, 0.05), (1.0, 1, 0.5), (3.182446, 3, 0.05),
                                     (4.302653, 2, 0.05), (2.570582, 5, 0.05), (0.0, 4, 1.0)])
def test_student_t_p_values(spark, t, dof, p):
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), dof).alias("p")).first()["p"]
    assert got == pytest.approx(p, abs=1e-5)
    assert not math.isnan(got)
