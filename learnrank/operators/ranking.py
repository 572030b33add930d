"""Top-K ranking harness shared by every recommender.

A model only adds a ``score`` to candidate pairs. Removing seen items and keeping
the first K per user are done here, once, with a window partitioned by user (and
by any extra key such as a fold), which Spark turns into a per-group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnrank.operators.candidates import Pools, remove_seen, scope_sizes
from learnrank.operators.interactions import check_k
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ordinals import ordinal_by


def top_k(scored: DataFrame, k: int, order: list[Column] | None = None,
          by: list[str] | None = None) -> DataFrame:
    """Keep ranks 1..k per user: ``*by, user_id, rank, item_id, <other columns>``.

    The default order is ``score`` descending, then ``item_id`` ascending, so every
    ranking is a total order.
    """
    k = check_k(k)
    keys = (by or []) + ["user_id"]
    sort = order or [F.col("score").desc(), F.col("item_id").asc()]
    w = Window.partitionBy(*keys).orderBy(*sort)
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    rest = [c for c in scored.columns if c not in keys + ["item_id"]]
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "item_id", *rest)


def rank_items_in_scope(item_scores: DataFrame, pools: Pools) -> DataFrame:
    """``scope, scope_rank, item_id, score``: each scope's items by score, then id.

    Scoped rankings use a window per scope, which holds one presentation's
    catalogue. The single unscoped scope holds every item, so it is ranked with
    range-bucketed ordinals instead of a one-task window.
    """
    scored = pools.item_scope.select("item_id", "scope").join(item_scores, "item_id")
    order = [F.col("score").desc(), F.col("item_id").asc()]
    if pools.scoped:
        w = Window.partitionBy("scope").orderBy(*order)
        return scored.select("scope", F.row_number().over(w).alias("scope_rank"), "item_id", "score")
    # Most items of a large catalogue are hardly used, so their equal scores are cut by id.
    ranked = ordinal_by(scored, order, -F.col("score").cast("double"), out="_ord", tie_key=F.col("item_id"))
    return ranked.select("scope", (F.col("_ord") + 1).alias("scope_rank"), "item_id", "score")


def shared_score_topk(item_scores: DataFrame, pools: Pools, train: DataFrame, k: int) -> DataFrame:
    """Top-k unseen pool items per user for a score that depends on the item only.

    Each scope's items are ranked once. A user can need at most the first
    ``k + n_seen`` items of each registered scope, where ``n_seen`` counts the
    user's training items, so only that prefix is joined on ``(scope, scope_rank)``;
    seen items are removed and a window keeps the first k. The work is linear in
    users times k plus training cells, instead of users times pool size.

    Returns ``user_id, rank, item_id, score``.
    """
    k = check_k(k)
    ranked = rank_items_in_scope(item_scores, pools)
    sizes = scope_sizes(pools)
    n_seen = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    need = pools.user_scope.select("user_id", "scope").join(n_seen, "user_id", "left")
    fits = pools.catalogue_fits()
    need = join_catalogue(need, sizes, ["scope"], spread_by=["user_id"], small_fits=fits)
    need = need.select(
        "user_id",
        "scope",
        F.explode(
            F.sequence(
                F.lit(1),
                F.least(F.lit(k) + F.coalesce(F.col("n_seen"), F.lit(0)), F.col("scope_size")).cast("int"),
            )
        ).alias("scope_rank"),
    )
    cands = join_catalogue(need, ranked, ["scope", "scope_rank"], spread_by=["user_id"], small_fits=fits)
    unseen = remove_seen(cands.select("user_id", "item_id", "score"), train)
    return top_k(unseen, k)


def score_pool_topk(scored_pairs: DataFrame, train: DataFrame, k: int,
                    by: list[str] | None = None) -> DataFrame:
    """Harness for a model that scores each pool pair: drop seen pairs, keep top-k."""
    keys = (by or [])
    seen = train.select(*keys, "user_id", "item_id")
    unseen = scored_pairs.join(seen, keys + ["user_id", "item_id"], "left_anti")
    return top_k(unseen, k, by=by)


def recommendation_lists(recs: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, items``: each user's items in rank order; empty when none.

    A list holds at most k items, so collecting it per user is bounded.
    """
    lists = recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("_ranked")
    ).select("user_id", F.col("_ranked.item_id").alias("items"))
    return users.select("user_id").join(lists, "user_id", "left").select(
        "user_id", F.coalesce("items", F.array().cast("array<bigint>")).alias("items")
    )
