"""Candidate pools.

A learner's course-scoped pool is the set of catalogue items, used somewhere in the
log, that belong to a presentation the learner registered on. Pools are kept in
factored form, ``user_scope(user_id, scope)`` and ``item_scope(item_id, scope)``:
their product by scope is the pool, and it is only materialised where a model must
score every pair. The unscoped pool is the same structure with one scope that holds
every item of the log.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnrank.functions.columns import scope_key
from learnrank.operators.interactions import distinct_items, distinct_users
from learnrank.operators.joins import fits_broadcast, join_catalogue

# Scope of the unscoped pool. Real scope keys always contain the separator, so the
# empty string cannot collide with one.
ALL_ITEMS_SCOPE = ""

#: Pool pairs that one task expands.
PAIRS_IN_TASK = 4_000_000


@dataclass(frozen=True)
class Pools:
    """Factored candidate pools.

    ``user_scope`` has distinct ``(user_id, scope)`` rows and ``item_scope`` has one
    row per item with its scope, so every pool pair arises exactly once.
    """

    user_scope: DataFrame
    item_scope: DataFrame
    scoped: bool = True
    items_fit: bool | None = None

    def catalogue_fits(self) -> bool:
        """Whether the item side is proved small enough to broadcast (counted once)."""
        if self.items_fit is None:
            object.__setattr__(self, "items_fit", fits_broadcast(self.item_scope))
        return bool(self.items_fit)

    def pairs(self) -> DataFrame:
        """Materialise ``(user_id, item_id)`` pool pairs."""
        return expand_pools(self)

    def sizes(self, users: DataFrame) -> DataFrame:
        """``user_id, pool_size`` for every row of ``users``; 0 for an empty pool."""
        return pool_sizes(self, users)


def observed_catalogue(vle: DataFrame, log: DataFrame) -> DataFrame:
    """Catalogue items that occur anywhere in the log: ``item_id, scope``.

    Items never clicked, and clicked ids missing from the catalogue, are absent.
    """
    catalogue = vle.select(
        F.col("id_site").alias("item_id"), scope_key("code_module", "code_presentation").alias("scope")
    )
    return catalogue.join(distinct_items(log), "item_id", "left_semi")


def registered_scopes(student_registration: DataFrame) -> DataFrame:
    """Distinct ``user_id, scope`` of the registrations; dates are ignored."""
    return (
        student_registration.select(
            F.col("id_student").alias("user_id"),
            scope_key("code_module", "code_presentation").alias("scope"),
        )
        .where(F.col("user_id").isNotNull() & F.col("scope").isNotNull())
        .distinct()
    )


def scoped_pools(log: DataFrame, vle: DataFrame, student_registration: DataFrame,
                 users: DataFrame | None = None) -> Pools:
    """Course-scoped pools of the log's users (or of ``users`` when given)."""
    who = distinct_users(log) if users is None else users.select("user_id")
    user_scope = registered_scopes(student_registration).join(who, "user_id", "left_semi")
    # The used catalogue is a subset of the catalogue table, so the catalogue's own
    # (cheap) row count bounds every item-keyed table derived from it.
    return Pools(user_scope, observed_catalogue(vle, log), scoped=True, items_fit=fits_broadcast(vle))


def unscoped_pools(users: DataFrame, items: DataFrame, items_fit: bool | None = None) -> Pools:
    """Every item for every user, as one shared scope."""
    return Pools(
        users.select("user_id", F.lit(ALL_ITEMS_SCOPE).alias("scope")),
        items.select("item_id", F.lit(ALL_ITEMS_SCOPE).alias("scope")),
        scoped=False,
        items_fit=items_fit,
    )


def unscoped_pools_of_log(log: DataFrame) -> Pools:
    """Unscoped pools over the distinct users and items of the log."""
    return unscoped_pools(distinct_users(log), distinct_items(log))


def expand_pools(pools: Pools) -> DataFrame:
    """``(user_id, item_id)`` for every pool pair.

    The scope side is broadcast when small; otherwise users are salted so that a
    presentation with many learners spreads over several tasks.
    """
    return join_catalogue(
        pools.user_scope.select("user_id", "scope"),
        pools.item_scope.select("item_id", "scope"),
        ["scope"],
        spread_by=["user_id"],
        small_fits=pools.catalogue_fits(),
    ).select("user_id", "item_id")


def scope_sizes(pools: Pools) -> DataFrame:
    """``scope, scope_size``: number of pool items of each scope."""
    return pools.item_scope.groupBy("scope").agg(F.count(F.lit(1)).cast("long").alias("scope_size"))


def pool_sizes(pools: Pools, users: DataFrame) -> DataFrame:
    """Pool size of each user in ``users`` before seen items are removed.

    An item belongs to one scope, so a pool's size is the sum of its scopes' sizes;
    no pool pair is materialised.
    """
    sizes = scope_sizes(pools)
    per_user = (
        join_catalogue(pools.user_scope, sizes, ["scope"], spread_by=["user_id"],
                       small_fits=pools.catalogue_fits())
        .groupBy("user_id")
        .agg(F.sum("scope_size").cast("long").alias("pool_size"))
    )
    return (
        users.select("user_id")
        .join(per_user, "user_id", "left")
        .select("user_id", F.coalesce("pool_size", F.lit(0)).cast("long").alias("pool_size"))
    )


def candidate_stats(sizes: DataFrame) -> DataFrame:
    """``n_users, min_size, median_size, mean_size, max_size`` of a pool-size table.

    The median is exact (mean of the two middle values for an even count) and is
    truncated toward zero.
    """
    return sizes.agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.min("pool_size").cast("long").alias("min_size"),
        F.percentile(F.col("pool_size"), F.lit(0.5)).cast("long").alias("median_size"),
        F.avg("pool_size").cast("double").alias("mean_size"),
        F.max("pool_size").cast("long").alias("max_size"),
    )


def scope_item_lists(observed: DataFrame) -> DataFrame:
    """``scope, items, n_items``: sorted distinct used items of each scope.

    A list holds one presentation's catalogue, which is bounded by the catalogue.
    """
    return observed.groupBy("scope").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.count_distinct("item_id").cast("long").alias("n_items"),
    )


def user_scope_lists(student_registration: DataFrame) -> DataFrame:
    """``user_id, scopes``: sorted distinct registered scopes of each student."""
    return registered_scopes(student_registration).groupBy("user_id").agg(
        F.sort_array(F.collect_set("scope")).alias("scopes")
    )


def unseen_pairs(pools: Pools, train: DataFrame) -> DataFrame:
    """``(user_id, item_id)`` of every pool pair without a training cell."""
    if not pools.scoped:
        return remove_seen(pools.pairs(), train)
    return _learners_with_items(pools, train).select("user_id", F.explode(F.array_except("_items", "_seen")).alias("item_id"))


def flagged_pairs(pools: Pools, train: DataFrame) -> DataFrame:
    """``user_id, item_id, seen`` of every course-scoped pool pair; ``seen`` ones have a training cell."""
    def flagged(items: Column, seen: bool) -> Column:
        return F.transform(items, lambda x: F.struct(x.alias("item_id"), F.lit(seen).alias("seen")))

    sides = flagged(F.array_except("_items", "_seen"), False), flagged(F.array_intersect("_items", "_seen"), True)
    return _learners_with_items(pools, train).select("user_id", F.explode(F.concat(*sides)).alias("_p")).select("user_id", "_p.*")


def _learners_with_items(pools: Pools, train: DataFrame) -> DataFrame:
    """``user_id, _seen, _items``: a learner's used items and, per row, the pool items of one presentation.

    Pairs that are expanded from these rows lie together by learner, so nothing that is joined or
    ranked by learner moves them again.
    """
    seen = train.groupBy("user_id").agg(F.collect_set("item_id").alias("_seen"))
    items = pools.item_scope.groupBy("scope").agg(F.collect_list("item_id").alias("_items"))
    learners = spread_learners(pools).join(seen, "user_id", "left").withColumn(
        "_seen", F.coalesce("_seen", F.array().cast("array<bigint>")))
    return join_catalogue(learners, items, ["scope"], spread_by=["user_id"], small_fits=pools.catalogue_fits())


def learner_tasks(pools: Pools) -> int:
    """So many tasks that each has a bounded number of pool pairs when learners are dealt to them."""
    learners = pools.user_scope.groupBy("scope").agg(F.count(F.lit(1)).alias("_n"))
    pairs = learners.join(scope_sizes(pools), "scope").agg(F.sum(F.col("_n") * F.col("scope_size"))).first()[0] or 0
    return max(learners.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_IN_TASK))


def spread_learners(pools: Pools) -> DataFrame:
    """``user_id, scope`` dealt by learner, a bounded number of pool pairs to a task."""
    return pools.user_scope.select("user_id", "scope").repartition(learner_tasks(pools), "user_id")


def remove_seen(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Drop pool pairs the user has a training cell on (cells count whatever their weight)."""
    return pairs.join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
