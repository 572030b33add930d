"""Random baseline: a seeded uniform sample of unseen pool items per learner.

The sample depends only on the seed, the user and the items, never on partitioning
or call order, so a recomputed task reproduces it.

Scoped pools are small (one or a few presentations per learner), so each unseen
pair gets a 64-bit hash of (seed, user, item) and the k smallest hashes win. The
unscoped pool holds the whole catalogue, so it is never materialised: each user
draws ``min(k, unseen)`` distinct positions among their unseen items with Floyd's
sampling algorithm, evaluated as a higher-order ``aggregate`` over k steps, and a
position is turned into an item ordinal by skipping the user's sorted seen
ordinals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank import config
from learnrank.models.base import NotFittedError
from learnrank.operators.candidates import Pools, remove_seen
from learnrank.operators.interactions import check_k
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ordinals import dense_ids
from learnrank.operators.ranking import top_k


def hash_order(seed: int, *cols) -> F.Column:
    """A deterministic pseudo-random 64-bit key of ``seed`` and the given columns."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), *cols)


def hashed_sample_topk(unseen_pairs: DataFrame, k: int, seed: int,
                       by: list[str] | None = None) -> DataFrame:
    """``user_id, rank, item_id``: the k unseen pairs with the smallest hash per user."""
    keyed = unseen_pairs.select(
        *(by or []), "user_id", "item_id", hash_order(seed, F.col("user_id"), F.col("item_id")).alias("_h")
    )
    ranked = top_k(keyed, k, order=[F.col("_h").asc(), F.col("item_id").asc()], by=by)
    return ranked.select(*(by or []), "user_id", "rank", "item_id")


def floyd_sample_topk(users: DataFrame, items: DataFrame, train: DataFrame, k: int,
                      seed: int) -> DataFrame:
    """``user_id, rank, item_id``: uniform k-sample of the items a user has not trained on.

    Work is linear in users times k plus training cells; no user-item product is built.
    """
    k = check_k(k)
    item_ord = dense_ids(items, "item_id")
    n_items = item_ord.count()
    fits = n_items <= config.BROADCAST_MAX_ROWS
    seen = join_catalogue(train.select("user_id", "item_id"), item_ord, ["item_id"], spread_by=["user_id"],
                          small_fits=fits)
    seen_lists = seen.groupBy("user_id").agg(
        F.sort_array(F.collect_list("ordinal")).alias("seen"), F.count(F.lit(1)).alias("n_seen")
    )
    base = users.select("user_id").join(seen_lists, "user_id", "left").select(
        "user_id",
        F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen"),
        (F.lit(n_items) - F.coalesce("n_seen", F.lit(0))).cast("long").alias("m"),
    )
    base = base.withColumn("take", F.least(F.lit(k).cast("long"), F.col("m"))).where(F.col("take") > 0)
    # Floyd: for j in m-take .. m-1, draw t in [0, j]; keep t if new, else keep j.
    positions = F.aggregate(
        F.sequence(F.col("m") - F.col("take"), F.col("m") - F.lit(1)),
        F.array().cast("array<bigint>"),
        lambda acc, j: F.when(
            F.array_contains(acc, F.pmod(hash_order(seed, F.col("user_id"), j), j + F.lit(1))),
            F.concat(acc, F.array(j)),
        ).otherwise(F.concat(acc, F.array(F.pmod(hash_order(seed, F.col("user_id"), j), j + F.lit(1))))),
    )
    drawn = base.select("user_id", "seen", F.explode(positions).alias("pos"))
    # The pos-th unseen ordinal: pos plus the number of seen ordinals skipped on the way.
    ordinal = F.col("pos") + F.aggregate(
        F.col("seen"), F.lit(0).cast("long"),
        lambda acc, s: F.when(s <= F.col("pos") + acc, acc + F.lit(1)).otherwise(acc),
    )
    picked = drawn.select("user_id", ordinal.alias("ordinal"),
                          hash_order(seed + 1, F.col("user_id"), F.col("pos")).alias("_h"))
    with_items = join_catalogue(picked, item_ord, ["ordinal"], spread_by=["user_id"], small_fits=fits)
    ranked = top_k(with_items, k, order=[F.col("_h").asc(), F.col("item_id").asc()])
    return ranked.select("user_id", "rank", "item_id")


class RandomRecommender:
    """Uniform sample without replacement of ``min(k, pool size)`` unseen pool items."""

    name = "Random"

    def __init__(self, seed: int = 0) -> None:
        self.seed = int(seed)
        self._train: DataFrame | None = None
        self._items: DataFrame | None = None

    def fit(self, train: DataFrame, items: DataFrame) -> "RandomRecommender":
        self._train = train
        self._items = items
        return self

    def _require_fit(self) -> None:
        if self._train is None:
            raise NotFittedError("this model has no training data yet")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Scores in [0, 1) from the seeded hash, for use through the generic harness."""
        self._require_fit()
        h = hash_order(self.seed, F.col("user_id"), F.col("item_id"))
        return pairs.withColumn("score", F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30)))

    def recommend(self, pools: Pools, k: int, exclude_seen: bool = True) -> DataFrame:
        """``user_id, rank, item_id`` for every user with a non-empty (unseen) pool."""
        self._require_fit()
        seen = self._train if exclude_seen else self._train.limit(0)
        if pools.scoped:
            return hashed_sample_topk(remove_seen(pools.pairs(), seen), k, self.seed)
        users = pools.user_scope.select("user_id")
        items = pools.item_scope.select("item_id")
        return floyd_sample_topk(users, items, seen, k, self.seed)
