"""Content-based model over catalogue features.

Item features are sparse ``(item_id, feature, value)`` rows: a one-hot activity type
(rare types bucketed as ``type:other``), min-max scaled planned weeks, and the
presentation. Vectors are kept as maps whose entries are sorted by feature name,
so two items with equal features always get bit-identical scores. A learner's
profile is the mean vector of the distinct catalogue items of their training
cells; an item scores the cosine between its vector and the profile.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnrank.functions.arrays import rounded, weighted_sum
from learnrank.functions.columns import scope_key
from learnrank.operators.candidates import Pools, remove_seen
from learnrank.operators.joins import fits_broadcast, join_catalogue
from learnrank.operators.pool_ranking import Component, Pool
from learnrank.operators.ranking import top_k

# Scores are rounded to this many decimals before ranking, so values that are
# equal in exact arithmetic tie and fall back to the item id.
SCORE_DECIMALS = 12

WEEK_COLUMNS = ("week_from", "week_to")


def item_content_features(vle: DataFrame, min_count: int = 10) -> DataFrame:
    """``item_id, feature, value`` for every catalogue item.

    ``type:<activity_type>`` (as stored) is 1, with types on fewer than ``min_count``
    catalogue rows renamed ``type:other``; ``week_from`` and ``week_to`` are scaled to
    [0, 1] over the column's non-null values (0 when constant, no row when null);
    ``scope:<module>_<presentation>`` is 1.
    """
    type_counts = vle.groupBy("activity_type").agg(F.count(F.lit(1)).alias("_n"))
    typed = join_catalogue(vle, type_counts, ["activity_type"], how="left", spread_by=["id_site"],
                           small_fits=fits_broadcast(type_counts))
    type_feature = F.when(F.col("_n") >= F.lit(min_count), F.concat(F.lit("type:"), F.col("activity_type"))) \
        .otherwise(F.lit("type:other"))
    bounds = vle.agg(*[F.min(c).alias(f"{c}_min") for c in WEEK_COLUMNS],
                     *[F.max(c).alias(f"{c}_max") for c in WEEK_COLUMNS]).first()
    entries = [
        F.struct(type_feature.alias("feature"), F.lit(1.0).alias("value")),
        F.struct(F.concat(F.lit("scope:"), scope_key()).alias("feature"), F.lit(1.0).alias("value")),
    ]
    for c in WEEK_COLUMNS:
        lo, hi = bounds[f"{c}_min"], bounds[f"{c}_max"]
        if lo is None:
            continue
        scaled = F.lit(0.0) if hi == lo else (F.col(c) - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
        entries.append(F.struct(F.lit(c).alias("feature"),
                                F.when(F.col(c).isNotNull(), scaled).alias("value")))
    return (
        typed.select(F.col("id_site").alias("item_id"), F.explode(F.array(*entries)).alias("_f"))
        .select("item_id", "_f.feature", "_f.value")
        .where(F.col("value").isNotNull() & F.col("feature").isNotNull())
    )


def _norm(entries: Column) -> Column:
    return F.sqrt(F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"]))


def item_vectors(features: DataFrame) -> DataFrame:
    """``item_id, vec, norm``: each item's features as a key-sorted map and its length."""
    grouped = features.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("_e")
    )
    return grouped.select("item_id", F.map_from_entries("_e").alias("vec"), _norm(F.col("_e")).alias("norm"))


def dot(a: Column, b: Column) -> Column:
    """Sparse dot product of two ``map<string,double>`` vectors, iterating over ``a``."""
    return F.aggregate(
        F.map_entries(a), F.lit(0.0),
        lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at(b, e["key"]), F.lit(0.0)),
    )


def cosine(a: Column, na: Column, b: Column, nb: Column) -> Column:
    """Cosine of two map vectors with known norms; 0 when a norm is 0 or missing."""
    valid = na.isNotNull() & nb.isNotNull() & (na > 0) & (nb > 0)
    return F.when(valid, F.round(dot(a, b) / (na * nb), SCORE_DECIMALS)).otherwise(F.lit(0.0))


def user_profiles(train: DataFrame, features: DataFrame, items_fit: bool | None = None) -> DataFrame:
    """``user_id, profile, pnorm``: mean feature vector over the user's distinct catalogue items.

    Items without features (not in the catalogue) do not count.
    """
    pairs = train.select("user_id", "item_id").distinct()
    with_feats = join_catalogue(pairs, features, ["item_id"], spread_by=["user_id"], small_fits=items_fit)
    n_items = join_catalogue(pairs, features.select("item_id").distinct(), ["item_id"], "left_semi",
                             spread_by=["user_id"], small_fits=items_fit).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"))
    sums = with_feats.groupBy("user_id", "feature").agg(F.sum("value").alias("_s"))
    means = sums.join(n_items, "user_id").select("user_id", "feature", (F.col("_s") / F.col("_n")).alias("value"))
    grouped = means.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("_e"))
    return grouped.select("user_id", F.map_from_entries("_e").alias("profile"), _norm(F.col("_e")).alias("pnorm"))


def content_scores(pairs: DataFrame, vectors: DataFrame, profiles: DataFrame,
                   items_fit: bool | None = None) -> DataFrame:
    """Add ``score`` = cosine(profile, item vector) to ``(user_id, item_id)`` pairs.

    Users without a profile and items without a vector score 0.
    """
    with_items = join_catalogue(pairs, vectors, ["item_id"], how="left", spread_by=["user_id"],
                                small_fits=items_fit)
    with_users = with_items.join(profiles, "user_id", "left")
    return with_users.select(
        *[c for c in pairs.columns],
        cosine(F.col("vec"), F.col("norm"), F.col("profile"), F.col("pnorm")).alias("score"),
    )


class ContentRecommender:
    """Ranks unseen pool items by cosine similarity to the learner's profile."""

    name = "Content"

    def __init__(self, features: DataFrame) -> None:
        self.features = features
        self.vectors = item_vectors(features)
        self.items_fit = fits_broadcast(self.vectors)
        self.profiles: DataFrame | None = None

    def fit(self, train: DataFrame, items: DataFrame | None = None) -> "ContentRecommender":
        self.profiles = user_profiles(train, self.features, self.items_fit)
        return self

    def score(self, pairs: DataFrame) -> DataFrame:
        if self.profiles is None:
            raise RuntimeError("fit() must be called before score()")
        return content_scores(pairs, self.vectors, self.profiles, self.items_fit)

    def component(self) -> Component:
        """The model's score ``content`` for whole pools."""
        if self.profiles is None:
            raise RuntimeError("fit() must be called before component()")

        def score(learner: dict, items: dict) -> Pool:
            profile, (names, values) = dict(learner["profile"] or ()), items["vec"]
            norms = items["norm"] * (learner["pnorm"] or 0.0)
            products = np.zeros(len(norms)) + weighted_sum([profile.get(name, 0.0) for name in names], values)
            return {"content": rounded(np.divide(products, norms, out=np.zeros(len(norms)), where=norms > 0), SCORE_DECIMALS)}

        return Component(score, self.vectors, self.profiles)
    def recommend(self, pools: Pools, train: DataFrame, k: int) -> DataFrame:
        """``user_id, rank, item_id, score``: the same lists as from scoring every unseen pool pair.

        Items of a scope with equal features have equal scores, so each learner's profile is
        compared with every class of items once. Classes are taken in falling order of the score
        until they hold k unseen items, and only their first members are looked at.
        """
        if self.profiles is None:
            raise RuntimeError("fit() must be called before recommend()")
        features = self.vectors.withColumn("entries", F.map_entries("vec"))
        alike = Window.partitionBy("scope", "entries")
        members = (pools.item_scope.select("item_id", "scope").join(features, "item_id", "left").withColumns({
            "class_id": F.min("item_id").over(alike), "size": F.count(F.lit(1)).over(alike),
            "place": F.row_number().over(alike.orderBy("item_id")),
        }).drop("entries"))
        fits = pools.catalogue_fits()
        classes = members.where(F.col("place") == 1).select("scope", "class_id", "size", "vec", "norm")
        seen = join_catalogue(train.select("user_id", "item_id"), members.select("item_id", "class_id"), ["item_id"],
                              spread_by=["user_id"], small_fits=fits)
        n_seen = seen.groupBy("user_id", "class_id").agg(F.count(F.lit(1)).alias("n_seen"))
        pairs = join_catalogue(pools.user_scope.select("user_id", "scope"), classes, ["scope"], spread_by=["user_id"], small_fits=fits)
        scored = pairs.join(self.profiles, "user_id", "left").join(n_seen, ["user_id", "class_id"], "left").select(
            "user_id", "class_id", "size", F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
            cosine(F.col("vec"), F.col("norm"), F.col("profile"), F.col("pnorm")).alias("score"))
        unseen = F.sum(F.col("size") - F.col("n_seen"))
        better = Window.partitionBy("user_id").orderBy(F.desc("score"))
        ahead = unseen.over(better) - unseen.over(Window.partitionBy("user_id", "score"))
        wanted = scored.withColumn("ahead", ahead).where((F.col("ahead") < k) & (F.col("size") > F.col("n_seen")))
        first = wanted.select("user_id", "class_id", "score", F.explode(
            F.sequence(F.lit(1), F.least(F.col("size"), F.col("n_seen") + k).cast("int"))).alias("place"))
        items = join_catalogue(first, members.select("class_id", "place", "item_id"), ["class_id", "place"],
                               spread_by=["user_id"], small_fits=fits)
        return top_k(remove_seen(items.select("user_id", "item_id", "score"), train), k).select("user_id", "rank", "item_id", "score")


def item_similarity(features: DataFrame, top_n: int = 10) -> DataFrame:
    """``item_id, rank, other_item_id, similarity``: most similar items within a presentation.

    Items with equal feature maps form a class. Similarities are computed between
    classes of the same presentation, so the quadratic step is over distinct
    feature vectors, not items. For each class only the first ``top_n + 1`` members
    (by id) of every other class can reach its neighbour list, so the candidate list
    of a class has at most ``top_n + 1`` entries per class pair before the window
    keeps ``top_n + 1``; each item then drops itself and keeps ``top_n``.
    """
    vecs = item_vectors(features)
    scoped = join_catalogue(
        vecs,
        features.where(F.col("feature").startswith("scope:")).select("item_id", F.col("feature").alias("scope")),
        ["item_id"], spread_by=["item_id"],
    )
    scoped = scoped.withColumn("cls", F.map_entries("vec"))
    members = scoped.withColumn(
        "member_rank", F.row_number().over(Window.partitionBy("scope", "cls").orderBy("item_id"))
    )
    classes = scoped.groupBy("scope", "cls").agg(F.first("vec").alias("vec"), F.first("norm").alias("norm"))
    a = classes.select("scope", F.col("cls").alias("c1"), F.col("vec").alias("v1"), F.col("norm").alias("n1"))
    b = classes.select("scope", F.col("cls").alias("c2"), F.col("vec").alias("v2"), F.col("norm").alias("n2"))
    class_pairs = a.join(b, "scope").select(
        "scope", "c1", "c2", cosine(F.col("v1"), F.col("n1"), F.col("v2"), F.col("n2")).alias("similarity")
    )
    heads = members.where(F.col("member_rank") <= F.lit(top_n + 1)).select(
        "scope", F.col("cls").alias("c2"), F.col("item_id").alias("other_item_id")
    )
    cand = class_pairs.join(heads, ["scope", "c2"])
    w = Window.partitionBy("scope", "c1").orderBy(F.col("similarity").desc(), F.col("other_item_id").asc())
    shortlist = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(top_n + 1)).select(
        "scope", "c1", "other_item_id", "similarity"
    )
    per_item = members.select("scope", F.col("cls").alias("c1"), "item_id").join(shortlist, ["scope", "c1"]) \
        .where(F.col("item_id") != F.col("other_item_id"))
    w2 = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("other_item_id").asc())
    return per_item.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= F.lit(top_n)) \
        .select("item_id", "rank", "other_item_id", "similarity")
