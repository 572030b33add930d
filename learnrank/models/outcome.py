"""Outcome features of items, from training data only.

An item's outcome is how well the learners who used it scored: each learner's own
mean over their non-null assessment scores submitted on or before the cutoff day,
averaged over the item's training learners, each counted once. Test rows and later
submissions never change a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank.operators.joins import join_catalogue
from learnrank.operators.pool_ranking import Component


def learner_scores_until(student_assessment: DataFrame, cutoff: int) -> DataFrame:
    """``user_id, user_score``: mean non-null score submitted by day ``cutoff``."""
    return (
        student_assessment.where((F.col("date_submitted") <= F.lit(cutoff)) & F.col("score").isNotNull())
        .groupBy(F.col("id_student").alias("user_id"))
        .agg(F.avg("score").alias("user_score"))
    )


def item_outcome_features(train: DataFrame, student_assessment: DataFrame, cutoff: int) -> DataFrame:
    """``item_id, access_count, mean_score`` for every item with a training cell.

    The per-item aggregation is partial, so a landing page used by every learner
    still reduces to one row per task before the shuffle.
    """
    users = train.select("user_id", "item_id").distinct()
    scored = users.join(learner_scores_until(student_assessment, cutoff), "user_id", "left")
    return scored.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("access_count"),
        F.avg("user_score").alias("mean_score"),
    )


def outcome_component(pairs: DataFrame, features: DataFrame, items_fit: bool | None = None) -> DataFrame:
    """Add ``outcome`` = mean_score / 100 (0 when null or absent) to pairs."""
    joined = join_catalogue(pairs, features.select("item_id", "mean_score"), ["item_id"], how="left",
                            spread_by=["user_id"], small_fits=items_fit)
    return joined.select(*pairs.columns, F.coalesce(F.col("mean_score") / F.lit(100.0), F.lit(0.0)).alias("outcome"))


def outcome_of_pools(features: DataFrame) -> Component:
    """The score ``outcome`` for whole pools, the same as ``outcome_component`` adds to pairs."""
    return Component(lambda learner, items: {"outcome": items["mean_score"] / 100.0}, features.select("item_id", "mean_score"))
