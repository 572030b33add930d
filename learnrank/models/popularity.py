"""Popularity baseline: rank items by their total training clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank.models.base import NotFittedError
from learnrank.operators.candidates import Pools
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ranking import shared_score_topk


def item_popularity(train: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id, score``: training click total of every item in ``items``, 0 if none.

    It is a click total, not a count of users. Items seen only in test score 0 and
    stay eligible.
    """
    totals = train.groupBy("item_id").agg(F.sum("weight").alias("_total"))
    return items.select("item_id").join(totals, "item_id", "left").select(
        "item_id", F.coalesce("_total", F.lit(0)).cast("long").alias("score")
    )


class PopularityRecommender:
    """Recommends the most clicked unseen items of each learner's pool."""

    name = "Popularity"

    def __init__(self) -> None:
        self.item_scores: DataFrame | None = None
        self._train: DataFrame | None = None

    def fit(self, train: DataFrame, items: DataFrame, items_fit: bool | None = None) -> "PopularityRecommender":
        self.item_scores = item_popularity(train, items)
        self._train = train
        self._items_fit = items_fit
        return self

    def _require_fit(self) -> None:
        if self.item_scores is None or self._train is None:
            raise NotFittedError("this model has no training data yet")

    def score(self, pairs: DataFrame) -> DataFrame:
        self._require_fit()
        return join_catalogue(pairs, self.item_scores, ["item_id"], spread_by=["user_id"],
                              small_fits=self._items_fit)

    def recommend(self, pools: Pools, k: int, exclude_seen: bool = True) -> DataFrame:
        """``user_id, rank, item_id, score`` for every user with a non-empty (unseen) pool."""
        self._require_fit()
        seen = self._train if exclude_seen else self._train.limit(0)
        return shared_score_topk(self.item_scores, pools, seen, k)
