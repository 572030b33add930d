"""The model interface and the harness that serves any scoring model.

A model is fitted on training cells and scores candidate pairs. It never removes
seen items or ranks: ``serve`` does both, so every model is evaluated on the same
pools with the same tie-breaking.
"""

from __future__ import annotations

from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame

from learnrank.operators.candidates import Pools, unseen_pairs
from learnrank.operators.ranking import top_k


@runtime_checkable
class ScoringModel(Protocol):
    """Anything that turns ``(user_id, item_id)`` pairs into ``(user_id, item_id, score)``.

    Pairs the model cannot score may be left out; they are then not recommended.
    """

    def score(self, pairs: DataFrame) -> DataFrame:
        ...


class NotFittedError(RuntimeError):
    """Raised when a model is used before ``fit``."""


def serve(model: ScoringModel, pools: Pools, train: DataFrame, k: int,
          exclude_seen: bool = True) -> DataFrame:
    """Top-k of ``model``'s scores over each user's pool: ``user_id, rank, item_id, score``.

    Items that the user has a training cell on are left out before the model scores
    the pool, unless ``exclude_seen`` is false.
    """
    pairs = unseen_pairs(pools, train) if exclude_seen else pools.pairs()
    scored = model.score(pairs).select("user_id", "item_id", "score")
    return top_k(scored, k).select("user_id", "rank", "item_id", "score")
