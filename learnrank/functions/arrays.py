"""Calculations on the scores of all items in one learner's pool, held as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def rounded(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round halves away from zero, as Spark does."""
    factor = 10.0**decimals
    large = np.abs(values) * factor
    # Numbers this large have no more decimals to cut.
    return np.where(large < 2.0**52, np.copysign(np.floor(large + 0.5) / factor, values), values) + 0.0


def weighted_sum(weights: Iterable[float], rows: Iterable[np.ndarray]) -> np.ndarray | float:
    """Sum of rows times weights, added in their order, so that equal columns get equal sums."""
    return sum((weight * row for weight, row in zip(weights, rows)), 0.0)


def scaled(values: np.ndarray) -> np.ndarray:
    """Values moved to [0, 1]; 0 when all are equal."""
    low, high = values.min(), values.max()
    return np.zeros(len(values)) if low == high else (values - low) / (high - low)
