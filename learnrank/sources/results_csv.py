"""The leaderboard as a headed CSV file, one row per model and K.

Columns: ``model, k``, the first K's four metrics, ``n_users``, then the four
metrics of each further K; a row fills only its own K's cells, the others are
blank. Unscoped runs add ``_no_course_scoping`` to the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank.operators.metrics import METRICS

RESULTS_NAME = "baseline_results"
UNSCOPED_SUFFIX = "_no_course_scoping"


def wide_results(results: DataFrame, ks: list[int]) -> DataFrame:
    """Spread the long ``model, k, <metrics>, n_users`` rows into the wide CSV layout."""
    ks = sorted(set(ks))
    cols = [F.col("model"), F.col("k")]
    for i, k in enumerate(ks):
        for m in METRICS:
            cols.append(F.when(F.col("k") == F.lit(k), F.col(m)).alias(f"{m}@{k}"))
        if i == 0:
            cols.append(F.col("n_users"))
    return results.select(*cols)


def results_path(folder: str, scoped: bool = True) -> str:
    suffix = "" if scoped else UNSCOPED_SUFFIX
    return f"{folder.rstrip('/')}/{RESULTS_NAME}{suffix}.csv"


def write_results_csv(results: DataFrame, ks: list[int], folder: str, scoped: bool = True) -> str:
    """Write one headed CSV file for the results; returns its folder path.

    The results hold one row per model and K, so they are gathered into a single
    part file.
    """
    path = results_path(folder, scoped)
    wide_results(results, ks).orderBy("model", "k").coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(path)
    return path
