"""The interaction log and the temporal train/test split.

The log has one row per logged click record: ``user_id, item_id, day, weight``.
Repeated rows are kept and all count. The split uses one cutoff day for all users
and courses: rows on or before it train, later rows test, undated rows neither.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank.operators.joins import join_catalogue

LOG_COLUMNS = ("user_id", "item_id", "day", "weight")

#: Log rows that one task groups.
ROWS_IN_TASK = 1_000_000


def interaction_log(student_vle: DataFrame) -> DataFrame:
    """Project the click table to ``user_id, item_id, day, weight`` (no filter, no dedup)."""
    return student_vle.select(
        F.col("id_student").cast("long").alias("user_id"),
        F.col("id_site").cast("long").alias("item_id"),
        F.col("date").cast("int").alias("day"),
        F.col("sum_click").cast("long").alias("weight"),
    )


def dealt_by_learner(rows: DataFrame, learner: str = "user_id") -> DataFrame:
    """Log rows dealt by learner to so many tasks that each groups a bounded number of rows.

    A file holds many millions of clicks in little space, so that a task that groups what it reads
    would need memory for most of them. Groups of one learner's rows don't move again after this.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_IN_TASK))
    return rows.repartition(tasks, learner)


def check_test_fraction(test_fraction: float) -> float:
    """Reject a test fraction outside the open interval (0, 1)."""
    f = float(test_fraction)
    if not (0.0 < f < 1.0) or math.isnan(f):
        raise ValueError(f"test_fraction must lie in (0, 1), got {test_fraction}")
    return f


def check_k(k: int) -> int:
    """Reject a list length that is not a positive integer."""
    if int(k) != k or k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    return int(k)


def day_quantile(log: DataFrame, q: float, day_col: str = "day") -> float | None:
    """Exact linearly interpolated quantile ``q`` of the non-null days (repeats count).

    ``percentile`` aggregates partially, keeping one counter per distinct day, so
    the cost is a scan of one column whatever the log size.
    """
    row = log.where(F.col(day_col).isNotNull()).agg(
        F.percentile(F.col(day_col), F.lit(float(q))).alias("q")
    ).first()
    return None if row is None else row["q"]


def truncate_day(value: float) -> int:
    """Truncate toward zero: 10.8 gives 10, -2.8 gives -2."""
    return int(math.trunc(value))


def temporal_cutoff_value(log: DataFrame, test_fraction: float = 0.2) -> int:
    """The cutoff day: quantile ``1 - test_fraction`` of the dated rows, truncated.

    The result is one integer, returned to the driver so later filters are literals
    that Parquet can use to skip row groups.
    """
    f = check_test_fraction(test_fraction)
    q = day_quantile(log, 1.0 - f)
    if q is None:
        raise ValueError("the log has no dated rows, so no cutoff exists")
    return truncate_day(q)


def temporal_cutoff(log: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """One row ``cutoff int, test_fraction double``."""
    spark = log.sparkSession
    cutoff = temporal_cutoff_value(log, test_fraction)
    return spark.range(1).select(
        F.lit(cutoff).cast("int").alias("cutoff"),
        F.lit(float(test_fraction)).cast("double").alias("test_fraction"),
    )


def side_of(day: str = "day", cutoff: int = 0):
    """``train`` when ``day <= cutoff`` else ``test``."""
    return F.when(F.col(day) <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def label_sides(log: DataFrame, cutoff: int) -> DataFrame:
    """Every dated log row with its side; undated rows are dropped."""
    return log.where(F.col("day").isNotNull()).select(
        side_of("day", cutoff).alias("side"), "user_id", "item_id", "day", "weight"
    )


def side_rows(log: DataFrame, cutoff: int, side: str) -> DataFrame:
    """Dated log rows of one side; the day predicate is a literal pushed to the scan."""
    if side == "train":
        return log.where(F.col("day") <= F.lit(cutoff))
    if side == "test":
        return log.where(F.col("day") > F.lit(cutoff))
    raise ValueError(f"side must be train or test, got {side}")


def cells(rows: DataFrame) -> DataFrame:
    """Sum the weight of each (user, item) pair: ``user_id, item_id, weight``.

    Partial aggregation before the shuffle collapses re-sent copies map-side.
    """
    return rows.groupBy("user_id", "item_id").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("weight")
    )


def interaction_cells(log: DataFrame, cutoff: int) -> DataFrame:
    """One row per side and stored cell: ``side, user_id, item_id, weight``."""
    return (
        label_sides(log, cutoff)
        .groupBy("side", "user_id", "item_id")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("weight"))
    )


def distinct_users(log: DataFrame) -> DataFrame:
    """Distinct users of the whole log, undated rows included."""
    return log.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def distinct_items(log: DataFrame) -> DataFrame:
    """Distinct items of the whole log, undated rows included."""
    return log.select("item_id").where(F.col("item_id").isNotNull()).distinct()


def id_universe(log: DataFrame) -> DataFrame:
    """``kind, id`` rows: each distinct user (kind 'user') and item (kind 'item')."""
    users = distinct_users(log).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    items = distinct_items(log).select(F.lit("item").alias("kind"), F.col("item_id").alias("id"))
    return users.unionByName(items)


def binary_interactions(student_vle: DataFrame, vle: DataFrame | None = None,
                        scopes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Accessed-or-not cells: one row per distinct (user, item) with weight 1.

    With ``scopes`` (pairs of module and presentation codes, compared exactly) only
    sites whose catalogue row has one of them count; unknown sites then drop.
    """
    pairs = student_vle.select(
        F.col("id_student").alias("user_id"), F.col("id_site").alias("item_id")
    )
    if scopes is not None:
        if vle is None:
            raise ValueError("scopes need the catalogue")
        spark = student_vle.sparkSession
        wanted = spark.createDataFrame(
            [(m, p) for m, p in scopes], "code_module string, code_presentation string"
        )
        sites = vle.join(F.broadcast(wanted), ["code_module", "code_presentation"], "left_semi")
        pairs = join_catalogue(
            pairs, sites.select(F.col("id_site").alias("item_id")), ["item_id"], "left_semi"
        )
    return pairs.distinct().select("user_id", "item_id", F.lit(1).cast("int").alias("weight"))
