"""Approximate statistics for very large logs.

Quantiles use ``percentile_approx`` (a mergeable quantile summary with rank error at
most 1/accuracy), distinct counts use HyperLogLog++ (``approx_count_distinct``).
Both aggregate partially on each task, so the shuffle carries one small sketch per
group and task instead of the raw values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.operators.candidates import scoped_pools
from learnrank.operators.interactions import check_test_fraction, distinct_users, interaction_log
from learnrank.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches: about 95% of estimates
# fall within 4% and virtually all within 10%.
DISTINCT_RSD = 0.02


def accuracy_for(eps: float) -> int:
    """``percentile_approx`` accuracy that keeps the rank error ten times below ``eps``."""
    if not 0 < eps < 1:
        raise ValueError("eps must lie in (0, 1)")
    return int(math.ceil(10.0 / eps))


def approx_temporal_cutoff(log: DataFrame, test_fraction: float = 0.2, eps: float = 0.01) -> DataFrame:
    """One row ``cutoff``: a dated day whose rank is within ``eps`` of ``1 - test_fraction``."""
    q = 1.0 - check_test_fraction(test_fraction)
    return log.where(F.col("day").isNotNull()).agg(
        F.percentile_approx("day", q, accuracy_for(eps)).cast("int").alias("cutoff")
    )


def approx_temporal_cutoff_job(spark: SparkSession, folder: str, test_fraction: float = 0.2,
                               eps: float = 0.01) -> DataFrame:
    """Approximate cutoff day of the click log."""
    return approx_temporal_cutoff(interaction_log(read_table(spark, folder, "student_vle")), test_fraction, eps)


def approx_item_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """``item_id, n_students``: estimated distinct learners per item."""
    clicks = read_table(spark, folder, "student_vle")
    return clicks.groupBy(F.col("id_site").alias("item_id")).agg(
        F.approx_count_distinct("id_student", DISTINCT_RSD).cast("long").alias("n_students")
    )


def approx_daily_active_students_job(spark: SparkSession, folder: str) -> DataFrame:
    """``day, n_students``: estimated distinct learners active on each dated day."""
    clicks = read_table(spark, folder, "student_vle")
    return clicks.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("day")).agg(
        F.approx_count_distinct("id_student", DISTINCT_RSD).cast("long").alias("n_students")
    )


def approx_pool_size_quantiles_job(spark: SparkSession, folder: str, qs=(0.5, 0.9, 0.99),
                                   eps: float = 0.01) -> DataFrame:
    """``q, pool_size``: approximate quantiles of the course-scoped pool sizes."""
    log = interaction_log(read_table(spark, folder, "student_vle"))
    users = distinct_users(log)
    pools = scoped_pools(log, read_table(spark, folder, "vle"), read_table(spark, folder, "student_registration"),
                         users)
    sizes = pools.sizes(users)
    qs = [float(q) for q in qs]
    values = sizes.agg(F.percentile_approx("pool_size", qs, accuracy_for(eps)).alias("_v"))
    q_array = F.array(*[F.lit(q) for q in qs])
    return values.select(F.posexplode("_v").alias("i", "v")).select(
        F.element_at(q_array, F.col("i") + 1).cast("double").alias("q"),
        F.col("v").cast("long").alias("pool_size"),
    )
