"""Exploration job: distributions, daily volume, engagement against scores, cohort outcomes.

Every statistic is a grouped aggregate with partial (map-side) aggregation, so the
click log is scanned once per statistic, with only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.functions.columns import pearson
from learnrank.sources.tables import read_table

# Final results, in the order they are reported.
FINAL_RESULTS = ("Distinction", "Pass", "Fail", "Withdrawn")

# Demographic attributes whose cohorts are compared.
COHORT_ATTRIBUTES = ("gender", "imd_band", "disability")


def frequency(df: DataFrame, column: str, out: str) -> DataFrame:
    """Rows per distinct non-null value of ``column``, values compared as stored."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("long").alias(out)
    )


def outcome_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """``final_result, n_rows``: registrations per final result, nulls left out."""
    return frequency(read_table(spark, folder, "student_info"), "final_result", "n_rows")


OUTCOME_DISTRIBUTION_SQL = """
SELECT final_result, CAST(COUNT(*) AS BIGINT) AS n_rows FROM student_info
WHERE final_result IS NOT NULL GROUP BY 1
"""


def activity_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """``activity_type, n_items``: catalogue items per activity type as stored."""
    return frequency(read_table(spark, folder, "vle"), "activity_type", "n_items")


ACTIVITY_DISTRIBUTION_SQL = """
SELECT activity_type, CAST(COUNT(*) AS BIGINT) AS n_items FROM vle
WHERE activity_type IS NOT NULL GROUP BY 1
"""


def daily_clicks(student_vle: DataFrame) -> DataFrame:
    """``day, clicks``: click total per dated day; missing days are not filled."""
    return student_vle.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("day")).agg(
        F.sum("sum_click").cast("long").alias("clicks")
    )


def daily_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total clicks on each day relative to course start."""
    return daily_clicks(read_table(spark, folder, "student_vle"))


DAILY_CLICKS_SQL = """
SELECT date AS day, CAST(SUM(sum_click) AS BIGINT) AS clicks FROM student_vle
WHERE date IS NOT NULL GROUP BY 1
"""


def user_clicks(student_vle: DataFrame) -> DataFrame:
    """``user_id, total_clicks`` over all of a student's rows."""
    return student_vle.groupBy(F.col("id_student").alias("user_id")).agg(
        F.sum("sum_click").cast("long").alias("total_clicks")
    )


def user_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total clicks of each student over the whole click log."""
    return user_clicks(read_table(spark, folder, "student_vle"))


USER_CLICKS_SQL = """
SELECT id_student AS user_id, CAST(SUM(sum_click) AS BIGINT) AS total_clicks FROM student_vle GROUP BY 1
"""


def item_reach(student_vle: DataFrame, *scope: str) -> DataFrame:
    """``*scope, item_id, n_students``: distinct learners who clicked each item.

    Keys are grouped as stored (a null key is its own group) and null learners are
    not counted. Spark plans the distinct count as two aggregates: the first
    removes repeated (key, learner) rows map-side, the second adds up per-key
    partial counts, so an item clicked by a third of all learners is still spread
    over many tasks before its final sum.
    """
    keys = [F.col(c) for c in scope] + [F.col("id_site").alias("item_id")]
    return student_vle.groupBy(*keys).agg(
        F.count_distinct("id_student").cast("long").alias("n_students")
    )


def item_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct learners per item over the whole click log."""
    return item_reach(read_table(spark, folder, "student_vle"))


ITEM_REACH_SQL = """
SELECT id_site AS item_id, CAST(COUNT(DISTINCT id_student) AS BIGINT) AS n_students
FROM student_vle GROUP BY 1
"""


def item_reach_by_scope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct learners per item within each module presentation."""
    return item_reach(read_table(spark, folder, "student_vle"), "code_module", "code_presentation")


ITEM_REACH_BY_SCOPE_SQL = """
SELECT code_module, code_presentation, id_site AS item_id,
       CAST(COUNT(DISTINCT id_student) AS BIGINT) AS n_students
FROM student_vle GROUP BY 1, 2, 3
"""


def user_mean_score(student_assessment: DataFrame) -> DataFrame:
    """``user_id, mean_score, n_scores``: unweighted mean of the non-null scores."""
    return student_assessment.groupBy(F.col("id_student").alias("user_id")).agg(
        F.avg("score").alias("mean_score"), F.count("score").cast("long").alias("n_scores")
    )


def user_mean_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's unweighted mean assessment score."""
    return user_mean_score(read_table(spark, folder, "student_assessment"))


USER_MEAN_SCORE_SQL = """
SELECT id_student AS user_id, AVG(score) AS mean_score, CAST(COUNT(score) AS BIGINT) AS n_scores
FROM student_assessment GROUP BY 1
"""


def engagement_outcome(student_vle: DataFrame, student_assessment: DataFrame) -> DataFrame:
    """``user_id, total_clicks, mean_score`` for students with clicks and a mean score."""
    scores = user_mean_score(student_assessment).where(F.col("mean_score").isNotNull())
    return user_clicks(student_vle).join(scores.select("user_id", "mean_score"), "user_id")


def engagement_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's total clicks beside their mean assessment score."""
    return engagement_outcome(
        read_table(spark, folder, "student_vle"), read_table(spark, folder, "student_assessment")
    )


ENGAGEMENT_OUTCOME_SQL = """
WITH c AS (SELECT id_student, SUM(sum_click) AS total_clicks FROM student_vle GROUP BY 1),
     s AS (SELECT id_student, AVG(score) AS mean_score FROM student_assessment GROUP BY 1)
SELECT c.id_student AS user_id, CAST(c.total_clicks AS BIGINT) AS total_clicks, s.mean_score
FROM c JOIN s USING (id_student) WHERE s.mean_score IS NOT NULL
"""


def engagement_correlation(pairs: DataFrame) -> DataFrame:
    """``pearson_r, n`` of raw total clicks against mean score."""
    return pairs.agg(
        pearson("total_clicks", "mean_score").alias("pearson_r"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )


def engagement_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of a student's total clicks and mean score."""
    return engagement_correlation(engagement_outcome_job(spark, folder))


ENGAGEMENT_CORRELATION_SQL = f"""
WITH e AS ({ENGAGEMENT_OUTCOME_SQL})
SELECT CASE WHEN COUNT(*) < 2 OR stddev_samp(total_clicks) = 0 OR stddev_samp(mean_score) = 0 THEN NULL
            ELSE covar_samp(total_clicks, mean_score) / (stddev_samp(total_clicks) * stddev_samp(mean_score))
       END AS pearson_r,
       CAST(COUNT(*) AS BIGINT) AS n
FROM e
"""


def outcome_by_cohort(student_info: DataFrame, attributes=COHORT_ATTRIBUTES) -> DataFrame:
    """``attribute, value, distinction, pass, fail, withdrawn``: outcome shares per cohort.

    One pass over the table: each row is unpivoted into one row per attribute, then
    grouped by (attribute, value) with conditional counts; absent outcomes give 0.
    """
    unpivoted = student_info.where(F.col("final_result").isNotNull()).select(
        "final_result",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                      for a in attributes])
        ).alias("_a"),
    ).select("_a.attribute", "_a.value", "final_result").where(F.col("value").isNotNull())
    n = F.count(F.lit(1))
    return unpivoted.groupBy("attribute", "value").agg(
        *[(F.count_if(F.col("final_result") == F.lit(r)) / n).cast("double").alias(r.lower())
          for r in FINAL_RESULTS]
    )


def outcome_by_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each final result within gender, deprivation-band and disability cohorts."""
    return outcome_by_cohort(read_table(spark, folder, "student_info"))


OUTCOME_BY_COHORT_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute, {a} AS value,
       AVG(CASE WHEN final_result = 'Distinction' THEN 1.0 ELSE 0.0 END) AS distinction,
       AVG(CASE WHEN final_result = 'Pass' THEN 1.0 ELSE 0.0 END) AS pass,
       AVG(CASE WHEN final_result = 'Fail' THEN 1.0 ELSE 0.0 END) AS fail,
       AVG(CASE WHEN final_result = 'Withdrawn' THEN 1.0 ELSE 0.0 END) AS withdrawn
FROM student_info WHERE {a} IS NOT NULL AND final_result IS NOT NULL GROUP BY 2"""
    for a in COHORT_ATTRIBUTES
)


def score_distribution(student_assessment: DataFrame, bins: int = 10, width: int = 10) -> DataFrame:
    """``bin_low, bin_high, n_scores`` for equal bins over 0..bins*width; the top value joins the last bin.

    All bins are present: the bin list is generated from the parameters and left
    joined to the counts.
    """
    top = bins * width
    binned = student_assessment.where(F.col("score").isNotNull()).select(
        (F.least(F.floor(F.col("score") / F.lit(width)), F.lit(bins - 1)) * F.lit(width))
        .cast("int").alias("bin_low")
    )
    counts = binned.groupBy("bin_low").agg(F.count(F.lit(1)).cast("long").alias("n_scores"))
    spark = student_assessment.sparkSession
    all_bins = spark.range(0, top, width).select(F.col("id").cast("int").alias("bin_low"))
    return all_bins.join(counts, "bin_low", "left").select(
        "bin_low",
        (F.col("bin_low") + F.lit(width)).cast("int").alias("bin_high"),
        F.coalesce("n_scores", F.lit(0)).cast("long").alias("n_scores"),
    )


def score_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of assessment scores in ten bands of width 10."""
    return score_distribution(read_table(spark, folder, "student_assessment"))


SCORE_DISTRIBUTION_SQL = """
WITH b AS (SELECT CAST(range AS INTEGER) AS bin_low FROM range(0, 100, 10)),
     s AS (SELECT CAST(LEAST(floor(score / 10), 9) * 10 AS INTEGER) AS bin_low, COUNT(*) AS n
           FROM student_assessment WHERE score IS NOT NULL GROUP BY 1)
SELECT b.bin_low, b.bin_low + 10 AS bin_high, CAST(COALESCE(s.n, 0) AS BIGINT) AS n_scores
FROM b LEFT JOIN s USING (bin_low)
"""


def engagement_by_outcome(pairs: DataFrame, student_info: DataFrame) -> DataFrame:
    """``final_result, n_students, mean_clicks, mean_score, pearson_r`` per final result.

    A student with two different results counts in both groups.
    """
    results = student_info.where(F.col("final_result").isNotNull()).select(
        F.col("id_student").alias("user_id"), "final_result"
    ).distinct()
    return pairs.join(results, "user_id").groupBy("final_result").agg(
        F.count(F.lit(1)).cast("long").alias("n_students"),
        F.avg(F.col("total_clicks").cast("double")).alias("mean_clicks"),
        F.avg("mean_score").alias("mean_score"),
        pearson("total_clicks", "mean_score").alias("pearson_r"),
    )


def engagement_by_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and scores of students grouped by their final result."""
    return engagement_by_outcome(engagement_outcome_job(spark, folder),
                                 read_table(spark, folder, "student_info"))


ENGAGEMENT_BY_OUTCOME_SQL = f"""
WITH e AS ({ENGAGEMENT_OUTCOME_SQL}),
     r AS (SELECT DISTINCT id_student AS user_id, final_result FROM student_info WHERE final_result IS NOT NULL)
SELECT r.final_result, CAST(COUNT(*) AS BIGINT) AS n_students,
       AVG(CAST(e.total_clicks AS DOUBLE)) AS mean_clicks, AVG(e.mean_score) AS mean_score,
       CASE WHEN COUNT(*) < 2 OR stddev_samp(e.total_clicks) = 0 OR stddev_samp(e.mean_score) = 0 THEN NULL
            ELSE covar_samp(e.total_clicks, e.mean_score) / (stddev_samp(e.total_clicks) * stddev_samp(e.mean_score))
       END AS pearson_r
FROM e JOIN r USING (user_id) GROUP BY 1
"""


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """All exploration statistics in one long table: ``section, key, metric, value``.

    Sections: outcome and activity distributions, daily clicks, the engagement
    correlation and the cohort outcome shares. Each section is an independent
    aggregate; they are unioned into one result for a single write.
    """
    info = read_table(spark, folder, "student_info")
    vle = read_table(spark, folder, "vle")
    clicks = read_table(spark, folder, "student_vle")
    assessments = read_table(spark, folder, "student_assessment")

    def long(df: DataFrame, section: str, key: str, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(key).cast("string").alias("key"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m"),
        ).select("section", "key", "_m.metric", "_m.value")

    corr = engagement_correlation(engagement_outcome(clicks, assessments)).withColumn("key", F.lit("all"))
    cohorts = outcome_by_cohort(info).withColumn("key", F.concat_ws("=", "attribute", "value"))
    parts = [
        long(frequency(info, "final_result", "n_rows"), "outcome_distribution", "final_result", ["n_rows"]),
        long(frequency(vle, "activity_type", "n_items"), "activity_distribution", "activity_type", ["n_items"]),
        long(daily_clicks(clicks), "daily_clicks", "day", ["clicks"]),
        long(corr, "engagement_correlation", "key", ["pearson_r", "n"]),
        long(cohorts, "outcome_by_cohort", "key", [r.lower() for r in FINAL_RESULTS]),
        long(score_distribution(assessments), "score_distribution", "bin_low", ["n_scores"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
