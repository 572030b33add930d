"""Learner profiles and the worked example of one moderately active learner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrank.functions.columns import scope_key
from learnrank.operators.interactions import dealt_by_learner, interaction_log
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ordinals import ordinal_by
from learnrank.sources.tables import read_table

# Number of favourite activity types kept in a profile.
TOP_TYPES = 5

PROFILE_COLUMNS = (
    "user_id", "gender", "imd_band", "age_band", "presentation", "n_interactions",
    "n_unique_items", "mean_assessment_score", "n_assessments", "top_activity_types",
)


def activity_band(student_vle: DataFrame, lo: int = 80, hi: int = 200) -> DataFrame:
    """``user_id, n_rows``: students whose log row count n satisfies lo < n < hi."""
    counts = student_vle.groupBy(F.col("id_student").alias("user_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    return counts.where((F.col("n_rows") > F.lit(lo)) & (F.col("n_rows") < F.lit(hi)))


def representative_learner(band: DataFrame) -> DataFrame:
    """``user_id, n_rows, band_size``: the band member at position floor(n / 2) in id order.

    Positions come from range-bucketed ordinals, so no single task sorts the band.
    """
    size = band.agg(F.count(F.lit(1)).cast("long").alias("band_size"))
    ranked = ordinal_by(band, [F.col("user_id").asc()], F.col("user_id"), out="_pos")
    return ranked.join(F.broadcast(size), F.col("_pos") == F.floor(F.col("band_size") / 2)).select(
        "user_id", "n_rows", "band_size"
    )


def first_info_rows(student_info: DataFrame) -> DataFrame:
    """Each student's ``student_info`` row with the smallest (module, presentation)."""
    fields = [c for c in student_info.columns if c != "id_student"]
    first = student_info.groupBy(F.col("id_student").alias("user_id")).agg(
        F.min(F.struct(*fields)).alias("_first")
    )
    return first.select("user_id", *[F.col(f"_first.{c}").alias(c) for c in fields])


def activity_enrich(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Log rows on known sites with the site's activity type.

    The catalogue side is broadcast when small or salted, so the landing page that
    takes a tenth of all rows does not pile into one task.
    """
    log = interaction_log(student_vle)
    types = vle.select(F.col("id_site").alias("item_id"), "activity_type")
    return join_catalogue(log, types, ["item_id"], spread_by=["user_id", "day", "weight"]).select(
        "user_id", "item_id", "day", "weight", "activity_type"
    )


def top_activity_types(enriched: DataFrame, n: int = TOP_TYPES) -> DataFrame:
    """``user_id, rank, activity_type, n_rows``: each learner's most frequent types by rows."""
    counts = enriched.groupBy("user_id", "activity_type").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    w = Window.partitionBy("user_id").orderBy(F.col("n_rows").desc(), F.col("activity_type").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "user_id", "rank", "activity_type", "n_rows"
    )


def learner_profiles(student_vle: DataFrame, vle: DataFrame, student_info: DataFrame,
                     student_assessment: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One profile row per log user (or per user of ``users``), see ``PROFILE_COLUMNS``.

    Each source table is aggregated per user on its own and the results are left
    joined, so no table is multiplied by another.
    """
    if users is not None:
        wanted = users.select(F.col("user_id").alias("id_student"))
        student_vle = student_vle.join(wanted, "id_student", "left_semi")
        student_info = student_info.join(wanted, "id_student", "left_semi")
        student_assessment = student_assessment.join(wanted, "id_student", "left_semi")
    activity = student_vle.groupBy(F.col("id_student").alias("user_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_interactions"),
        F.count_distinct("id_site").cast("long").alias("n_unique_items"),
    )
    info = first_info_rows(student_info).select(
        "user_id", "gender", "imd_band", "age_band",
        scope_key("code_module", "code_presentation").alias("presentation"),
    )
    scores = student_assessment.groupBy(F.col("id_student").alias("user_id")).agg(
        F.avg("score").alias("mean_assessment_score"),
        F.count(F.lit(1)).cast("long").alias("n_assessments"),
    )
    favourites = top_activity_types(activity_enrich(student_vle, vle)).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_type", "n_rows"))).alias("top_activity_types")
    )
    empty_map = F.create_map().cast("map<string,bigint>")
    return (
        activity.join(info, "user_id", "left")
        .join(scores, "user_id", "left")
        .join(favourites, "user_id", "left")
        .select(
            "user_id", "gender", "imd_band", "age_band", "presentation", "n_interactions",
            "n_unique_items", "mean_assessment_score",
            F.coalesce("n_assessments", F.lit(0)).cast("long").alias("n_assessments"),
            F.coalesce("top_activity_types", empty_map).alias("top_activity_types"),
        )
    )


def _profile_tables(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "student_vle"), read_table(spark, folder, "vle"),
            read_table(spark, folder, "student_info"), read_table(spark, folder, "student_assessment"))


def learner_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every learner in the click log."""
    return learner_profiles(*_profile_tables(spark, folder))


def learner_example_job(spark: SparkSession, folder: str, lo: int = 80, hi: int = 200) -> DataFrame:
    """The profile of the representative learner of the moderate-activity band (0 or 1 row).

    The chosen learner is one row, so it is broadcast to cut every table down to
    that learner before any profile aggregate runs.
    """
    clicks, vle, info, assessments = _profile_tables(spark, folder)
    chosen = representative_learner(activity_band(clicks, lo, hi)).select("user_id")
    return learner_profiles(clicks, vle, info, assessments, users=F.broadcast(chosen))


def activity_band_job(spark: SparkSession, folder: str, lo: int = 80, hi: int = 200) -> DataFrame:
    """Learners with a moderate number of logged rows."""
    return activity_band(read_table(spark, folder, "student_vle"), lo, hi)


def representative_learner_job(spark: SparkSession, folder: str) -> DataFrame:
    """The middle learner of the moderate-activity band, in id order."""
    return representative_learner(activity_band(read_table(spark, folder, "student_vle")))


@dataclass(frozen=True)
class LearnerHistory:
    """Everything recorded about a set of learners."""

    log: DataFrame  # user_id, item_id, day, weight
    assessments: DataFrame  # their student_assessment rows, as stored
    info: DataFrame  # one student_info row per learner: the smallest presentation


def learner_history(users: DataFrame, student_vle: DataFrame, student_assessment: DataFrame,
                    student_info: DataFrame) -> LearnerHistory:
    """Log rows, assessment rows and first registration details of ``users``."""
    wanted = users.select(F.col("user_id").alias("id_student")).distinct()
    return LearnerHistory(
        log=interaction_log(student_vle.join(wanted, "id_student", "left_semi")),
        assessments=student_assessment.join(wanted, "id_student", "left_semi"),
        info=first_info_rows(student_info.join(wanted, "id_student", "left_semi")),
    )


def learner_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows of the moderate-activity learners (the set used for worked examples)."""
    clicks = dealt_by_learner(read_table(spark, folder, "student_vle"), "id_student")
    band = activity_band(clicks)
    history = learner_history(band, clicks, read_table(spark, folder, "student_assessment"),
                              read_table(spark, folder, "student_info"))
    return history.log


def activity_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged interaction on a known site with its activity type."""
    return activity_enrich(read_table(spark, folder, "student_vle"), read_table(spark, folder, "vle"))


def top_activity_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each learner's five most frequent activity types, by log rows."""
    return top_activity_types(activity_enrich_job(spark, folder))


ACTIVITY_BAND_SQL = """
SELECT id_student AS user_id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM student_vle
GROUP BY 1 HAVING COUNT(*) > 80 AND COUNT(*) < 200
"""

REPRESENTATIVE_LEARNER_SQL = f"""
WITH b AS ({ACTIVITY_BAND_SQL}),
     r AS (SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS pos, COUNT(*) OVER () AS band_size FROM b)
SELECT user_id, n_rows, CAST(band_size AS BIGINT) AS band_size FROM r WHERE pos = band_size // 2
"""

ACTIVITY_ENRICH_SQL = """
SELECT l.id_student AS user_id, l.id_site AS item_id, l.date AS day, l.sum_click AS weight, v.activity_type
FROM student_vle l JOIN vle v USING (id_site)
"""

TOP_ACTIVITY_TYPES_SQL = f"""
WITH c AS (SELECT user_id, activity_type, COUNT(*) AS n_rows FROM ({ACTIVITY_ENRICH_SQL}) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_rows DESC, activity_type) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, activity_type, CAST(n_rows AS BIGINT) AS n_rows FROM r WHERE rank <= 5
"""

LEARNER_HISTORY_SQL = f"""
SELECT id_student AS user_id, id_site AS item_id, date AS day, sum_click AS weight FROM student_vle
WHERE id_student IN (SELECT user_id FROM ({ACTIVITY_BAND_SQL}))
"""

LEARNER_PROFILE_SQL = f"""
WITH a AS (SELECT id_student AS user_id, COUNT(*) AS n_interactions, COUNT(DISTINCT id_site) AS n_unique_items
           FROM student_vle GROUP BY 1),
     i AS (SELECT id_student AS user_id, gender, imd_band, age_band, code_module || '_' || code_presentation AS presentation,
                  row_number() OVER (PARTITION BY id_student ORDER BY code_module, code_presentation) AS rn
           FROM student_info),
     s AS (SELECT id_student AS user_id, AVG(score) AS mean_assessment_score, COUNT(*) AS n_assessments
           FROM student_assessment GROUP BY 1),
     t AS (SELECT user_id, map(list(activity_type ORDER BY rank), list(n_rows ORDER BY rank)) AS top_activity_types
           FROM ({TOP_ACTIVITY_TYPES_SQL}) GROUP BY 1)
SELECT a.user_id, i.gender, i.imd_band, i.age_band, i.presentation, CAST(a.n_interactions AS BIGINT) AS n_interactions,
       CAST(a.n_unique_items AS BIGINT) AS n_unique_items, s.mean_assessment_score,
       CAST(COALESCE(s.n_assessments, 0) AS BIGINT) AS n_assessments,
       COALESCE(t.top_activity_types, MAP {{}}) AS top_activity_types
FROM a LEFT JOIN (SELECT * FROM i WHERE rn = 1) i USING (user_id) LEFT JOIN s USING (user_id)
LEFT JOIN t USING (user_id)
"""

LEARNER_EXAMPLE_SQL = f"""
SELECT * FROM ({LEARNER_PROFILE_SQL}) WHERE user_id IN (SELECT user_id FROM ({REPRESENTATIVE_LEARNER_SQL}))
"""
