"""Early warning: which learners of a running presentation are likely to fail or withdraw."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.operators.joins import join_catalogue
from learnrank.session import cut_lineage
from learnrank.sources.tables import Tables, load_tables

PRESENTATION = ["code_module", "code_presentation"]
PAIR = ["user_id", *PRESENTATION]
#: Results that count as the bad outcome to be foreseen.
RISK_RESULTS = ("Fail", "Withdrawn")
#: The last days before the reporting day that are also looked at on their own.
RECENT_DAYS = 14
FEATURES = ("clicks", "recent_clicks", "active_days", "recent_active_days", "idle_days",
            "handed_in", "missed", "mean_score", "no_score", "course_length")


def open_registrations(student_registration: DataFrame, day: int) -> DataFrame:
    """Distinct learner and presentation pairs that are registered on ``day`` and don't leave on it."""
    begun = F.col("date_registration").isNull() | (F.col("date_registration") <= F.lit(day))
    stays = F.col("date_unregistration").isNull() | (F.col("date_unregistration") > F.lit(day))
    return student_registration.where(begun & stays).select(F.col("id_student").alias("user_id"), *PRESENTATION).distinct()


def early_signs(candidates: DataFrame, tables: Tables, day: int) -> DataFrame:
    """``FEATURES`` of each candidate from clicks and submissions up to ``day`` and the course's own data.

    Personal attributes, the day of leaving and anything after ``day`` are never read.
    """
    recent = F.col("date") > F.lit(day - RECENT_DAYS)
    # By day first: the many rows of a busy learner shrink before they are shuffled.
    by_day = tables.student_vle.where(F.col("date") <= F.lit(day)).groupBy(
        F.col("id_student").alias("user_id"), *PRESENTATION, "date").agg(F.sum("sum_click").alias("n"))
    activity = by_day.groupBy(*PAIR).agg(
        F.log1p(F.sum("n")).alias("clicks"),
        F.log1p(F.sum(F.when(recent, F.col("n")).otherwise(0))).alias("recent_clicks"),
        F.count(F.lit(1)).alias("active_days"), F.count_if(recent).alias("recent_active_days"),
        F.log1p(F.lit(day) - F.max("date")).alias("idle_days"))

    tasks = tables.assessments.select("id_assessment", *PRESENTATION, (F.col("date") <= F.lit(day)).alias("due")).distinct()
    due = tasks.groupBy(*PRESENTATION).agg(F.count_if("due").alias("n_due"))
    submitted = tables.student_assessment.where(F.col("date_submitted") <= F.lit(day)).groupBy(
        F.col("id_student").alias("user_id"), "id_assessment").agg(F.max("score").alias("score"))
    work = join_catalogue(submitted, tasks, ["id_assessment"], spread_by=["user_id"]).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("handed_in"), F.count_if("due").alias("in_time"), F.avg("score").alias("mean_score"))

    length = tables.courses.groupBy(*PRESENTATION).agg(F.max("module_presentation_length").alias("course_length"))
    course = length.join(due, PRESENTATION, "full")
    joined = join_catalogue(candidates.join(activity, PAIR, "left").join(work, PAIR, "left"), course, PRESENTATION, "left",
                            spread_by=["user_id"])
    signs = joined.withColumns({
        "missed": F.coalesce("n_due", F.lit(0)) - F.coalesce("in_time", F.lit(0)),
        "no_score": F.col("mean_score").isNull().cast("int"),
        # A learner who never came has been idle at least since the course began.
        "idle_days": F.coalesce("idle_days", F.log1p(F.lit(max(day, 0)))),
    })
    return signs.select(*candidates.columns, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def at_risk_learners(tables: Tables, day: int = 56, penalty: float = 0.05) -> DataFrame:
    """``user_id, code_module, code_presentation, risk, at_risk`` for the latest presentation period.

    A logistic regression learns from all earlier periods which early signs came before a bad
    result. ``at_risk`` is the known outcome, null without a result; it is never used for the
    period that is scored. With a single period there is nothing to learn from and no row.
    """
    results = tables.student_info.groupBy(F.col("id_student").alias("user_id"), *PRESENTATION).agg(
        F.max("final_result").alias("result"))
    candidates = open_registrations(tables.student_registration, day).join(results, PAIR, "left").select(
        *PAIR, F.col("result").isin(*RISK_RESULTS).alias("at_risk"))
    signs = cut_lineage(early_signs(candidates, tables, day))
    latest = signs.agg(F.max("code_presentation")).first()[0]
    is_latest = F.col("code_presentation") == F.lit(latest)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="signs").transform(signs)
    past = vectors.where(~is_latest)
    known = past.where(F.col("at_risk").isNotNull()).select("signs", F.col("at_risk").cast("double").alias("label"))
    scored = vectors.where(is_latest) if past.limit(1).count() else vectors.limit(0)
    n, bad = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < bad < n:
        model = LogisticRegression(featuresCol="signs", probabilityCol="chances", regParam=penalty).fit(known)
        scored = model.transform(scored).withColumn("risk", vector_to_array("chances")[1])
    else:  # one kind of result teaches nothing about the signs
        scored = scored.withColumn("risk", F.lit((bad + 1) / (n + 2)))
    return scored.select(*PAIR, "risk", "at_risk")


def at_risk_learners_job(spark: SparkSession, folder: str, day: int = 56) -> DataFrame:
    """How likely each learner of the latest presentations is to fail or withdraw, seen from ``day``."""
    return at_risk_learners(load_tables(spark, folder), day)
