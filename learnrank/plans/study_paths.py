"""What to study next, from the order in which learners first open resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrank.operators.candidates import Pools
from learnrank.operators.interactions import check_k, side_rows
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ranking import top_k
from learnrank.plans.split import build_split, load_log
from learnrank.session import cut_lineage
from learnrank.sources.tables import read_table

SCORE_DECIMALS = 6


def first_opens(rows: DataFrame) -> DataFrame:
    """``user_id, item_id, day``: the first day on which each learner has a row on each item."""
    return rows.groupBy("user_id", "item_id").agg(F.min("day").alias("day"))


def step_strengths(opens: DataFrame) -> DataFrame:
    """``from_item, item_id, strength``: the share of a resource's learners who opened another one next.

    Next means the first later day on which the learner opened anything new. A learner opens an item
    once, so even a very active one adds no more steps than the items of neighbouring days allow.
    """
    days = opens.select("user_id", "day").distinct().withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    left = opens.join(days, ["user_id", "day"]).select("user_id", F.col("item_id").alias("from_item"),
                                                       F.col("next_day").alias("day"))
    steps = left.join(opens, ["user_id", "day"]).groupBy("from_item", "item_id").agg(F.count(F.lit(1)).alias("n"))
    learners = opens.groupBy(F.col("item_id").alias("from_item")).agg(F.count(F.lit(1)).alias("n_from"))
    return join_catalogue(steps, learners, ["from_item"], spread_by=["item_id"]).select(
        "from_item", "item_id", (F.col("n") / F.col("n_from")).alias("strength"))


def next_resource_topk(opens: DataFrame, pools: Pools, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id, score``: what others opened after the items that a learner opened last.

    ``opens`` holds first opens of the training period. Candidates are the unopened items of the
    learner's pool; those that nobody opened next are left out.
    """
    k = check_k(k)
    # The scope goes to the steps, so that a learner meets only steps into their own presentations.
    steps = cut_lineage(join_catalogue(step_strengths(opens), pools.item_scope.select("item_id", "scope"), ["item_id"],
                                       spread_by=["from_item"], small_fits=pools.catalogue_fits()))
    last_day = opens.groupBy("user_id").agg(F.max("day").alias("day"))
    latest = opens.join(last_day, ["user_id", "day"]).select("user_id", F.col("item_id").alias("from_item"))
    wanted = latest.join(pools.user_scope.select("user_id", "scope"), "user_id")
    scores = join_catalogue(wanted, steps, ["from_item", "scope"], spread_by=["user_id"]).groupBy(
        "user_id", "item_id").agg(F.round(F.sum("strength"), SCORE_DECIMALS).alias("score"))
    unseen = scores.where(F.col("score") > 0).join(opens, ["user_id", "item_id"], "left_anti")
    return top_k(unseen, k)


def next_resource_topk_job(spark: SparkSession, folder: str, k: int = 10, test_fraction: float = 0.2) -> DataFrame:
    """The unseen resources that learners typically opened right after this learner's latest ones."""
    k = check_k(k)
    log = load_log(spark, folder)
    split = build_split(log, read_table(spark, folder, "vle"), read_table(spark, folder, "student_registration"),
                        test_fraction)
    opens = cut_lineage(first_opens(side_rows(log, split.cutoff, "train")))
    return next_resource_topk(opens, split.pools, k)


NEXT_RESOURCE_TOPK_SQL = """
WITH cut AS (SELECT CAST(trunc(quantile_cont(date, 0.8)) AS INTEGER) AS c FROM student_vle WHERE date IS NOT NULL),
opens AS (SELECT id_student AS u, id_site AS i, MIN(date) AS d FROM student_vle, cut WHERE date <= c GROUP BY 1, 2),
later AS (
  SELECT a.u, a.i, MIN(b.d) AS d FROM opens a JOIN opens b ON a.u = b.u AND b.d > a.d GROUP BY 1, 2
), strength AS (
  SELECT l.i AS a, o.i AS b, COUNT(*) / (SELECT COUNT(*) FROM opens x WHERE x.i = l.i) AS s
  FROM later l JOIN opens o ON o.u = l.u AND o.d = l.d GROUP BY 1, 2
), latest AS (SELECT u, i FROM opens QUALIFY d = MAX(d) OVER (PARTITION BY u)
), scored AS (
  SELECT l.u, s.b AS i, ROUND(SUM(s.s), 6) AS score FROM latest l JOIN strength s ON s.a = l.i GROUP BY 1, 2
)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY score DESC, i) AS INTEGER) AS rank,
       i AS item_id, score
FROM scored
WHERE score > 0 AND (u, i) NOT IN (SELECT (u, i) FROM opens)
  AND (u, i) IN (SELECT (r.id_student, v.id_site) FROM student_registration r JOIN vle v USING (code_module, code_presentation))
QUALIFY rank <= 10
"""
