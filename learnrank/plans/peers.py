"""Recommendations from peers: what helped the learners who study most alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrank.functions.columns import scope_key
from learnrank.operators.candidates import registered_scopes, remove_seen
from learnrank.operators.interactions import check_k
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ranking import top_k
from learnrank.plans.resources import learner_score_gains
from learnrank.plans.split import build_split, load_log
from learnrank.session import cut_lineage
from learnrank.sources.tables import read_table

#: Learners of one presentation in a block, and items whose clicks are held as a dense matrix at a time.
LEARNERS_PER_BLOCK = 2000
ITEMS_PER_STEP = 2000
SIMILARITY_DECIMALS = 9
SCORE_DECIMALS = 6


def study_vectors(train: DataFrame, vle: DataFrame, student_registration: DataFrame) -> DataFrame:
    """``scope, user_id, items, clicks``: each learner's training clicks within a presentation they registered on.

    An array holds at most one presentation's catalogue. Learners without a click have no direction and no row.
    """
    sites = vle.select(F.col("id_site").alias("item_id"), scope_key().alias("scope"))
    own = join_catalogue(train.where(F.col("weight") != 0), sites, ["item_id"], spread_by=["user_id"]).join(
        registered_scopes(student_registration), ["user_id", "scope"], "left_semi")
    return own.groupBy("scope", "user_id").agg(F.collect_list(F.struct("item_id", "weight")).alias("c")).select(
        "scope", "user_id", F.col("c.item_id").alias("items"), F.col("c.weight").alias("clicks"))


def block_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Rounded cosines of all learners of one block with all of another."""
    sides = []
    for block in (left, right):
        rows = np.repeat(np.arange(len(block)), block["items"].map(len))
        sides.append((len(block), rows, np.concatenate(block["items"]), np.concatenate(block["clicks"]).astype(float)))
    items = np.intersect1d(sides[0][2], sides[1][2])
    dots = np.zeros((len(left), len(right)))
    for start in range(0, len(items), ITEMS_PER_STEP):
        step = items[start:start + ITEMS_PER_STEP]
        dense = []
        for n, rows, ids, clicks in sides:
            column = np.minimum(np.searchsorted(step, ids), len(step) - 1)
            known = step[column] == ids
            matrix = np.zeros((n, len(step)))
            matrix[rows[known], column[known]] = clicks[known]
            dense.append(matrix)
        dots += dense[0] @ dense[1].T
    norms = [np.sqrt(np.bincount(rows, clicks * clicks, n)) for n, rows, _, clicks in sides]
    return np.round(dots / np.outer(*norms), SIMILARITY_DECIMALS)


def nearest_learners(vectors: DataFrame, n_peers: int = 20) -> DataFrame:
    """``scope, user_id, peer_id, similarity``: the most similar other learners within each presentation.

    The search is exact, so its arithmetic grows with the square of a presentation's learners. It runs
    as matrix products of bounded blocks, each pair of blocks once and in any task, and only a block's
    nearest learners leave it. Ties go to the smaller id.
    """
    if n_peers < 1:
        raise ValueError("n_peers must be at least 1")
    counts = vectors.groupBy("scope").agg(F.ceil(F.count(F.lit(1)) / F.lit(LEARNERS_PER_BLOCK)).cast("int").alias("blocks"))
    placed = join_catalogue(vectors, counts, ["scope"], spread_by=["user_id"]).withColumn(
        "block", F.pmod(F.xxhash64("user_id"), "blocks").cast("int"))
    # A learner goes to every pair of blocks that holds their own.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = placed.select("scope", "block", "user_id", "items", "clicks", other.alias("other")).select(
        "scope", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "user_id", "items", "clicks")

    def nearest(key: tuple, learners: pd.DataFrame) -> pd.DataFrame:
        scope, *blocks = key
        learners = learners.sort_values("user_id")
        low, high = (learners[learners["block"] == b].reset_index(drop=True) for b in blocks)
        if low.empty or high.empty:
            return pd.DataFrame({"scope": [], "user_id": [], "peer_id": [], "similarity": []})
        similar = block_similarities(low, high)
        a, b = low["user_id"].to_numpy(), high["user_id"].to_numpy()
        found = []
        for users, others, table in [(a, b, similar), (b, a, similar.T)][:len(set(blocks))]:
            table = np.where(users[:, None] == others[None, :], 0.0, table)
            best = np.argsort(-table, axis=1, kind="stable")[:, :n_peers]
            found.append(pd.DataFrame({"scope": scope, "user_id": np.repeat(users, best.shape[1]),
                                       "peer_id": others[best].ravel(),
                                       "similarity": np.take_along_axis(table, best, 1).ravel()}))
        rows = pd.concat(found)
        return rows[rows["similarity"] > 0]

    partial = paired.groupBy("scope", "low", "high").applyInPandas(
        nearest, "scope string, user_id long, peer_id long, similarity double")
    order = Window.partitionBy("scope", "user_id").orderBy(F.col("similarity").desc(), "peer_id")
    return partial.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_peers).drop("place")


def peer_outcome_topk(peers: DataFrame, gains: DataFrame, train: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id, score, n_peers``: unseen items after which similar learners' scores rose.

    ``gains`` has ``scope, user_id, item_id, gain``. An item's score sums its gains over the learner's
    peers in its presentation, weighted by similarity; items without a positive score are left out.
    """
    theirs = gains.withColumnRenamed("user_id", "peer_id")
    # Many learners with equal clicks share their peers, so a peer can be a hot key.
    scored = join_catalogue(peers, theirs, ["scope", "peer_id"], spread_by=["user_id"]).groupBy("user_id", "item_id").agg(
        F.round(F.sum(F.col("similarity") * F.col("gain")), SCORE_DECIMALS).alias("score"),
        F.count(F.lit(1)).alias("n_peers"))
    return top_k(remove_seen(scored.where(F.col("score") > 0), train), k)


def peer_outcome_topk_job(spark: SparkSession, folder: str, k: int = 10, n_peers: int = 20,
                          test_fraction: float = 0.2) -> DataFrame:
    """The unseen resources that went with rising scores among each learner's most similar peers."""
    k = check_k(k)
    log = load_log(spark, folder)
    vle, registration, marks, assessments = (read_table(spark, folder, t) for t in (
        "vle", "student_registration", "student_assessment", "assessments"))
    split = build_split(log, vle, registration, test_fraction)
    peers = cut_lineage(nearest_learners(cut_lineage(study_vectors(split.train, vle, registration)), n_peers))
    gains = learner_score_gains(log, vle, marks, assessments, split.cutoff).select(
        scope_key().alias("scope"), "user_id", "item_id", (F.col("after") - F.col("before")).alias("gain")).where(
        F.col("gain").isNotNull())
    return peer_outcome_topk(peers, cut_lineage(gains), split.train, k)


PEER_OUTCOME_TOPK_SQL = """
WITH cut AS (SELECT CAST(trunc(quantile_cont(date, 0.8)) AS INTEGER) AS c FROM student_vle WHERE date IS NOT NULL),
train AS (
  SELECT l.id_student AS u, l.id_site AS i, v.code_module AS m, v.code_presentation AS p,
         CAST(SUM(l.sum_click) AS BIGINT) AS w, MIN(l.date) AS first_day
  FROM cut, student_vle l LEFT JOIN vle v USING (id_site) WHERE l.date <= c GROUP BY ALL
), vectors AS (
  SELECT t.* FROM train t SEMI JOIN student_registration r ON r.id_student = u AND r.code_module = m AND r.code_presentation = p
), norms AS (SELECT u, m, p, sqrt(SUM(w * w)) AS norm FROM vectors GROUP BY ALL
), dots AS (
  SELECT a.u, b.u AS peer, m, p, SUM(a.w * b.w) AS dot FROM vectors a JOIN vectors b USING (m, p, i) WHERE a.u <> b.u GROUP BY ALL
), peers AS (
  SELECT s.u, s.peer, m, p, ROUND(dot / (x.norm * y.norm), 9) AS similarity
  FROM dots s JOIN norms x USING (u, m, p) JOIN norms y ON y.u = s.peer AND y.m = s.m AND y.p = s.p
  WHERE dot > 0 AND ROUND(dot / (x.norm * y.norm), 9) > 0
  QUALIFY row_number() OVER (PARTITION BY s.u, m, p ORDER BY similarity DESC, s.peer) <= 20
), scores AS (
  SELECT DISTINCT s.*, a.code_module AS m, a.code_presentation AS p
  FROM student_assessment s JOIN (SELECT DISTINCT id_assessment, code_module, code_presentation FROM assessments) a
       USING (id_assessment), cut
  WHERE s.score IS NOT NULL AND s.is_banked <> 1 AND s.date_submitted <= c
), gains AS (
  SELECT t.u, t.i, t.m, t.p, AVG(score) FILTER (date_submitted > first_day) - AVG(score) FILTER (date_submitted <= first_day) AS gain
  FROM train t JOIN scores s ON s.id_student = t.u AND s.m = t.m AND s.p = t.p GROUP BY ALL HAVING gain IS NOT NULL
), scored AS (
  SELECT x.u, g.i, ROUND(SUM(similarity * gain), 6) AS score, COUNT(*) AS n
  FROM peers x JOIN gains g ON g.u = x.peer AND g.m = x.m AND g.p = x.p GROUP BY ALL
)
SELECT s.u AS user_id, CAST(row_number() OVER (PARTITION BY s.u ORDER BY score DESC, s.i) AS INTEGER) AS rank,
       s.i AS item_id, score, n AS n_peers
FROM scored s ANTI JOIN train t ON t.u = s.u AND t.i = s.i WHERE score > 0 QUALIFY rank <= 10
"""
