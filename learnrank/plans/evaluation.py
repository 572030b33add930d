"""Offline evaluation jobs: fit the baselines, rank each learner's pool, score the lists.

Every job reads the tables from a folder and returns one DataFrame. The temporal
split is built once per job; the scoped Popularity lists are produced by the
prefix join in ``learnrank.operators.ranking`` and all K values are scored from
one ranking at the largest K.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.models.popularity import PopularityRecommender
from learnrank.models.random_baseline import RandomRecommender
from learnrank.operators.interactions import check_k, check_test_fraction, interaction_log
from learnrank.operators.metrics import (
    evaluate,
    recommendation_hits,
    relevant_items,
    user_metrics,
)
from learnrank.operators.ranking import recommendation_lists
from learnrank.plans.split import Split, build_split, split_from_folder
from learnrank.session import checkpoint_root, scratch_folder
from learnrank.sources.results_csv import write_results_csv
from learnrank.sources.split_store import load_split, reuse_or_build, save_split
from learnrank.sources.tables import Tables, load_tables

DEFAULT_KS = (5, 10, 20)


def check_ks(ks) -> list[int]:
    values = [check_k(k) for k in ks]
    if not values:
        raise ValueError("at least one k is required")
    return sorted(set(values))


def model_recommendations(split: Split, model_name: str, k: int, scoped: bool = True,
                          seed: int = 0) -> DataFrame:
    """Top-k lists of one baseline: ``user_id, rank, item_id`` (and ``score`` for Popularity)."""
    pools = split.pools_for(scoped)
    if model_name == "Popularity":
        return PopularityRecommender().fit(split.train, split.items, split.items_fit()).recommend(pools, k)
    if model_name == "Random":
        return RandomRecommender(seed).fit(split.train, split.items).recommend(pools, k)
    raise ValueError(f"unknown baseline {model_name}")


def leaderboard(split: Split, ks=DEFAULT_KS, scoped: bool = True, seed: int = 0,
                models=("Random", "Popularity")) -> DataFrame:
    """``model, k, precision, recall, ndcg, hit_rate, n_users`` for each baseline and k."""
    ks = check_ks(ks)
    relevant = relevant_items(split.test)
    parts = []
    for name in models:
        recs = model_recommendations(split, name, max(ks), scoped, seed)
        scores = evaluate(user_metrics(recs, relevant, ks), ks)
        parts.append(scores.select(F.lit(name).alias("model"), *scores.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Oracle for scoped Popularity at K 5, 10 and 20 over the raw tables (DuckDB dialect).
SCOPED_POPULARITY_EVALUATION_SQL = """
WITH log AS (
  SELECT id_student AS user_id, id_site AS item_id, date AS day, sum_click AS weight FROM student_vle
), cut AS (
  SELECT CAST(trunc(quantile_cont(day, 0.8)) AS INTEGER) AS c FROM log WHERE day IS NOT NULL
), train AS (
  SELECT user_id, item_id, SUM(weight) AS weight FROM log, cut WHERE day <= c GROUP BY 1, 2
), test AS (
  SELECT DISTINCT user_id, item_id FROM log, cut WHERE day > c
), items AS (SELECT DISTINCT item_id FROM log
), users AS (SELECT DISTINCT user_id FROM log
), pop AS (
  SELECT i.item_id, COALESCE(SUM(t.weight), 0) AS score FROM items i LEFT JOIN train t USING (item_id) GROUP BY 1
), cat AS (
  SELECT id_site AS item_id, code_module || '_' || code_presentation AS scope FROM vle
  WHERE id_site IN (SELECT item_id FROM items)
), us AS (
  SELECT DISTINCT id_student AS user_id, code_module || '_' || code_presentation AS scope
  FROM student_registration WHERE id_student IN (SELECT user_id FROM users)
), pool AS (
  SELECT DISTINCT us.user_id, cat.item_id FROM us JOIN cat USING (scope)
), unseen AS (
  SELECT p.user_id, p.item_id FROM pool p
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = p.user_id AND t.item_id = p.item_id)
), recs AS (
  SELECT u.user_id, u.item_id,
         row_number() OVER (PARTITION BY u.user_id ORDER BY p.score DESC, u.item_id) AS rank
  FROM unseen u JOIN pop p USING (item_id)
), rel AS (SELECT user_id, COUNT(*) AS n_rel FROM test GROUP BY 1
), ks AS (SELECT unnest([5, 10, 20]) AS k
), hits AS (
  SELECT ks.k, x.user_id, COUNT(*) AS hits, SUM(1.0 / log2(x.rank + 1)) AS dcg
  FROM recs x JOIN test t USING (user_id, item_id) JOIN ks ON x.rank <= ks.k GROUP BY 1, 2
), per AS (
  SELECT ks.k, r.user_id, r.n_rel, COALESCE(h.hits, 0) AS hits, COALESCE(h.dcg, 0.0) AS dcg,
         list_sum(list_transform(range(1, LEAST(ks.k, r.n_rel) + 1), lambda g: 1.0 / log2(g + 1))) AS idcg
  FROM rel r CROSS JOIN ks LEFT JOIN hits h ON h.k = ks.k AND h.user_id = r.user_id
)
SELECT CAST(k AS INTEGER) AS k,
       AVG(CAST(hits AS DOUBLE) / k) AS precision,
       AVG(CAST(hits AS DOUBLE) / n_rel) AS recall,
       AVG(dcg / idcg) AS ndcg,
       AVG(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       CAST(COUNT(*) AS BIGINT) AS n_users
FROM per GROUP BY k ORDER BY k
"""


def scoped_popularity_evaluation_job(spark: SparkSession, folder: str, ks=DEFAULT_KS,
                                     test_fraction: float = 0.2) -> DataFrame:
    """How good is course-scoped Popularity at each k: ``k, precision, recall, ndcg, hit_rate, n_users``."""
    ks = check_ks(ks)
    split = split_from_folder(spark, folder, test_fraction)
    recs = model_recommendations(split, "Popularity", max(ks))
    return evaluate(user_metrics(recs, relevant_items(split.test), ks), ks)


def popularity_topk_job(spark: SparkSession, folder: str, k: int = 10, test_fraction: float = 0.2,
                        scoped: bool = True) -> DataFrame:
    """Course-scoped (or unscoped) Popularity lists: ``user_id, rank, item_id, score``."""
    split = split_from_folder(spark, folder, test_fraction)
    return model_recommendations(split, "Popularity", check_k(k), scoped)


def unscoped_popularity_topk_job(spark: SparkSession, folder: str, k: int = 10,
                                 test_fraction: float = 0.2) -> DataFrame:
    """Popularity over every log item, ignoring enrolment: ``user_id, rank, item_id, score``."""
    return popularity_topk_job(spark, folder, k, test_fraction, scoped=False)


def random_topk_job(spark: SparkSession, folder: str, k: int = 10, seed: int = 0,
                    test_fraction: float = 0.2, scoped: bool = True) -> DataFrame:
    """Seeded uniform sample of unseen pool items: ``user_id, rank, item_id``."""
    split = split_from_folder(spark, folder, test_fraction)
    return model_recommendations(split, "Random", check_k(k), scoped, seed)


def unscoped_random_topk_job(spark: SparkSession, folder: str, k: int = 10, seed: int = 0,
                             test_fraction: float = 0.2) -> DataFrame:
    """Seeded uniform sample over every log item, ignoring enrolment: ``user_id, rank, item_id``."""
    return random_topk_job(spark, folder, k, seed, test_fraction, scoped=False)


def item_popularity_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """The fitted Popularity model: ``item_id, score`` for every item of the log."""
    split = split_from_folder(spark, folder, test_fraction)
    model = PopularityRecommender().fit(split.train, split.items, split.items_fit())
    return model.item_scores


def recommendation_lists_job(spark: SparkSession, folder: str, k: int = 10, scoped: bool = True,
                             test_fraction: float = 0.2) -> DataFrame:
    """One row per log user with their ranked item list (empty when the pool is empty)."""
    split = split_from_folder(spark, folder, test_fraction)
    recs = model_recommendations(split, "Popularity", check_k(k), scoped)
    return recommendation_lists(recs, split.users)


def relevant_items_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """Ground truth: ``user_id, item_id, n_rel`` for every held-out cell."""
    split = split_from_folder(spark, folder, test_fraction)
    return relevant_items(split.test)


def recommendation_hits_job(spark: SparkSession, folder: str, k: int = 10,
                            test_fraction: float = 0.2) -> DataFrame:
    """Which recommended positions hold a relevant item: ``user_id, rank, item_id, hit``."""
    split = split_from_folder(spark, folder, test_fraction)
    recs = model_recommendations(split, "Popularity", check_k(k))
    return recommendation_hits(recs, relevant_items(split.test))


def user_ranking_metrics_job(spark: SparkSession, folder: str, k: int = 10,
                             test_fraction: float = 0.2) -> DataFrame:
    """Per evaluated user: ``user_id, n_rel, hits, precision, recall, ndcg, hit_rate``."""
    k = check_k(k)
    split = split_from_folder(spark, folder, test_fraction)
    recs = model_recommendations(split, "Popularity", k)
    return user_metrics(recs, relevant_items(split.test), [k]).drop("k")


def single_metric_job(spark: SparkSession, folder: str, metric: str, k: int = 10,
                      list_k: int = 20, test_fraction: float = 0.2) -> DataFrame:
    """``user_id, <metric>`` at k, scoring Popularity lists ranked at ``list_k``."""
    k = check_k(k)
    split = split_from_folder(spark, folder, test_fraction)
    recs = model_recommendations(split, "Popularity", max(check_k(list_k), k))
    return user_metrics(recs, relevant_items(split.test), [k]).select("user_id", metric)


def precision_at_k_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Share of the first k positions holding a relevant item, per evaluated user."""
    return single_metric_job(spark, folder, "precision", k)


def recall_at_k_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Share of a user's relevant items found in the first k positions."""
    return single_metric_job(spark, folder, "recall", k)


def hit_rate_at_k_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """1.0 when any of the first k positions holds a relevant item."""
    return single_metric_job(spark, folder, "hit_rate", k)


def ndcg_at_k_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Normalised discounted cumulative gain at k with binary relevance."""
    return single_metric_job(spark, folder, "ndcg", k)


def ranking_evaluation_job(spark: SparkSession, folder: str, k: int = 10,
                           test_fraction: float = 0.2) -> DataFrame:
    """One row: the per-user metrics at k averaged over evaluated users."""
    return scoped_popularity_evaluation_job(spark, folder, [k], test_fraction)



def _split_builder(tables: Tables):
    log = interaction_log(tables.student_vle)

    def build(test_fraction: float) -> Split:
        return build_split(log, tables.vle, tables.student_registration, test_fraction)

    return build


def build_split_job(spark: SparkSession, folder: str, split_dir: str | None = None,
                    test_fraction: float = 0.2) -> DataFrame:
    """Build the temporal split, save it to ``split_dir`` and return its cells.

    Returns ``side, user_id, item_id, weight`` read back from the saved folder. When
    no folder is given a fresh one under the shared checkpoint folder is used.
    """
    check_test_fraction(test_fraction)
    target = split_dir or scratch_folder(spark, "split")
    tables = load_tables(spark, folder)
    save_split(_split_builder(tables)(test_fraction), target)
    return load_split(spark, target).cells()


def shared_split_folder(spark: SparkSession, folder: str, test_fraction: float) -> str:
    """The folder, under the shared checkpoint folder, where jobs keep the split of these tables.

    Its name follows from the files' paths, sizes and times, so changed tables get a new split.
    """
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in ("student_vle", "vle", "student_registration")]
    files = spark.read.format("binaryFile").load(paths).select(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    state = files.agg(F.count("h"), F.sum("h")).first()
    key = hashlib.sha256(repr((folder, float(test_fraction), int(state[0]), int(state[1] or 0))).encode()).hexdigest()
    return f"{checkpoint_root(spark).rstrip('/')}/split-of-{key[:32]}"


def split_reuse_job(spark: SparkSession, folder: str, split_dir: str | None = None,
                    test_fraction: float = 0.2, rebuild: bool = False) -> DataFrame:
    """Reuse a complete saved split with the same parameters, else rebuild and save it."""
    check_test_fraction(test_fraction)
    target = split_dir or shared_split_folder(spark, folder, test_fraction)
    tables = load_tables(spark, folder)
    split, _ = reuse_or_build(spark, target, _split_builder(tables), test_fraction, rebuild)
    return split.cells()


def evaluation_run(spark: SparkSession, folder: str, scoped: bool = True, ks=DEFAULT_KS,
                   seed: int = 0, test_fraction: float = 0.2, split_dir: str | None = None,
                   results_dir: str | None = None, rebuild: bool = False) -> DataFrame:
    """The evaluation job end to end.

    Reads the seven tables with their declared schemas, reuses or rebuilds the
    saved split, fits Random and Popularity, scores every k, writes the long results
    as Parquet and the wide headed CSV, and returns the stored long results.
    """
    ks = check_ks(ks)
    check_test_fraction(test_fraction)
    tables = load_tables(spark, folder)
    split_target = split_dir or shared_split_folder(spark, folder, test_fraction)
    out_target = results_dir or scratch_folder(spark, "results")
    split, _ = reuse_or_build(spark, split_target, _split_builder(tables), test_fraction, rebuild)
    results = leaderboard(split, ks, scoped=scoped, seed=seed)
    long_path = f"{out_target.rstrip('/')}/leaderboard{'' if scoped else '_unscoped'}.parquet"
    results.write.mode("overwrite").parquet(long_path)
    stored = spark.read.parquet(long_path)
    write_results_csv(stored, ks, out_target, scoped)
    return stored


def baseline_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Random and Popularity on course-scoped pools at K 5, 10 and 20."""
    return evaluation_run(spark, folder, scoped=True)


def unscoped_leaderboard_job(spark: SparkSession, folder: str, ks=DEFAULT_KS, seed: int = 0,
                             test_fraction: float = 0.2) -> DataFrame:
    """The evaluation job with course scoping off: every log item is a candidate."""
    return evaluation_run(spark, folder, scoped=False, ks=ks, seed=seed, test_fraction=test_fraction)


# Shared DuckDB steps for the ranking oracles: split, Popularity scores, scoped pools
# without seen items and the ranked lists (``recs``), plus the relevant cells.
RANKING_STEPS_SQL = """
WITH log AS (
  SELECT id_student AS user_id, id_site AS item_id, date AS day, sum_click AS weight FROM {source}
), cut AS (
  SELECT CAST(trunc(quantile_cont(day, 0.8)) AS INTEGER) AS c FROM log WHERE day IS NOT NULL
), train AS (
  SELECT user_id, item_id, SUM(weight) AS weight FROM log, cut WHERE day <= c GROUP BY 1, 2
), test AS (
  SELECT DISTINCT user_id, item_id FROM log, cut WHERE day > c
), items AS (SELECT DISTINCT item_id FROM log
), users AS (SELECT DISTINCT user_id FROM log
), pop AS (
  SELECT i.item_id, CAST(COALESCE(SUM(t.weight), 0) AS BIGINT) AS score
  FROM items i LEFT JOIN train t USING (item_id) GROUP BY 1
), cat AS (
  SELECT id_site AS item_id, code_module || '_' || code_presentation AS scope FROM vle
  WHERE id_site IN (SELECT item_id FROM items)
), us AS (
  SELECT DISTINCT id_student AS user_id, code_module || '_' || code_presentation AS scope
  FROM student_registration WHERE id_student IN (SELECT user_id FROM users)
), pool AS (
  SELECT DISTINCT us.user_id, cat.item_id FROM us JOIN cat USING (scope)
), unseen AS (
  SELECT p.user_id, p.item_id FROM {pool} p
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = p.user_id AND t.item_id = p.item_id)
), recs AS (
  SELECT u.user_id, CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY p.score DESC, u.item_id) AS INTEGER) AS rank,
         u.item_id, p.score
  FROM unseen u JOIN pop p USING (item_id)
), rel AS (
  SELECT t.user_id, t.item_id, CAST(COUNT(*) OVER (PARTITION BY t.user_id) AS BIGINT) AS n_rel FROM test t
), per AS (
  SELECT r.user_id, r.n_rel, CAST(COUNT(x.rank) AS BIGINT) AS hits,
         COALESCE(SUM(1.0 / log2(x.rank + 1)), 0.0) AS dcg,
         list_sum(list_transform(range(1, LEAST({k}, r.n_rel) + 1), lambda g: 1.0 / log2(g + 1))) AS idcg
  FROM (SELECT DISTINCT user_id, n_rel FROM rel) r
  LEFT JOIN (SELECT x.* FROM recs x JOIN test t USING (user_id, item_id) WHERE x.rank <= {k}) x USING (user_id)
  GROUP BY 1, 2
), metrics AS (
  SELECT user_id, n_rel, hits, CAST(hits AS DOUBLE) / {k} AS precision, CAST(hits AS DOUBLE) / n_rel AS recall,
         dcg / idcg AS ndcg, CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END AS hit_rate
  FROM per
)
"""


def ranking_sql(select: str, k: int = 10, scoped: bool = True, source: str = "student_vle") -> str:
    """An oracle statement over the shared ranking steps, reading the log from ``source``."""
    pool = "pool" if scoped else "(SELECT user_id, item_id FROM users, items)"
    return RANKING_STEPS_SQL.format(pool=pool, k=int(k), source=source) + select


POPULARITY_TOPK_SQL = ranking_sql("SELECT user_id, rank, item_id, score FROM recs WHERE rank <= 10")
UNSCOPED_POPULARITY_TOPK_SQL = ranking_sql(
    "SELECT user_id, rank, item_id, score FROM recs WHERE rank <= 10", scoped=False)
ITEM_POPULARITY_SQL = ranking_sql("SELECT item_id, score FROM pop")
RELEVANT_ITEMS_SQL = ranking_sql("SELECT user_id, item_id, n_rel FROM rel")
RECOMMENDATION_LISTS_SQL = ranking_sql("""
SELECT u.user_id, COALESCE(l.items, CAST([] AS BIGINT[])) AS items FROM users u LEFT JOIN (
  SELECT user_id, list(item_id ORDER BY rank) AS items FROM recs WHERE rank <= 10 GROUP BY 1) l USING (user_id)
""")
RECOMMENDATION_HITS_SQL = ranking_sql("""
SELECT r.user_id, x.rank, x.item_id,
       CASE WHEN x.rank IS NULL THEN NULL ELSE (t.item_id IS NOT NULL) END AS hit
FROM (SELECT DISTINCT user_id FROM rel) r
LEFT JOIN (SELECT * FROM recs WHERE rank <= 10) x USING (user_id)
LEFT JOIN test t ON t.user_id = x.user_id AND t.item_id = x.item_id
""")
USER_RANKING_METRICS_SQL = ranking_sql(
    "SELECT user_id, n_rel, hits, precision, recall, ndcg, hit_rate FROM metrics")
PRECISION_AT_K_SQL = ranking_sql("SELECT user_id, precision FROM metrics")
RECALL_AT_K_SQL = ranking_sql("SELECT user_id, recall FROM metrics")
HIT_RATE_AT_K_SQL = ranking_sql("SELECT user_id, hit_rate FROM metrics")
NDCG_AT_K_SQL = ranking_sql("SELECT user_id, ndcg FROM metrics")
RANKING_EVALUATION_SQL = ranking_sql("""
SELECT 10 AS k, COALESCE(AVG(precision), 0.0) AS precision, COALESCE(AVG(recall), 0.0) AS recall,
       COALESCE(AVG(ndcg), 0.0) AS ndcg, COALESCE(AVG(hit_rate), 0.0) AS hit_rate,
       CAST(COUNT(*) AS BIGINT) AS n_users FROM metrics
""")
