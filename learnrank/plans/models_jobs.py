"""Jobs for the content, collaborative and hybrid recommenders and their reports.

All models share one temporal split, the course-scoped pools and the harness in
``learnrank.models.base``: a model only scores unseen pool pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrank.models.base import serve
from learnrank.models.content import ContentRecommender, item_content_features, item_similarity
from learnrank.models.factors import AlsRecommender, SvdRecommender
from learnrank.models.hybrid import check_weights, mixed, pool_components, pools_by_history, scaled_components
from learnrank.models.outcome import item_outcome_features, outcome_component
from learnrank.models.popularity import PopularityRecommender
from learnrank.operators.candidates import unseen_pairs
from learnrank.operators.joins import join_catalogue
from learnrank.operators.interactions import check_k, interaction_log
from learnrank.operators.metrics import METRICS, evaluate, relevant_items, user_metrics
from learnrank.operators.pool_ranking import Component, rank_pools
from learnrank.plans.evaluation import RANKING_STEPS_SQL, ranking_sql
from learnrank.plans.learners import first_info_rows
from learnrank.plans.split import Split, build_split, with_stored_ids
from learnrank.sources.tables import read_table

# Weights used when a job is run without caller-supplied hybrid weights.
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)

# Training-cell threshold of the switching hybrid when none is supplied.
DEFAULT_SWITCH_THRESHOLD = 5


@dataclass(frozen=True)
class ModelInputs:
    """What every model job reads: the split, the catalogue features and the scores."""

    split: Split
    features: DataFrame
    student_assessment: DataFrame

    def unseen_pairs(self) -> DataFrame:
        return unseen_pairs(self.split.pools, self.split.train)

    def outcome_features(self) -> DataFrame:
        return item_outcome_features(self.split.train, self.student_assessment, self.split.cutoff)


def model_inputs(spark: SparkSession, folder: str, test_fraction: float = 0.2,
                 min_count: int = 10) -> ModelInputs:
    vle = read_table(spark, folder, "vle")
    log = interaction_log(read_table(spark, folder, "student_vle"))
    split = with_stored_ids(build_split(log, vle, read_table(spark, folder, "student_registration"), test_fraction))
    return ModelInputs(split, item_content_features(vle, min_count),
                       read_table(spark, folder, "student_assessment"))


def content_model(inputs: ModelInputs) -> ContentRecommender:
    return ContentRecommender(inputs.features).fit(inputs.split.train)


def svd_model(inputs: ModelInputs, rank: int = 20) -> SvdRecommender:
    s = inputs.split
    return SvdRecommender(rank).fit(s.train)


def item_content_features_job(spark: SparkSession, folder: str, min_count: int = 10) -> DataFrame:
    """Content feature rows ``item_id, feature, value`` of every catalogue item."""
    return item_content_features(read_table(spark, folder, "vle"), min_count)


def item_similarity_job(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The most similar items of each item within its presentation."""
    return item_similarity(item_content_features(read_table(spark, folder, "vle")), top_n)


def content_topk_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Content-based lists: ``user_id, rank, item_id, score``."""
    inputs = model_inputs(spark, folder)
    return content_model(inputs).recommend(inputs.split.pools, inputs.split.train, check_k(k))


def svd_topk_job(spark: SparkSession, folder: str, k: int = 10, rank: int = 20) -> DataFrame:
    """Truncated-SVD lists: ``user_id, rank, item_id, score``."""
    inputs = model_inputs(spark, folder)
    return svd_model(inputs, rank).recommend(inputs.split.pools, inputs.split.train, k)


def als_topk_job(spark: SparkSession, folder: str, k: int = 10, rank: int = 20, reg: float = 0.05) -> DataFrame:
    """Biased latent-factor lists: ``user_id, rank, item_id, score``."""
    inputs = model_inputs(spark, folder)
    s = inputs.split
    model = AlsRecommender(rank, reg).fit(s.train, s.users, s.items)
    return serve(model, s.pools, s.train, check_k(k))


def item_outcome_features_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """Per item with a training cell: ``item_id, access_count, mean_score``."""
    return model_inputs(spark, folder, test_fraction).outcome_features()


def hybrid_topk(split: Split, components: list[Component], k: int, weights: tuple[float, float, float]) -> DataFrame:
    """``user_id, rank, item_id, score``: lists by the weighted sum of the three components."""
    weights = check_weights(*weights)
    lists = rank_pools(split.pools, split.train, components, lambda pool: [((), mixed(scaled_components(pool), weights))], k)
    return lists.drop("seen")


def hybrid_topk_job(spark: SparkSession, folder: str, k: int = 10, alpha: float = DEFAULT_WEIGHTS[0],
                    beta: float = DEFAULT_WEIGHTS[1], gamma: float = DEFAULT_WEIGHTS[2]) -> DataFrame:
    """Weighted hybrid of collaborative, content and outcome scores."""
    inputs = model_inputs(spark, folder)
    components = pool_components(svd_model(inputs), content_model(inputs), inputs.outcome_features())
    return hybrid_topk(inputs.split, components, k, (alpha, beta, gamma))


def switching_topk_job(spark: SparkSession, folder: str, k: int = 10,
                       threshold: int = DEFAULT_SWITCH_THRESHOLD) -> DataFrame:
    """Collaborative lists for learners with more than ``threshold`` training cells, content lists otherwise."""
    inputs = model_inputs(spark, folder)
    s = inputs.split
    warm, cold = pools_by_history(s.pools, s.train, threshold)
    cf = svd_model(inputs).recommend(warm, s.train, k)
    content = content_model(inputs).recommend(cold, s.train, k)
    return cf.withColumn("source", F.lit("cf")).unionByName(content.withColumn("source", F.lit("content")))


def model_comparison_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Side by side per learner and rank: what Popularity, content and SVD recommend."""
    k = check_k(k)
    inputs = model_inputs(spark, folder)
    s = inputs.split
    pop = PopularityRecommender().fit(s.train, s.items, s.items_fit()).recommend(s.pools, k)
    lists = {
        "popularity_item": pop,
        "content_item": content_model(inputs).recommend(s.pools, s.train, k),
        "svd_item": svd_model(inputs).recommend(s.pools, s.train, k),
    }
    out = None
    for name, recs in lists.items():
        part = recs.select("user_id", "rank", F.col("item_id").alias(name))
        out = part if out is None else out.join(part, ["user_id", "rank"], "full")
    return out.select("user_id", "rank", *lists.keys())


def score_decomposition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per learner and unseen pool item: three component scores, their sum and its rank."""
    inputs = model_inputs(spark, folder)
    s = inputs.split
    pop = PopularityRecommender().fit(s.train, s.items, s.items_fit()).item_scores
    top_value = pop.agg(F.max("score")).first()[0] or 0
    share = (F.col("score").cast("double") / F.lit(float(top_value))) if top_value > 0 else F.lit(0.0)
    pop_scaled = pop.select("item_id", share.alias("popularity"))
    pairs = inputs.unseen_pairs()
    with_pop = join_catalogue(pairs, pop_scaled, ["item_id"], spread_by=["user_id"], small_fits=s.items_fit())
    with_content = content_model(inputs).score(with_pop).withColumnRenamed("score", "content")
    comps = outcome_component(with_content, inputs.outcome_features(), s.items_fit())
    total = F.round(F.col("popularity") + F.col("content") + F.col("outcome"), 9)
    w = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("item_id").asc())
    return comps.withColumn("total", total).withColumn("rank", F.row_number().over(w).cast("int")).select(
        "user_id", "item_id", "popularity", "content", "outcome", "total", "rank"
    )


def scoped_popularity_user_metrics(split: Split, k: int) -> DataFrame:
    recs = PopularityRecommender().fit(split.train, split.items, split.items_fit()).recommend(split.pools, k)
    return user_metrics(recs, relevant_items(split.test), [k]).drop("k")


def cold_start_report(per_user: DataFrame, train: DataFrame, bounds=(1, 5, 20)) -> DataFrame:
    """``bucket, n_users`` and mean metrics per bucket of training-cell counts."""
    edges = sorted(int(b) for b in bounds)
    n_train = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_user.join(n_train, "user_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    labels = []
    lo = 0
    for edge in edges:
        label = str(lo) if edge - 1 == lo else f"{lo}-{edge - 1}"
        labels.append((lo, edge, label))
        lo = edge
    bucket = F.lit(f"{lo}+")
    for lo_b, hi_b, label in reversed(labels):
        bucket = F.when((F.col("_n") >= lo_b) & (F.col("_n") < hi_b), F.lit(label)).otherwise(bucket)
    return joined.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.count(F.lit(1)).cast("long").alias("n_users"), *[F.avg(m).alias(m) for m in METRICS]
    )


def cold_start_report_job(spark: SparkSession, folder: str, k: int = 10, bounds=(1, 5, 20)) -> DataFrame:
    """Scoped Popularity quality for learners grouped by training history."""
    split = model_inputs(spark, folder).split
    return cold_start_report(scoped_popularity_user_metrics(split, check_k(k)), split.train, bounds)


def fairness_audit(per_user: DataFrame, student_info: DataFrame,
                   attributes=("gender", "imd_band", "disability")) -> DataFrame:
    """``attribute, value, n_users`` and mean metrics per demographic group (null is a group)."""
    info = first_info_rows(student_info).select("user_id", *attributes)
    joined = per_user.join(info, "user_id", "left")
    long = joined.select(
        *METRICS,
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                            for a in attributes])).alias("_a"),
    ).select("_a.attribute", "_a.value", *METRICS)
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n_users"), *[F.avg(m).alias(m) for m in METRICS]
    )


def fairness_audit_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Scoped Popularity quality by gender, deprivation band and disability."""
    split = model_inputs(spark, folder).split
    return fairness_audit(scoped_popularity_user_metrics(split, check_k(k)), read_table(spark, folder, "student_info"))


def outcome_precision_per_user(recs: DataFrame, relevant: DataFrame, outcome: DataFrame, k: int,
                                by: list[str] | None = None) -> DataFrame:
    """``*by, user_id, op``: per evaluated user, the relevant hits in the first k weighted by
    the item's training mean score / 100 (0 when unknown), divided by k."""
    keys = (by or []) + ["user_id"]
    rel = relevant.select(*keys, "item_id").distinct()
    evaluated = rel.select(*keys).distinct()
    hit_rows = recs.where(F.col("rank") <= F.lit(k)).select(*keys, "item_id").join(rel, keys + ["item_id"], "left_semi")
    weights = outcome.select(*((by or []) + ["item_id"]), (F.col("mean_score") / F.lit(100.0)).alias("_w"))
    weighted = join_catalogue(hit_rows, weights, (by or []) + ["item_id"], "left", spread_by=["user_id"]).groupBy(*keys).agg(
        F.sum(F.coalesce("_w", F.lit(0.0))).alias("_s"))
    return evaluated.join(weighted, keys, "left").select(
        *keys, (F.coalesce("_s", F.lit(0.0)) / F.lit(float(k))).alias("op"))


def outcome_precision_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Precision weighted by how well each recommended item's training learners scored."""
    k = check_k(k)
    inputs = model_inputs(spark, folder)
    s = inputs.split
    recs = PopularityRecommender().fit(s.train, s.items, s.items_fit()).recommend(s.pools, k)
    per_user = outcome_precision_per_user(recs, relevant_items(s.test), inputs.outcome_features(), k)
    return per_user.agg(
        F.lit(k).cast("int").alias("k"),
        F.coalesce(F.avg("op"), F.lit(0.0)).alias("outcome_precision"),
        F.count(F.lit(1)).cast("long").alias("n_users"),
    )


def evaluate_lists(recs: DataFrame, split: Split, ks) -> DataFrame:
    """Mean metrics of a set of lists over the split's evaluated users."""
    return evaluate(user_metrics(recs, relevant_items(split.test), ks), ks)


# DuckDB oracles. Content features at min_count 10, the learners' profiles and the
# cosine scores follow the same definitions as the Spark jobs; scores are rounded to
# 12 decimals on both sides before ranking.
_FEATURES_CTE = """
feat AS (
  WITH tc AS (SELECT activity_type, COUNT(*) AS n FROM vle GROUP BY 1),
       b AS (SELECT MIN(week_from) AS f0, MAX(week_from) AS f1, MIN(week_to) AS t0, MAX(week_to) AS t1 FROM vle)
  SELECT id_site AS item_id, CASE WHEN tc.n >= 10 THEN 'type:' || v.activity_type ELSE 'type:other' END AS feature,
         1.0 AS value FROM vle v JOIN tc USING (activity_type)
  UNION ALL SELECT id_site, 'scope:' || code_module || '_' || code_presentation, 1.0 FROM vle
  UNION ALL SELECT id_site, 'week_from', CASE WHEN b.f1 = b.f0 THEN 0.0 ELSE (week_from - b.f0) / (b.f1 - b.f0) END
            FROM vle, b WHERE week_from IS NOT NULL
  UNION ALL SELECT id_site, 'week_to', CASE WHEN b.t1 = b.t0 THEN 0.0 ELSE (week_to - b.t0) / (b.t1 - b.t0) END
            FROM vle, b WHERE week_to IS NOT NULL
), inorm AS (SELECT item_id, sqrt(SUM(value * value)) AS n FROM feat GROUP BY 1)
"""

ITEM_CONTENT_FEATURES_SQL = "WITH " + _FEATURES_CTE + "SELECT item_id, feature, CAST(value AS DOUBLE) AS value FROM feat"

ITEM_SIMILARITY_SQL = "WITH " + _FEATURES_CTE + """,
scope AS (SELECT item_id, feature AS scope FROM feat WHERE feature LIKE 'scope:%'),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id FROM scope a JOIN scope b ON a.scope = b.scope AND a.item_id <> b.item_id
), sims AS (
  SELECT p.item_id, p.other_item_id,
         round(COALESCE((SELECT SUM(fa.value * fb.value) FROM feat fa JOIN feat fb ON fa.feature = fb.feature
                          WHERE fa.item_id = p.item_id AND fb.item_id = p.other_item_id), 0)
               / (na.n * nb.n), 12) AS similarity
  FROM pairs p JOIN inorm na ON na.item_id = p.item_id JOIN inorm nb ON nb.item_id = p.other_item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS rank FROM sims
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, similarity FROM ranked WHERE rank <= 10
"""

def _content_sql(select: str) -> str:
    base = RANKING_STEPS_SQL.format(pool="pool", k=10, source="student_vle")
    return base + ", " + _FEATURES_CTE + """,
ti AS (SELECT DISTINCT t.user_id, t.item_id FROM train t WHERE t.item_id IN (SELECT item_id FROM feat)),
prof AS (
  SELECT ti.user_id, f.feature, SUM(f.value) / (SELECT COUNT(*) FROM ti t2 WHERE t2.user_id = ti.user_id) AS value
  FROM ti JOIN feat f USING (item_id) GROUP BY 1, 2
), pnorm AS (SELECT user_id, sqrt(SUM(value * value)) AS n FROM prof GROUP BY 1),
cscore AS (
  SELECT u.user_id, u.item_id,
         CASE WHEN pn.n IS NULL OR pn.n = 0 OR inn.n IS NULL OR inn.n = 0 THEN 0.0 ELSE
           round(COALESCE((SELECT SUM(f.value * p.value) FROM feat f JOIN prof p ON p.feature = f.feature
                           WHERE f.item_id = u.item_id AND p.user_id = u.user_id), 0) / (pn.n * inn.n), 12) END AS score
  FROM unseen u LEFT JOIN pnorm pn USING (user_id) LEFT JOIN inorm inn USING (item_id)
), crecs AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
         item_id, score FROM cscore
)
""" + select


CONTENT_TOPK_SQL = _content_sql("SELECT user_id, rank, item_id, score FROM crecs WHERE rank <= 10")


def _outcome_sql(select: str) -> str:
    return RANKING_STEPS_SQL.format(pool="pool", k=10, source="student_vle") + """,
us_score AS (SELECT id_student AS user_id, AVG(score) AS user_score FROM student_assessment, cut
             WHERE date_submitted <= c AND score IS NOT NULL GROUP BY 1),
outcome AS (SELECT t.item_id, CAST(COUNT(*) AS BIGINT) AS access_count, AVG(s.user_score) AS mean_score
            FROM (SELECT DISTINCT user_id, item_id FROM train) t LEFT JOIN us_score s USING (user_id) GROUP BY 1)
""" + select


ITEM_OUTCOME_FEATURES_SQL = _outcome_sql("SELECT item_id, access_count, mean_score FROM outcome")

OUTCOME_PRECISION_SQL = _outcome_sql("""
, op AS (
  SELECT r.user_id, COALESCE(SUM(COALESCE(o.mean_score / 100.0, 0.0)) FILTER (WHERE x.item_id IS NOT NULL), 0.0) / 10 AS op
  FROM (SELECT DISTINCT user_id FROM rel) r
  LEFT JOIN (SELECT x.* FROM recs x JOIN test t USING (user_id, item_id) WHERE x.rank <= 10) x USING (user_id)
  LEFT JOIN outcome o ON o.item_id = x.item_id GROUP BY 1
)
SELECT 10 AS k, COALESCE(AVG(op), 0.0) AS outcome_precision, CAST(COUNT(*) AS BIGINT) AS n_users FROM op
""")


def _metric_group_sql(select: str) -> str:
    return ranking_sql(select)


COLD_START_REPORT_SQL = _metric_group_sql("""
, nt AS (SELECT user_id, COUNT(*) AS n FROM train GROUP BY 1),
b AS (SELECT m.*, CASE WHEN COALESCE(nt.n, 0) < 1 THEN '0' WHEN nt.n < 5 THEN '1-4' WHEN nt.n < 20 THEN '5-19'
                       ELSE '20+' END AS bucket FROM metrics m LEFT JOIN nt USING (user_id))
SELECT bucket, CAST(COUNT(*) AS BIGINT) AS n_users, AVG(precision) AS precision, AVG(recall) AS recall,
       AVG(ndcg) AS ndcg, AVG(hit_rate) AS hit_rate FROM b GROUP BY 1
""")

FAIRNESS_AUDIT_SQL = _metric_group_sql("""
, fi AS (SELECT id_student AS user_id, gender, imd_band, disability,
                row_number() OVER (PARTITION BY id_student ORDER BY code_module, code_presentation) AS rn FROM student_info),
j AS (SELECT m.*, fi.gender, fi.imd_band, fi.disability FROM metrics m LEFT JOIN (SELECT * FROM fi WHERE rn = 1) fi USING (user_id)),
l AS (SELECT 'gender' AS attribute, gender AS value, * FROM j UNION ALL SELECT 'imd_band', imd_band, * FROM j
      UNION ALL SELECT 'disability', disability, * FROM j)
SELECT attribute, value, CAST(COUNT(*) AS BIGINT) AS n_users, AVG(precision) AS precision, AVG(recall) AS recall,
       AVG(ndcg) AS ndcg, AVG(hit_rate) AS hit_rate FROM l GROUP BY 1, 2
""")


SCORE_DECOMPOSITION_SQL = _content_sql("""
, us_score AS (SELECT id_student AS user_id, AVG(score) AS user_score FROM student_assessment, cut
               WHERE date_submitted <= c AND score IS NOT NULL GROUP BY 1),
outcome AS (SELECT t.item_id, AVG(s.user_score) AS mean_score
            FROM (SELECT DISTINCT user_id, item_id FROM train) t LEFT JOIN us_score s USING (user_id) GROUP BY 1),
top AS (SELECT MAX(score) AS m FROM pop),
parts AS (
  SELECT c.user_id, c.item_id,
         CASE WHEN top.m > 0 THEN CAST(p.score AS DOUBLE) / top.m ELSE 0.0 END AS popularity,
         c.score AS content, COALESCE(o.mean_score / 100.0, 0.0) AS outcome
  FROM cscore c JOIN pop p USING (item_id) CROSS JOIN top LEFT JOIN outcome o USING (item_id)
), totals AS (SELECT *, round(popularity + content + outcome, 9) AS total FROM parts)
SELECT user_id, item_id, popularity, content, outcome, total,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, item_id) AS INTEGER) AS rank
FROM totals
""")
