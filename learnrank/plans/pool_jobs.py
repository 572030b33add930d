"""Jobs over the catalogue, the registrations and the candidate pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.operators import candidates as cand
from learnrank.operators.interactions import distinct_users
from learnrank.plans.split import load_log, split_from_folder
from learnrank.sources.tables import read_table


def _scoped(spark: SparkSession, folder: str):
    log = load_log(spark, folder)
    pools = cand.scoped_pools(
        log, read_table(spark, folder, "vle"), read_table(spark, folder, "student_registration")
    )
    return log, pools


def observed_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue items that occur in the log, with their scope: ``item_id, scope``."""
    return cand.observed_catalogue(read_table(spark, folder, "vle"), load_log(spark, folder))


OBSERVED_CATALOGUE_SQL = """
SELECT id_site AS item_id, code_module || '_' || code_presentation AS scope FROM vle
WHERE id_site IN (SELECT id_site FROM student_vle)
"""


def scope_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per scope, the sorted used items: ``scope, items, n_items``."""
    observed = cand.observed_catalogue(read_table(spark, folder, "vle"), load_log(spark, folder))
    return cand.scope_item_lists(observed)


SCOPE_ITEMS_SQL = """
SELECT code_module || '_' || code_presentation AS scope, list_sort(list(DISTINCT id_site)) AS items,
       CAST(COUNT(DISTINCT id_site) AS BIGINT) AS n_items
FROM vle WHERE id_site IN (SELECT id_site FROM student_vle) GROUP BY 1
"""


def user_scopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered student, the sorted registered scopes: ``user_id, scopes``."""
    return cand.user_scope_lists(read_table(spark, folder, "student_registration"))


USER_SCOPES_SQL = """
SELECT id_student AS user_id, list_sort(list(DISTINCT code_module || '_' || code_presentation)) AS scopes
FROM student_registration GROUP BY 1
"""


def scoped_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Course-scoped pool pairs ``user_id, item_id`` before seen items are removed."""
    _, pools = _scoped(spark, folder)
    return pools.pairs()


SCOPED_CANDIDATES_SQL = """
WITH cat AS (SELECT id_site AS item_id, code_module || '_' || code_presentation AS scope FROM vle
             WHERE id_site IN (SELECT id_site FROM student_vle)),
     us AS (SELECT DISTINCT id_student AS user_id, code_module || '_' || code_presentation AS scope
            FROM student_registration WHERE id_student IN (SELECT id_student FROM student_vle))
SELECT DISTINCT us.user_id, cat.item_id FROM us JOIN cat USING (scope)
"""


def unseen_candidates_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """Course-scoped pool pairs without the user's training items: ``user_id, item_id``."""
    split = split_from_folder(spark, folder, test_fraction)
    return cand.remove_seen(split.pools.pairs(), split.train)


UNSEEN_CANDIDATES_SQL = f"""
WITH cat AS (SELECT id_site AS item_id, code_module || '_' || code_presentation AS scope FROM vle
             WHERE id_site IN (SELECT id_site FROM student_vle)),
     us AS (SELECT DISTINCT id_student AS user_id, code_module || '_' || code_presentation AS scope
            FROM student_registration WHERE id_student IN (SELECT id_student FROM student_vle)),
     tr AS (SELECT DISTINCT id_student AS user_id, id_site AS item_id FROM student_vle
            WHERE date <= (SELECT CAST(trunc(quantile_cont(date, 0.8)) AS INTEGER)
                           FROM student_vle WHERE date IS NOT NULL))
SELECT DISTINCT us.user_id, cat.item_id FROM us JOIN cat USING (scope)
WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = us.user_id AND tr.item_id = cat.item_id)
"""


def user_pool_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, pool_size`` for every log user, 0 for an empty pool."""
    log, pools = _scoped(spark, folder)
    return pools.sizes(distinct_users(log))


USER_POOL_SIZES_SQL = """
WITH cat AS (SELECT id_site AS item_id, code_module || '_' || code_presentation AS scope FROM vle
             WHERE id_site IN (SELECT id_site FROM student_vle)),
     us AS (SELECT DISTINCT id_student AS user_id, code_module || '_' || code_presentation AS scope
            FROM student_registration),
     p AS (SELECT us.user_id, COUNT(DISTINCT cat.item_id) AS n FROM us JOIN cat USING (scope) GROUP BY 1)
SELECT u.id_student AS user_id, CAST(COALESCE(p.n, 0) AS BIGINT) AS pool_size
FROM (SELECT DISTINCT id_student FROM student_vle) u LEFT JOIN p ON p.user_id = u.id_student
"""


def candidate_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising pool sizes over all log users."""
    log, pools = _scoped(spark, folder)
    return cand.candidate_stats(pools.sizes(distinct_users(log)))


CANDIDATE_STATS_SQL = f"""
WITH s AS ({USER_POOL_SIZES_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS n_users, CAST(MIN(pool_size) AS BIGINT) AS min_size,
       CAST(trunc(quantile_cont(pool_size, 0.5)) AS BIGINT) AS median_size,
       AVG(pool_size) AS mean_size, CAST(MAX(pool_size) AS BIGINT) AS max_size
FROM s
"""


def enrolment_counts(student_registration: DataFrame) -> DataFrame:
    """Distinct students per presentation: ``code_module, code_presentation, n_students``."""
    return student_registration.groupBy("code_module", "code_presentation").agg(
        F.count_distinct("id_student").cast("long").alias("n_students")
    )


def enrolment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of students registered on each course presentation."""
    return enrolment_counts(read_table(spark, folder, "student_registration"))


ENROLMENT_COUNTS_SQL = """
SELECT code_module, code_presentation, CAST(COUNT(DISTINCT id_student) AS BIGINT) AS n_students
FROM student_registration GROUP BY 1, 2
"""
