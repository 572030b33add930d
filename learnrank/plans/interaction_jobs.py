"""Jobs over the interaction log: projection, cutoff, split, id spaces and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.operators import interactions as ops
from learnrank.operators.joins import join_catalogue
from learnrank.operators.ordinals import dense_ids
from learnrank.plans.split import load_log
from learnrank.sources.tables import read_table

# DuckDB expression of the cutoff day at the default test fraction, shared by the oracles.
CUTOFF_SQL = (
    "(SELECT CAST(trunc(quantile_cont(date, 0.8)) AS INTEGER) FROM student_vle WHERE date IS NOT NULL)"
)


def interaction_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, item_id, day, weight``: one row per click record, repeats kept."""
    return load_log(spark, folder)


INTERACTION_LOG_SQL = """
SELECT id_student AS user_id, id_site AS item_id, date AS day, sum_click AS weight FROM student_vle
"""


def temporal_cutoff_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """One row: the cutoff day separating training from test, and the test fraction."""
    return ops.temporal_cutoff(load_log(spark, folder), test_fraction)


TEMPORAL_CUTOFF_SQL = f"SELECT {CUTOFF_SQL} AS cutoff, CAST(0.2 AS DOUBLE) AS test_fraction"


def temporal_split_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """Every dated log row labelled ``train`` or ``test``: ``side, user_id, item_id, day, weight``."""
    log = load_log(spark, folder)
    return ops.label_sides(log, ops.temporal_cutoff_value(log, test_fraction))


TEMPORAL_SPLIT_SQL = f"""
SELECT CASE WHEN date <= {CUTOFF_SQL} THEN 'train' ELSE 'test' END AS side,
       id_student AS user_id, id_site AS item_id, date AS day, sum_click AS weight
FROM student_vle WHERE date IS NOT NULL
"""


def id_universe_job(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, id``: the distinct users and items of the whole log."""
    return ops.id_universe(load_log(spark, folder))


ID_UNIVERSE_SQL = """
SELECT DISTINCT 'user' AS kind, id_student AS id FROM student_vle
UNION ALL
SELECT DISTINCT 'item' AS kind, id_site AS id FROM student_vle
"""


def interaction_matrix_job(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Click sums per side of ``cutoff`` and per (user, item): ``side, user_id, item_id, weight``.

    Without an explicit cutoff the temporal cutoff of the log is used.
    """
    log = load_log(spark, folder)
    c = ops.temporal_cutoff_value(log) if cutoff is None else int(cutoff)
    return ops.interaction_cells(log, c)


INTERACTION_MATRIX_SQL = f"""
SELECT CASE WHEN date <= {CUTOFF_SQL} THEN 'train' ELSE 'test' END AS side,
       id_student AS user_id, id_site AS item_id, CAST(SUM(sum_click) AS BIGINT) AS weight
FROM student_vle WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def dense_index(log: DataFrame) -> DataFrame:
    """``kind, id, ordinal``: zero-based ordinals in ascending id order, per kind."""
    users = dense_ids(log, "user_id").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "ordinal")
    items = dense_ids(log, "item_id").select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"), "ordinal")
    return users.unionByName(items)


def dense_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ordinals for users and items of the log."""
    return dense_index(load_log(spark, folder))


DENSE_INDEX_SQL = """
SELECT 'user' AS kind, id_student AS id, CAST(dense_rank() OVER (ORDER BY id_student) - 1 AS BIGINT) AS ordinal
FROM (SELECT DISTINCT id_student FROM student_vle)
UNION ALL
SELECT 'item' AS kind, id_site AS id, CAST(dense_rank() OVER (ORDER BY id_site) - 1 AS BIGINT) AS ordinal
FROM (SELECT DISTINCT id_site FROM student_vle)
"""


def encode_ids(log: DataFrame, cutoff: int) -> DataFrame:
    """Cells of both sides with their ordinals: ``side, user_id, item_id, row, col, weight``."""
    cells = ops.interaction_cells(log, cutoff)
    users = dense_ids(log, "user_id").withColumnRenamed("ordinal", "row")
    items = dense_ids(log, "item_id").withColumnRenamed("ordinal", "col")
    with_rows = cells.join(users, "user_id")
    with_cols = join_catalogue(with_rows, items, ["item_id"], spread_by=["user_id"])
    return with_cols.select("side", "user_id", "item_id", "row", "col", "weight")


def encode_ids_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """The split's cells as a coordinate-form sparse matrix over the shared id spaces."""
    log = load_log(spark, folder)
    return encode_ids(log, ops.temporal_cutoff_value(log, test_fraction))


ENCODE_IDS_SQL = f"""
WITH u AS (SELECT id_student, CAST(dense_rank() OVER (ORDER BY id_student) - 1 AS BIGINT) AS row
           FROM (SELECT DISTINCT id_student FROM student_vle)),
     i AS (SELECT id_site, CAST(dense_rank() OVER (ORDER BY id_site) - 1 AS BIGINT) AS col
           FROM (SELECT DISTINCT id_site FROM student_vle)),
     c AS (SELECT CASE WHEN date <= {CUTOFF_SQL} THEN 'train' ELSE 'test' END AS side,
                  id_student, id_site, CAST(SUM(sum_click) AS BIGINT) AS weight
           FROM student_vle WHERE date IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.side, c.id_student AS user_id, c.id_site AS item_id, u.row, i.col, c.weight
FROM c JOIN u USING (id_student) JOIN i USING (id_site)
"""


def split_stats(log: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """One row: ``cutoff, n_users, n_items, train_cells, test_cells, both_cells``.

    Each number is a distributed count; only the six scalars reach the driver.
    """
    cutoff = ops.temporal_cutoff_value(log, test_fraction)
    per_pair = (
        ops.label_sides(log, cutoff)
        .groupBy("user_id", "item_id")
        .agg(
            F.max((F.col("side") == "train").cast("int")).alias("tr"),
            F.max((F.col("side") == "test").cast("int")).alias("te"),
        )
        .agg(
            F.coalesce(F.sum("tr"), F.lit(0)).alias("train_cells"),
            F.coalesce(F.sum("te"), F.lit(0)).alias("test_cells"),
            F.coalesce(F.sum(F.col("tr") * F.col("te")), F.lit(0)).alias("both_cells"),
        )
        .first()
    )
    shape = log.agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("item_id").alias("n_items")
    ).first()
    return log.sparkSession.range(1).select(
        F.lit(cutoff).cast("int").alias("cutoff"),
        F.lit(shape["n_users"]).cast("long").alias("n_users"),
        F.lit(shape["n_items"]).cast("long").alias("n_items"),
        F.lit(per_pair["train_cells"]).cast("long").alias("train_cells"),
        F.lit(per_pair["test_cells"]).cast("long").alias("test_cells"),
        F.lit(per_pair["both_cells"]).cast("long").alias("both_cells"),
    )


def split_stats_job(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> DataFrame:
    """Shape and size of the temporal split."""
    return split_stats(load_log(spark, folder), test_fraction)


SPLIT_STATS_SQL = f"""
WITH c AS (SELECT id_student, id_site,
                  MAX(CASE WHEN date <= {CUTOFF_SQL} THEN 1 ELSE 0 END) AS tr,
                  MAX(CASE WHEN date > {CUTOFF_SQL} THEN 1 ELSE 0 END) AS te
           FROM student_vle WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT {CUTOFF_SQL} AS cutoff,
       (SELECT COUNT(DISTINCT id_student) FROM student_vle) AS n_users,
       (SELECT COUNT(DISTINCT id_site) FROM student_vle) AS n_items,
       CAST(SUM(tr) AS BIGINT) AS train_cells, CAST(SUM(te) AS BIGINT) AS test_cells,
       CAST(SUM(tr * te) AS BIGINT) AS both_cells
FROM c
"""


def binary_interactions_job(spark: SparkSession, folder: str,
                            scopes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Accessed-or-not cells ``user_id, item_id, weight=1``, optionally for chosen presentations."""
    student_vle = read_table(spark, folder, "student_vle")
    vle = read_table(spark, folder, "vle") if scopes is not None else None
    return ops.binary_interactions(student_vle, vle, scopes)


BINARY_INTERACTIONS_SQL = """
SELECT DISTINCT id_student AS user_id, id_site AS item_id, 1 AS weight FROM student_vle
"""
