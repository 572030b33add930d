"""Data profiling: per-table summaries and validation of the click log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.functions.columns import scope_key
from learnrank.operators.candidates import registered_scopes
from learnrank.operators.interactions import dealt_by_learner
from learnrank.operators.joins import join_catalogue
from learnrank.sources.schemas import SCHEMAS, TABLE_NAMES
from learnrank.sources.tables import bind_schema, read_raw, read_table


def table_summary(name: str, raw: DataFrame) -> DataFrame:
    """One row ``table, rows, columns, total_nulls`` of a stored table."""
    nulls = [F.count_if(F.col(c).isNull()) for c in raw.columns]
    total = reduce(lambda a, b: a + b, nulls) if nulls else F.lit(0)
    return raw.agg(
        F.count(F.lit(1)).cast("long").alias("rows"), total.cast("long").alias("total_nulls")
    ).select(
        F.lit(name).alias("table"), "rows", F.lit(len(raw.columns)).cast("int").alias("columns"),
        "total_nulls",
    )


def dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, stored columns and null cells of each of the seven tables.

    Every table is located and bound to its declared schema before anything is
    counted, so a missing table fails the job and is named, first in load order.
    """
    raws = []
    for name in TABLE_NAMES:
        raw = read_raw(spark, folder, name)
        bind_schema(raw, name)
        raws.append((name, raw))
    return reduce(DataFrame.unionByName, [table_summary(n, r) for n, r in raws])


DATASET_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST({len(SCHEMAS[t].fields)} AS INTEGER) AS columns, CAST(COALESCE(SUM("
    + " + ".join(f"CAST({f.name} IS NULL AS INTEGER)" for f in SCHEMAS[t].fields)
    + f"), 0) AS BIGINT) AS total_nulls FROM {t}"
    for t in TABLE_NAMES
)


def log_quality_report(student_vle: DataFrame, vle: DataFrame,
                       student_registration: DataFrame) -> DataFrame:
    """``check, n``: counts of each kind of problem row in the click log.

    Checks: rows, null_day, zero_clicks, repeated_rows, unknown_site,
    unregistered_user, outside_registration, repeated_registrations.
    """
    def checks(row: DataFrame) -> DataFrame:
        return row.unpivot([], row.columns, "check", "n")

    def times(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("times"))), F.lit(0))

    def repeated() -> F.Column:
        return F.coalesce(F.sum(F.col("times") - 1), F.lit(0))

    student_vle = dealt_by_learner(student_vle, "id_student")
    copies = student_vle.groupBy(*student_vle.columns).agg(F.count(F.lit(1)).alias("times"))
    rows = copies.agg(
        times(F.lit(True)).alias("rows"), times(F.col("date").isNull()).alias("null_day"),
        times(F.col("sum_click") == 0).alias("zero_clicks"), repeated().alias("repeated_rows"))

    sites = vle.select(F.col("id_site").alias("item_id"), scope_key().alias("scope"))
    pairs = student_vle.groupBy(F.col("id_student").alias("user_id"), F.col("id_site").alias("item_id")).agg(
        F.count(F.lit(1)).alias("times"))
    placed = join_catalogue(pairs, sites, ["item_id"], "left", spread_by=["user_id"]).join(
        registered_scopes(student_registration).withColumn("registered", F.lit(True)), ["user_id", "scope"], "left")
    places = placed.agg(
        times(F.col("scope").isNull()).alias("unknown_site"),
        times(F.col("scope").isNotNull() & F.col("registered").isNull()).alias("outside_registration"))

    unregistered = student_vle.select("id_student").distinct().join(student_registration, "id_student", "left_anti").agg(
        F.count(F.lit(1)).alias("unregistered_user"))
    registrations = student_registration.groupBy(*student_registration.columns).agg(F.count(F.lit(1)).alias("times")).agg(
        repeated().alias("repeated_registrations"))
    return reduce(DataFrame.unionByName, [checks(r) for r in (rows, places, unregistered, registrations)])


def log_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the click log against the catalogue and the registrations."""
    return log_quality_report(
        read_table(spark, folder, "student_vle"),
        read_table(spark, folder, "vle"),
        read_table(spark, folder, "student_registration"),
    )


LOG_QUALITY_REPORT_SQL = """
WITH l AS (SELECT * FROM student_vle),
     s AS (SELECT id_site, code_module || '_' || code_presentation AS scope FROM vle),
     r AS (SELECT DISTINCT id_student, code_module || '_' || code_presentation AS scope FROM student_registration)
SELECT 'rows' AS "check", CAST(COUNT(*) AS BIGINT) AS n FROM l
UNION ALL SELECT 'null_day', COUNT(*) FROM l WHERE date IS NULL
UNION ALL SELECT 'zero_clicks', COUNT(*) FROM l WHERE sum_click = 0
UNION ALL SELECT 'repeated_rows', (SELECT COUNT(*) FROM l) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM l))
UNION ALL SELECT 'unknown_site', COUNT(*) FROM l WHERE id_site NOT IN (SELECT id_site FROM s)
UNION ALL SELECT 'unregistered_user', COUNT(DISTINCT id_student) FROM l
          WHERE id_student NOT IN (SELECT id_student FROM student_registration)
UNION ALL SELECT 'outside_registration', COUNT(*) FROM l JOIN s USING (id_site)
          WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id_student = l.id_student AND r.scope = s.scope)
UNION ALL SELECT 'repeated_registrations', (SELECT COUNT(*) FROM student_registration)
          - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM student_registration))
"""
