"""Early warnings: better than a constant on held-out results, and blind to what comes later."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from learnrank.plans import early_warning as ew
from learnrank.sources.tables import load_tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return load_tables(spark, mid_dir)


def risks(df) -> dict:
    return {tuple(r)[:3]: r["risk"] for r in df.collect()}


def test_better_than_the_share_of_earlier_periods(spark):
    large = load_tables(spark, os.path.join(data_root(), "sf0.1"))
    found = [r for r in ew.at_risk_learners(large).collect() if r["at_risk"] is not None]
    latest = max(r["code_presentation"] for r in found)
    results = large.student_info.withColumnRenamed("id_student", "user_id")
    share = ew.open_registrations(large.student_registration, 56).where(F.col("code_presentation") != latest).join(
        results, ew.PAIR).agg(F.avg(F.col("final_result").isin(*ew.RISK_RESULTS).cast("double"))).first()[0]
    assert len(found) >= 500 and all(0 <= r["risk"] <= 1 for r in found)
    error = sum((r["risk"] - r["at_risk"]) ** 2 for r in found)
    assert error < 0.9 * sum((share - r["at_risk"]) ** 2 for r in found)


def test_later_rows_and_own_results_change_nothing(tables):
    before = risks(ew.at_risk_learners(tables, 40))
    latest = {p for _, _, p in before}.pop()
    hidden = F.when(F.col("code_presentation") != latest, F.col("final_result"))
    known = replace(tables, student_vle=tables.student_vle.where("date <= 40"),
                    student_assessment=tables.student_assessment.where("date_submitted <= 40"),
                    student_info=tables.student_info.withColumn("final_result", hidden))
    after = ew.at_risk_learners(known, 40)
    assert {r["at_risk"] for r in after.collect()} == {None}
    assert risks(after) == pytest.approx(before)


def test_one_row_for_each_open_registration_of_the_latest_period(tables):
    found = ew.at_risk_learners(tables, 56)
    rows = tables.student_registration.toPandas()
    rows = rows[~(rows.date_registration > 56) & ~(rows.date_unregistration <= 56)]
    rows = rows[rows.code_presentation == rows.code_presentation.max()]
    assert sorted(risks(found)) == sorted(set(zip(rows.id_student, rows.code_module, rows.code_presentation)))


def test_without_earlier_periods_or_results(tables):
    latest = tables.student_registration.agg(F.max("code_presentation")).first()[0]
    single = replace(tables, student_registration=tables.student_registration.where(F.col("code_presentation") == latest))
    assert ew.at_risk_learners(single).count() == 0
    assert ew.at_risk_learners(replace(tables, student_registration=tables.student_registration.limit(0))).count() == 0
    unknown = replace(tables, student_info=tables.student_info.limit(0))
    assert set(risks(ew.at_risk_learners(unknown)).values()) == {0.5}
