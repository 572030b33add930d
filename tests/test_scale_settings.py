"""Results that must not depend on broadcast limits, table sizes or whether a job ran before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnrank import config
from learnrank.plans import evaluation, models_jobs
from tests.helpers import rows_of_spark


def test_item_similarity_without_broadcasts(spark, small_dir, monkeypatch):
    expected = rows_of_spark(models_jobs.item_similarity_job(spark, small_dir))
    for limit in (0, 25):
        monkeypatch.setattr(config, "BROADCAST_MAX_ROWS", limit)
        assert rows_of_spark(models_jobs.item_similarity_job(spark, small_dir)) == expected


def test_second_run_reuses_the_split(spark, small_dir, monkeypatch):
    first = rows_of_spark(evaluation.split_reuse_job(spark, small_dir))

    def refuse(*args, **kwargs):
        pytest.fail("the split was built again")

    monkeypatch.setattr(evaluation, "build_split", refuse)
    assert rows_of_spark(evaluation.split_reuse_job(spark, small_dir)) == first
