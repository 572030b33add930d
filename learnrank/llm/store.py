"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnrank.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
