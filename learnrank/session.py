"""Session helpers: the shared checkpoint folder and job-scoped scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder and register it with the context.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Lineage cuts and intermediate tables go there, so a lost executor can
    be replaced without losing them. Only a local-mode session without any setting
    gets a fresh folder of its own; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can read"
            )
        root = tempfile.mkdtemp(prefix="learnrank-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, job-owned folder name under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the stored copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    Unlike a checkpoint, the copy lets later steps read only the columns that they need.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
