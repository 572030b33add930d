"""Saving, loading and reusing a temporal split.

A saved split is a folder of Parquet tables: ``train``, ``test``, ``users``,
``items``, ``user_scope`` and ``item_scope`` (the factored pools), and a one-row
``meta``. Before members are rewritten, ``meta`` is overwritten with
``complete = false``; it is written with ``complete = true`` only after every
member, so a build that stops half way is never reused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from learnrank.operators.candidates import Pools
from learnrank.plans.split import Split

MEMBERS = ("train", "test", "users", "items", "user_scope", "item_scope")


def _path(folder: str, member: str) -> str:
    return f"{folder.rstrip('/')}/{member}"


def _meta_frame(spark: SparkSession, cutoff: int, test_fraction: float, complete: bool) -> DataFrame:
    return spark.range(1).select(
        F.lit(int(cutoff)).cast("int").alias("cutoff"),
        F.lit(float(test_fraction)).cast("double").alias("test_fraction"),
        F.lit(bool(complete)).alias("complete"),
    )


def save_split(split: Split, folder: str) -> None:
    """Write every member of ``split`` to ``folder``, overwriting, with ``meta`` last."""
    spark = split.train.sparkSession
    _meta_frame(spark, split.cutoff, split.test_fraction, False).write.mode("overwrite").parquet(
        _path(folder, "meta"))
    frames = {
        "train": split.train, "test": split.test, "users": split.users, "items": split.items,
        "user_scope": split.pools.user_scope, "item_scope": split.pools.item_scope,
    }
    for name in MEMBERS:
        frames[name].write.mode("overwrite").parquet(_path(folder, name))
    _meta_frame(spark, split.cutoff, split.test_fraction, True).write.mode("overwrite").parquet(
        _path(folder, "meta"))


def saved_meta(spark: SparkSession, folder: str) -> Row | None:
    """The saved ``meta`` row, or None when there is no readable meta."""
    try:
        return spark.read.parquet(_path(folder, "meta")).first()
    except AnalysisException:
        return None


def load_split(spark: SparkSession, folder: str) -> Split:
    """Read a saved split back (the caller has checked its meta)."""
    meta = saved_meta(spark, folder)
    if meta is None or not meta["complete"]:
        raise FileNotFoundError(f"no complete split in {folder}")
    read = {name: spark.read.parquet(_path(folder, name)) for name in MEMBERS}
    return Split(
        cutoff=int(meta["cutoff"]),
        test_fraction=float(meta["test_fraction"]),
        train=read["train"],
        test=read["test"],
        users=read["users"],
        items=read["items"],
        pools=Pools(read["user_scope"], read["item_scope"], scoped=True),
    )


def reuse_or_build(spark: SparkSession, folder: str, build, test_fraction: float = 0.2,
                   rebuild: bool = False) -> tuple[Split, bool]:
    """Return ``(split, rebuilt)``.

    A complete saved split with the same test fraction is read back unless
    ``rebuild`` is set; otherwise ``build(test_fraction)`` runs, the result is saved
    and then read back from the folder, so later steps start from stored tables.
    """
    meta = None if rebuild else saved_meta(spark, folder)
    if meta is not None and meta["complete"] and float(meta["test_fraction"]) == float(test_fraction):
        return load_split(spark, folder), False
    save_split(build(test_fraction), folder)
    return load_split(spark, folder), True
