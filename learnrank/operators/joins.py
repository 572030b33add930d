"""Join strategies for a large side against a catalogue-sized side.

Many joins here match a user-keyed table against a table keyed by a course scope, a
rank within a scope or an item. Some keys are hot: one presentation can hold a third
of all learners and one landing page a tenth of all clicks. Hashing such a key puts
all its rows in one task, so the smaller side is either broadcast, after a count has
proved it small, or the hot keys are found in a sample of the larger side and only
they are spread: their rows on the large side get one of ``SALT_BUCKETS`` salts and
their rows on the small side are copied once per salt. Every other key keeps salt 0,
so the small side grows only by the hot keys' rows. The join stays exact; the sample
only decides where rows go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnrank import config

# A key is hot when it holds at least this share of a sample of the large side.
HOT_KEY_SHARE = 0.01

# Fraction of the large side sampled to find hot keys, and the sample's seed.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_SEED = 17


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when a count proves ``df`` has at most ``max_rows`` rows."""
    limit = config.BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if limit <= 0:
        return False
    return df.limit(limit + 1).count() <= limit


def hot_keys(big: DataFrame, on: list[str]) -> DataFrame:
    """Keys of ``big`` holding at least ``HOT_KEY_SHARE`` of a sample, with their salt count.

    At most ``1 / HOT_KEY_SHARE`` keys qualify, so the result is tiny and is built
    on the driver from the sampled counts.
    """
    sample = big.select(*on).sample(fraction=HOT_KEY_SAMPLE, seed=HOT_KEY_SEED)
    counts = sample.groupBy(*on).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c")).first()[0] or 0
    floor = max(20.0, HOT_KEY_SHARE * total)
    rows = counts.where(F.col("_c") >= F.lit(floor)).select(*on).collect()
    schema = big.select(*on).schema
    spark = big.sparkSession
    keys = spark.createDataFrame([tuple(r) for r in rows], schema)
    return keys.withColumn("_hot_salts", F.lit(int(config.SALT_BUCKETS)))


def join_catalogue(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                   spread_by: list[str] | None = None, small_fits: bool | None = None) -> DataFrame:
    """Join ``big`` to the catalogue-sized ``small`` without a hot-key task.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; rows of ``big``
    are never duplicated or lost. ``spread_by`` names the columns of ``big`` that
    pick a hot row's salt (its identifying columns; by default all that can be hashed).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if small_fits is None:
        small_fits = fits_broadcast(small)
    if small_fits:
        return big.join(F.broadcast(small), on, how)
    hot = F.broadcast(hot_keys(big, on))
    cols = spread_by or [f.name for f in big.schema.fields if not isinstance(f.dataType, T.MapType)]
    salted_big = big.join(hot, on, "left").withColumn(
        "_join_salt", F.when(F.col("_hot_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*cols), F.col("_hot_salts")))
    ).drop("_hot_salts")
    salted_small = small.join(hot, on, "left").withColumn(
        "_join_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_hot_salts"), F.lit(1)) - F.lit(1)))
    ).drop("_hot_salts")
    return salted_big.join(salted_small, on + ["_join_salt"], how).drop("_join_salt")
