"""Gap-free ordinals over a total order without a single-partition window.

A window ordered over a whole table runs in one task. Instead rows are cut into
range buckets whose bounds are sampled quantiles of a numeric key that never
decreases along the order; each bucket is numbered by its own window, and the
running total of bucket sizes (one row per bucket) shifts the local numbers. The
bucket of a row depends only on its key, so a recomputed partition gets the same
ordinals.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnrank import config


def _bucketed(df: DataFrame, key: str, bounds: list[float], out: str) -> DataFrame:
    """Add ``out``: the number of the range between ascending ``bounds`` that holds ``key``."""
    if not bounds:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=key, outputCol=out).transform(df)


def ordinal_by(df: DataFrame, order: list[Column], bucket_key: Column, out: str = "ordinal",
               rows_per_bucket: int | None = None, tie_key: Column | None = None) -> DataFrame:
    """Add ``out``: the zero-based position of each row in ``order``.

    ``bucket_key`` must be numeric, non-null and must not decrease along ``order``
    (for ``score desc, item asc`` use ``-score``). Rows with equal keys share a
    bucket, unless ``tie_key`` orders them further (here ``item``): a key that fills more
    than one bucket then gets buckets of its own, cut by the quantiles of ``tie_key``.
    """
    per_bucket = rows_per_bucket or config.ROWS_PER_ORDINAL_BUCKET
    keyed = df.withColumn("_bkey", bucket_key.cast("double")).withColumn(
        "_tkey", (F.lit(0.0) if tie_key is None else tie_key).cast("double"))
    n_buckets = max(1, math.ceil(keyed.count() / per_bucket))
    keys, ties, common = [], [], []
    if n_buckets > 1:
        fractions = [i / n_buckets for i in range(1, n_buckets)]
        keys, ties = keyed.agg(F.percentile_approx("_bkey", fractions, config.QUANTILE_ACCURACY),
                               F.percentile_approx("_tkey", fractions, config.QUANTILE_ACCURACY)).first()
        # A key that is the bound of two buckets holds all rows between them.
        common = [k for k, n in Counter(keys).items() if n > 1]
    alone = [math.nextafter(k, math.inf) for k in common]
    bucketed = _bucketed(_bucketed(keyed, "_bkey", sorted({*keys, *alone}), "_bucket"), "_tkey", sorted(set(ties)), "_part")
    parts = ["_bucket", "_part"]
    bucketed = bucketed.withColumn("_part", F.when(F.col("_bkey").isin(common), F.col("_part")).otherwise(F.lit(0.0)))
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy(*parts).orderBy(*order)) - 1)
    sizes = bucketed.groupBy(*parts).agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running total is a window over a handful of rows.
    before = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), parts)
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bkey", "_tkey", *parts, "_local", "_offset")
    )


def dense_ids(ids: DataFrame, id_col: str, out: str = "ordinal") -> DataFrame:
    """Distinct ids of ``ids[id_col]`` with their zero-based ascending ordinal."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return ordinal_by(distinct, [F.col(id_col).asc()], F.col(id_col), out)
