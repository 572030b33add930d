"""Shards that can be pruned on several columns, cut from one Hilbert curve.

Each metadata column is quantised by its own quantiles, so that every column uses its whole
axis however skewed its values are. Rows are ordered along a Hilbert curve through the grid
of all columns, and the order is cut into runs. A run covers a compact box of the grid, so
the least and greatest values of its file rule it out for most filters on any of the columns.
Rows of one cell are in hash order, so a cell of any size can be cut anywhere. Everything is a
column expression.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnrank.llm.store import stored
from learnrank.sources.tables import read_raw

#: Each column is quantised to 2 ** BITS steps.
BITS = 8
#: Bits of a row's place on the curve that its hash fills.
HASH_BITS = 38
#: The order is numbered in parts: at least so many, and of about so many rows at most.
LEAST_PARTS, PART_ROWS = 256, 1_000_000


def curve_steps(dimensions: int) -> list[int]:
    """What to do at each corner of a cell, for each way in which the curve can cross the cell.

    Entry ``(way << dimensions) + corner`` holds the corner's number along the curve and, above
    those bits, the way in which the curve crosses the corner's own, smaller cell. A way is the
    corner where the curve enters, times the number of dimensions, plus the axis along which it leaves.
    """
    n, full = dimensions, (1 << dimensions) - 1
    turn = lambda x, by: ((x << by % n) | (x >> (n - by % n))) & full
    gray = lambda x: x ^ (x >> 1)
    number = {gray(x): x for x in range(full + 1)}
    ones = lambda x: ((x + 1) & ~x).bit_length() - 1
    steps = []
    for way in range((full + 1) * n):
        entry, axis = divmod(way, n)
        for corner in range(full + 1):
            at = number[turn(corner ^ entry, n - (axis + 1) % n)]
            inner_entry = entry ^ turn(gray((at - 1) // 2 * 2) if at else 0, axis + 1)
            inner_axis = (axis + (ones(at if at % 2 else at - 1) if at else 0) + 1) % n
            steps.append(((inner_entry * n + inner_axis) << n) + at)
    return steps


def curve_index(coordinates: Sequence[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell with these coordinates, each from 0 to 2 ** bits - 1."""
    corners = 1 << len(coordinates)
    steps = F.lit(curve_steps(len(coordinates)))

    def descend(at: Column, level: Column) -> Column:
        sides = [F.call_function("shiftright", c, level).bitwiseAND(F.lit(1)) * (1 << k) for k, c in enumerate(coordinates)]
        step = F.get(steps, at["way"] * corners + reduce(Column.__add__, sides))
        return F.struct((at["index"] * corners + step % corners).alias("index"), F.floor(step / corners).cast("int").alias("way"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("way"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, descend)["index"]


def _as_number(rows: DataFrame, name: str) -> Column:
    """The column as a number in the same order; nulls come first.

    For a string these are the six bytes behind what the least and greatest value have in common.
    """
    if isinstance(rows.schema[name].dataType, T.StringType):
        low, high = rows.agg(F.min(name), F.max(name)).first()
        same = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
        digits = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), same + 1, 6)), 12, "0")
        value = F.conv(digits, 16, 10).cast("double")
    else:
        value = F.nanvl(F.col(name).cast("double"), F.lit(-math.inf))
    return F.coalesce(value, F.lit(-math.inf))


def _cut(rows: DataFrame, column: str, bounds: list[float], out: str) -> DataFrame:
    """Number of ``bounds`` (ascending, without repeats) that are not above the column."""
    if not bounds:
        return rows.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=column, outputCol=out).transform(rows)


def _quantised(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add ``_axis0``, ``_axis1``, ...: each dimension's step, from its quantiles over all rows."""
    names = [f"_axis{k}" for k in range(len(dimensions))]
    rows = rows.withColumns({name: _as_number(rows, d) for name, d in zip(names, dimensions, strict=True)})
    steps = 1 << BITS
    quantiles = rows.agg(*[F.percentile_approx(name, [k / steps for k in range(1, steps)], 16 * steps) for name in names]).first()
    for name, found in zip(names, quantiles, strict=True):
        first: dict[float, int] = {}
        for k, bound in enumerate(found or [], start=1):
            if math.isfinite(bound):
                first.setdefault(bound, k)
        rows = _cut(rows, name, list(first), f"{name}_part")
        rows = rows.withColumn(name, F.get(F.lit([0, *first.values()]), F.col(f"{name}_part").cast("int"))).drop(f"{name}_part")
    return rows


def shard_by_curve(rows: DataFrame, dimensions: Sequence[str], shards: int, size: str | None = None) -> DataFrame:
    """Cut all rows into ``shards`` runs of a Hilbert curve through the columns ``dimensions``.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, without gaps from 0) to
    the columns of ``rows``; input columns of these names are replaced. Without ``size``, row
    counts of shards differ by one at most. With ``size``, a numeric column without nulls, the
    sums of sizes are as near to equal as whole rows allow.

    Columns may be numbers or strings (others are cast to numbers); nulls and NaN stand before
    all values. Equal rows stand side by side. The same rows give the same shards, however they
    are partitioned. An empty input gives an empty result.
    """
    if shards < 1 or not dimensions:
        raise ValueError("at least one shard and one dimension are needed")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    hashed = [c for c, kind in rows.dtypes if c in kept and "map<" not in kind]
    placed = _quantised(rows.select(*kept), dimensions)
    curve = curve_index([F.col(f"_axis{k}") for k in range(len(dimensions))])
    place = curve * (1 << HASH_BITS) + F.pmod(F.xxhash64(*hashed), F.lit(1 << HASH_BITS))
    placed = placed.select(*kept, place.alias("_place"), (F.col(size) if size else F.lit(1)).cast("double").alias("_size"))

    placed = placed.withColumn("_key", F.col("_place").cast("double"))
    parts = max(LEAST_PARTS, math.ceil(placed.count() / PART_ROWS))
    bounds = placed.agg(F.percentile_approx("_key", [k / parts for k in range(1, parts)], 10 * parts)).first()[0]
    placed = _cut(placed, "_key", sorted(set(bounds or [])), "_part")
    # One row for each part: running totals over them are a small window.
    sums = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.sum("_size").alias("_held"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sums = sums.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"), F.coalesce(F.sum("_held").over(before), F.lit(0.0)).alias("_held_before"),
        F.sum("_n").over(every).alias("_rows"), F.sum("_held").over(every).alias("_all"),
    )
    here = Window.partitionBy("_part").orderBy("_place")
    ranked = placed.withColumns({"_at": F.row_number().over(here), "_upto": F.sum("_size").over(here.rowsBetween(Window.unboundedPreceding, 0))}).join(F.broadcast(sums), "_part")
    rank = F.col("_rows_before") + F.col("_at") - 1
    middle = F.col("_held_before") + F.col("_upto") - F.col("_size") / 2
    shard = F.floor(middle * shards / F.col("_all")) if size else F.floor(rank * shards / F.col("_rows"))
    ranked = ranked.select(*kept, F.greatest(F.lit(0), F.least(shard, F.lit(shards - 1))).cast("int").alias("shard"), rank.alias("_rank"))
    starts = ranked.groupBy("shard").agg(F.min("_rank").alias("_start"))
    return ranked.join(F.broadcast(starts), "shard").select(*kept, "shard", (F.col("_rank") - F.col("_start")).cast("long").alias("slot"))


def write_shards(rows: DataFrame, folder: str, dimensions: Sequence[str], shards: int, size: str | None = None) -> DataFrame:
    """Write the shards of :func:`shard_by_curve` as Parquet, one folder ``shard=<number>`` each.

    ``folder`` must not exist yet. Returns the manifest: per shard its rows, and the least and
    greatest value of each dimension (``min_<name>``, ``max_<name>``). Spark prunes the same way
    by the statistics inside the files.
    """
    placed = shard_by_curve(rows, dimensions, shards, size)
    placed.repartitionById(shards, "shard").sortWithinPartitions("slot").write.partitionBy("shard").parquet(folder)
    ranges = [f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)]
    schema = T.StructType([*[f for f in placed.schema if f.name != "shard"], placed.schema["shard"]])
    return rows.sparkSession.read.schema(schema).parquet(folder).groupBy("shard").agg(F.count("*").alias("n_rows"), *ranges)


def document_shards_job(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shards of all documents, equal in rows, that can be pruned by source, language and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    about = read_raw(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shard_by_curve(stored(about, "document-sizes"), ["source", "lang", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
