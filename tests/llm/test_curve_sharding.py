"""Laws of the Hilbert curve and of the shards cut from it, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from learnrank.llm.curve_sharding import curve_index, document_shards_job, shard_by_curve, write_shards


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_by_one_step(spark, dimensions, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    names = [f"x{k}" for k in range(dimensions)]
    rows = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names)).withColumn("at", curve_index([F.col(n) for n in names], bits)).collect()
    path = [tuple(r)[:-1] for r in sorted(rows, key=lambda r: r["at"])]
    assert sorted(r["at"] for r in rows) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in itertools.pairwise(path))


def made_up_rows(count=3000):
    """A third of all rows are alike in every dimension; others have nulls, NaN and long texts' sizes."""
    rnd = random.Random(5)
    rows = [(k, "hot", 7.0, 10) for k in range(count // 3)]
    for k in range(count // 3, count):
        rows.append((k, rnd.choice(["a", "b", None, "web/x", "web/y"]), rnd.choice([None, math.nan, rnd.random() * 100]), rnd.choice([1, 50, 3000])))
    return rows + rows[-5:]


SCHEMA = "doc_id long, source string, score double, size int"


@pytest.mark.parametrize("size", [None, "size"])
def test_shards_are_even_and_slots_have_no_gaps(spark, size):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("old"))
    got = shard_by_curve(table, ["source", "score", "size"], 7, size).collect()
    assert sorted(map(str, ((r.doc_id, r.source, r.score, r.size) for r in got))) == sorted(map(str, rows))
    held = {s: [r for r in got if r.shard == s] for s in range(7)}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in held.values())
    sums = [sum(r.size if size else 1 for r in x) for x in held.values()]
    assert max(sums) - min(sums) <= (2 * 3000 if size else 1)


def test_partitioning_does_not_matter(spark):
    table = spark.createDataFrame(made_up_rows(600), SCHEMA)
    runs = [sorted(map(str, shard_by_curve(t, ["source", "score"], 4).collect())) for t in (table.repartition(5), table.coalesce(1))]
    assert runs[0] == runs[1]


def test_few_shards_hold_what_a_filter_wants(spark, scratch_dir):
    rnd = random.Random(8)
    table = spark.createDataFrame([(k, rnd.random(), rnd.random()) for k in range(20000)], "doc_id long, x double, y double")
    files = write_shards(table, os.path.join(scratch_dir, "shards"), ["x", "y"], 64).collect()
    assert sum(f.n_rows for f in files) == 20000 and len(files) == 64
    for low, high in (("min_x", "max_x"), ("min_y", "max_y")):
        assert sum(f[low] <= 0.5 <= f[high] for f in files) <= 16


def test_empty_and_constant_tables(spark):
    table = spark.createDataFrame(made_up_rows(30), SCHEMA)
    assert shard_by_curve(table.limit(0), ["source", "score"], 8).collect() == []
    alone = table.limit(3).select("doc_id", F.lit(None).cast("string").alias("source"))
    assert sorted(r.shard for r in shard_by_curve(alone, ["source"], 3).collect()) == [0, 1, 2]


def test_job_over_documents(spark, scratch_dir):
    texts = [(1, None, "s", "en"), (2, "", None, None), (3, "é" * 9000, "s", "fr"), (3, "x", "s", "fr"), (3, "x", "s", "fr")]
    spark.createDataFrame(texts, "doc_id int, text string, source string, lang string").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    got = document_shards_job(spark, scratch_dir)
    assert [k for _, k in got.dtypes] == ["bigint", "bigint", "bigint", "string", "int", "bigint", "int"]
    rows = got.collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _, _ in texts)
    assert {(r.law, r.grown_shard, r.slot) for r in rows} == {("rows", None, 0)} and len({r.shard for r in rows}) == 5
