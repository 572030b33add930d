"""Split persistence, CSV ingest and the streaming aggregates with a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from learnrank.operators.interactions import interaction_log
from learnrank.plans.split import build_split
from learnrank.sources.csv_tables import read_csv_table
from learnrank.sources.schemas import SCHEMAS
from learnrank.sources.split_store import reuse_or_build, save_split, saved_meta
from learnrank.sources.tables import MissingTableError, read_table
from learnrank.streaming import clicks


def test_split_is_reused_only_when_complete_and_equal(spark, small_dir, scratch_dir):
    log = interaction_log(read_table(spark, small_dir, "student_vle"))
    vle = read_table(spark, small_dir, "vle")
    reg = read_table(spark, small_dir, "student_registration")
    calls = []

    def build(f):
        calls.append(f)
        return build_split(log, vle, reg, f)

    folder = os.path.join(scratch_dir, "split")
    first, rebuilt = reuse_or_build(spark, folder, build, 0.2)
    assert rebuilt and calls == [0.2]
    second, rebuilt = reuse_or_build(spark, folder, build, 0.2)
    assert not rebuilt and calls == [0.2]
    assert sorted(map(tuple, first.cells().collect())) == sorted(map(tuple, second.cells().collect()))
    _, rebuilt = reuse_or_build(spark, folder, build, 0.3)
    assert rebuilt and saved_meta(spark, folder)["test_fraction"] == 0.3
    _, rebuilt = reuse_or_build(spark, folder, build, 0.3, rebuild=True)
    assert rebuilt


def test_incomplete_split_is_rebuilt(spark, small_dir, scratch_dir):
    log = interaction_log(read_table(spark, small_dir, "student_vle"))
    split = build_split(log, read_table(spark, small_dir, "vle"), read_table(spark, small_dir, "student_registration"))
    folder = os.path.join(scratch_dir, "split")
    save_split(split, folder)
    spark.range(1).select(F.lit(split.cutoff).alias("cutoff"), F.lit(0.2).alias("test_fraction"),
                          F.lit(False).alias("complete")).write.mode("overwrite").parquet(f"{folder}/meta")
    _, rebuilt = reuse_or_build(spark, folder, lambda f: split, 0.2)
    assert rebuilt


def write_csv(path, header, rows):
    with open(path, "w") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(r + "\n")


def test_csv_marks_and_types(spark, scratch_dir):
    # Made-up catalogue rows: '?' and an empty field are missing, a trailing blank is kept.
    write_csv(os.path.join(scratch_dir, "vle.csv"),
              "id_site,code_module,code_presentation,activity_type,week_from,week_to",
              ["1,AAA,2022J,quiz ,?,", "2,AAA,2022J,?,3,4"])
    df = read_csv_table(spark, scratch_dir, "vle")
    assert df.schema == SCHEMAS["vle"]
    rows = sorted(df.collect())
    assert rows[0]["activity_type"] == "quiz " and rows[0]["week_from"] is None and rows[0]["week_to"] is None
    assert rows[1]["activity_type"] is None and rows[1]["week_to"] == 4


def test_csv_rejects_bad_values_and_missing_files(spark, scratch_dir):
    write_csv(os.path.join(scratch_dir, "courses.csv"), "code_module,code_presentation,module_presentation_length",
              ["AAA,2022J,many"])
    with pytest.raises(Exception):
        read_csv_table(spark, scratch_dir, "courses").collect()
    with pytest.raises(MissingTableError, match="student_vle"):
        read_csv_table(spark, scratch_dir, "student_vle")


def test_streams_resume_without_loss_or_double_counting(spark, scratch_dir):
    schema = SCHEMAS["student_vle"]
    # Made-up clicks; the last batch holds a late row for an early day and an undated row.
    batches = [
        [(1, "A", "x", 10, 1, 2), (2, "A", "x", 11, 1, 1)],
        [(1, "A", "x", 11, 2, 5), (3, "A", "x", 10, 3, 1)],
        [(2, "A", "x", 10, 1, 4), (1, "A", "x", 12, None, 7)],
    ]
    source, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    uout, uck = os.path.join(scratch_dir, "uout"), os.path.join(scratch_dir, "uck")
    iout, ick = os.path.join(scratch_dir, "iout"), os.path.join(scratch_dir, "ick")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        daily = clicks.daily_clicks_stream(spark, source, out, ck)
        users = clicks.user_engagement_stream(spark, source, uout, uck)
        items = clicks.item_popularity_stream(spark, source, iout, ick, cutoff=1)
    everything = [r for b in batches for r in b]
    expected_daily = {}
    for r in everything:
        if r[4] is not None:
            expected_daily[r[4]] = expected_daily.get(r[4], 0) + r[5]
    assert {r["day"]: r["clicks"] for r in daily.collect()} == expected_daily
    u1 = [r for r in users.collect() if r["user_id"] == 1][0]
    assert (u1["n_rows"], u1["total_clicks"], u1["n_items"], u1["first_day"], u1["last_day"]) == (3, 14, 3, 1, 2)
    assert sorted(map(tuple, items.collect())) == [(10, 6), (11, 1), (12, 0)]
    # Nothing new has arrived: the merged table stays as it is.
    again = clicks.item_popularity_stream(spark, source, iout, ick, cutoff=1)
    assert sorted(map(tuple, again.collect())) == [(10, 6), (11, 1), (12, 0)]


def test_merge_reads_only_new_batches_and_can_be_repeated(spark, scratch_dir):
    # Made-up running totals of two keys.
    write = clicks.upsert_by_batch(scratch_dir)
    write(spark.createDataFrame([(1, 5), (2, 7)], "day int, clicks long"), 0)
    clicks.merge_changes(spark, scratch_dir, ["day"])
    # Rows that a merge already holds are not looked at again.
    write(spark.createDataFrame([(1, 99)], "day int, clicks long"), 0)
    write(spark.createDataFrame([(2, 8)], "day int, clicks long"), 1)
    for _ in range(2):
        table = clicks.merge_changes(spark, scratch_dir, ["day"])
        assert sorted(map(tuple, table.collect())) == [(1, 5), (2, 8)]
