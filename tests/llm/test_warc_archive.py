"""WARC archives of small made-up pages, read back."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import zlib

from learnrank import config
from learnrank.llm.warc_archive import read_archives, resolve_revisits, warc_revisits_job, write_archives


def test_pages_come_back_and_copies_refer_to_the_first(spark, scratch_dir):
    long, tricky = "<p>é</p>" * 20, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    pages = [(5, "http://a/1", long), (3, "http://a/2 b\r\nX: y", long), (9, None, long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", tricky), (6, "u", tricky), (7, "u", None), (None, "u", long), (8, "u", "")]
    source = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    folder = os.path.join(scratch_dir, "archive")
    write_archives(source, folder)
    records = read_archives(spark, folder).selectExpr("*", "octet_length(payload) AS payload_bytes")
    found = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in resolve_revisits(records).collect()), key=str)
    first = {9: 3, 5: 3, 6: 4}
    expected = [(p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if p in first else "response", first.get(p)) for p, _, h in pages]
    assert found == sorted(expected, key=str)
    payloads = {r.page_id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert payloads == {3: long, None: long, 1: "short", 2: "short", 4: tricky, 7: "", 8: ""}


def test_empty_input(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).collect() == []


def members(path: str) -> list[bytes]:
    with open(path, "rb") as file:
        rest, found = file.read(), []
    while rest:
        unzip = zlib.decompressobj(wbits=31)
        found.append(unzip.decompress(rest))
        assert unzip.eof
        rest = unzip.unused_data
    return found


def test_each_record_is_a_gzip_member_and_files_are_bounded(spark, scratch_dir):
    # Made-up pages that hardly compress; one is so long that its size needs all four bytes.
    letters = random.Random(3)
    pages = [(n, "u", "".join(letters.choices("abcdefghijklmnop", k=40_000))) for n in range(12)] + [(99, "u", "ab" * (9 << 20))]
    folder = os.path.join(scratch_dir, "archive")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder, file_bytes=60_000)
    files = [members(path) for path in glob.glob(os.path.join(folder, "part-*"))]
    assert len(files) >= 4
    assert all(m.count(b"WARC/1.1") == 1 for file in files for m in file if m) and sum(bool(m) for f in files for m in f) == len(pages)
    assert {r.page_id: bytes(r.payload).decode() for r in read_archives(spark, folder).collect()} == {p: h for p, _, h in pages}


def test_whole_job_without_broadcasts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(config, "BROADCAST_MAX_ROWS", 0)
    # Made-up pages: two thirds are one common page.
    pages = [(n, None, "c" * 200 if n % 3 else f"{n:0200}") for n in range(300)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    result = warc_revisits_job(spark, scratch_dir)
    assert result.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"), ("record_type", "string"), ("refers_to", "bigint")]
    expected = [(n, 200, hashlib.sha256(h.encode()).hexdigest(), "revisit" if n % 3 and n > 1 else "response", 1 if n % 3 and n > 1 else None) for n, _, h in pages]
    assert sorted(map(tuple, result.collect())) == expected
