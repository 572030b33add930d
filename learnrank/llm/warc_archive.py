"""WARC archives in which repeated payloads are stored once.

Headers are shuffled by payload digest to find the first page of each payload. Later pages
with the same payload become revisit records that refer to it, with headers of their own.
Archives are written and read through Spark, so they can live wherever it can reach.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.store import stored
from learnrank.operators.joins import join_catalogue
from learnrank.session import scratch_folder
from learnrank.sources.tables import read_raw

#: Smaller payloads are stored every time: a revisit record would take as much room.
LEAST_BYTES = 100
#: By default, an archive file ends with the record that brings its compressed size to this many bytes.
FILE_BYTES = 32 << 20
#: Payload bytes after which a reader passes on the records that it holds.
BATCH_BYTES = 8 << 20

_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(rb"<urn:page:(-?\d+)>")
_GZIP = 31  # zlib's window setting for gzip members
_EMPTY_MEMBER = zlib.compress(b"", wbits=_GZIP)


def find_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Pages whose payload a page with a smaller id has: ``page_id``, ``digest`` and ``refers_to``.

    ``pages`` has ``page_id``, ``digest`` and ``payload_bytes``; payloads aren't moved.
    """
    headers = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest")
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # One very common page can hold a large share of all rows.
    copies = join_catalogue(headers, firsts, ["digest"], spread_by=["page_id"], small_fits=False)
    return copies.where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _archives(batches: Iterator[pa.RecordBatch], file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Whole archive files, each record a gzip member of its own, so that readers can seek to it.

    The text writer ends each file with a zero byte, so a file is passed on without its last byte,
    which is zero: a member ends with its record's length, high byte last. After a record of 16 MB
    or more, an empty member takes that place.
    """
    members, size = [], 0

    def file() -> pa.RecordBatch:
        if members[-1][-1]:
            members.append(_EMPTY_MEMBER)
        return pa.record_batch({"archive": pa.array([b"".join(members)[:-1]], pa.binary())})

    for batch in batches:
        for record in batch.column(0):
            members.append(zlib.compress(record.as_buffer(), wbits=_GZIP))
            size += len(members[-1])
            if size >= file_bytes:
                yield file()
                members, size = [], 0
    if members:
        yield file()


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES, written: str | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Files hold about ``file_bytes`` and one gzip member for each record. Of equal payloads of at least
    ``least_bytes``, the one with the smallest id is a response, and the others revisit it. A
    null html is an empty payload; a null url leaves its header out; a page without an id is
    always a response. ``written`` is the records' date, by default now.
    """
    written = written or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    source = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20").alias("url"), payload.alias("html"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("payload_bytes")
    )
    digests = stored(source.select("page_id", "digest", "payload_bytes"), "payload-digests")
    joined = source.join(find_revisits(digests, least_bytes), ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), F.col("payload_bytes"), F.lit(2 * _BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    headers = F.concat_ws(
        _BREAK,
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(F.col("page_id"))),
        field("WARC-Date", F.lit(written)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, field("WARC-Refers-To", _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(F.col("block"))),
    )
    record = F.concat(headers, F.lit(2 * _BREAK), F.col("block"), F.lit(2 * _BREAK))
    records = joined.withColumn("block", block).select(record.cast("binary").alias("record"))
    archives = records.mapInArrow(lambda batches: _archives(batches, file_bytes), "archive binary")
    # A string column takes any bytes, and the text writer stores them as they are.
    archives.select(F.col("archive").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def _records(data: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers and block of each record of an archive, unpacked one at a time."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(data))
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {stream.tell()} of the unpacked archive")
        headers = dict(line.rstrip(b"\r\n").split(b": ", 1) for line in iter(stream.readline, b"\r\n"))
        yield headers, stream.read(int(headers[b"Content-Length"]))
        stream.read(4)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)], names=names)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda value: int(found[1]) if (found := _ID.match(value or b"")) else None
    for batch in batches:
        for value in batch.column(0):
            rows, held = [], 0
            for headers, block in _records(value.as_py()):
                payload = block[block.index(b"\r\n\r\n") + 4 :] if headers[b"WARC-Type"] == b"response" else None
                digest = headers[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode()
                if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in record {headers[b'WARC-Record-ID']!r}")
                url = headers.get(b"WARC-Target-URI")
                rows.append((number(headers[b"WARC-Record-ID"]), url and url.decode(), headers[b"WARC-Type"].decode(), digest, number(headers.get(b"WARC-Refers-To")), payload))
                held += len(block)
                if held >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder of archives: ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to``, ``payload``.

    Payloads are checked against their digests; those of revisits are null.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_parse, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the size of the response they refer to (column ``payload_bytes``)."""
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("original_bytes"))
    joined = join_catalogue(records, originals, ["refers_to", "payload_digest"], "left", spread_by=["page_id"], small_fits=False)
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")


def warc_revisits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe each one as read back from the archives."""
    target = scratch_folder(spark, "archives")
    write_archives(read_raw(spark, folder, "pages"), target)
    records = read_archives(spark, target).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url")
    return resolve_revisits(stored(records, "records")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
