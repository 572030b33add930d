"""Token ids in binary files: planes of fixed-size chunks, with an index at the end.

A file holds documents in ascending id. Their ids, one after another, are cut into chunks of
a fixed number of ids; each chunk is transposed into byte or bit planes, compressed plane by
plane. Layout, every part followed by one line feed (0x0A):

- the chunks, as written by :func:`learnrank.llm.planes.encode_planes`;
- the index: a zstandard frame of JSON metadata (``chunk``: ids in a full chunk, ``sizes``:
  bytes of each chunk, ``null_id``: documents without an id), the planes of the document
  ids and those of the documents' lengths, each after its u32 size;
- the last 12 bytes: the index's size (u64) and the mark ``TPF1``.

Files are written and read through Spark, so they can live wherever it can reach.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.planes import BYTE_PLANES, decode_planes, encode_planes
from learnrank.llm.tokens import encoder_of, share_vocabulary, vocabulary_path
from learnrank.llm.words import slices
from learnrank.session import scratch_folder
from learnrank.sources.tables import read_raw

#: Token id that ends every document, ids in a chunk, and bytes of text that go to one file.
END_ID, CHUNK_IDS, FILE_BYTES = 1, 65_536, 24_000_000

_MARK = b"TPF1"
_BREAK = 1


def _index(chunk: int, sizes: list[int], doc_ids: list[int | None], lengths: list[int]) -> bytes:
    missing = sum(x is None for x in doc_ids)
    parts = [
        json.dumps({"chunk": chunk, "sizes": sizes, "null_id": missing}).encode(),
        encode_planes(np.array([x or 0 for x in doc_ids], np.int64).view(np.uint64)),
        encode_planes(np.array(lengths, np.uint64)),
    ]
    body = b"".join(struct.pack("<I", len(x)) + x for x in parts)
    return body + struct.pack("<Q", len(body)) + _MARK


def _writer(vocabulary, chunk: int, kind: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, held = encoder_of(vocabulary), [], 0
        doc_ids, lengths, sizes = [], [], []
        frame = lambda x: pa.record_batch({"part": pa.array([x], pa.binary())})
        end = END_ID.to_bytes(4, "little")

        def cut(least: int):
            nonlocal waiting, held
            if held < least:
                return
            ids = np.frombuffer(b"".join(waiting), "<u4")
            full = len(ids) - len(ids) % chunk if least > 1 else len(ids)
            for k in range(0, full, chunk):
                packed = encode_planes(ids[k : min(k + chunk, full)], kind)
                sizes.append(len(packed))
                yield frame(packed)
            waiting, held = [ids[full:].tobytes()], len(ids) - full

        for batch in batches:
            for part in slices(batch, "text"):
                doc_ids += part.column(0).to_pylist()
                for ids in encoder.encode(part.column(1).to_pylist()):
                    waiting.append(ids + end)
                    held += len(ids) // 4 + 1
                    lengths.append(len(ids) // 4 + 1)
                yield from cut(chunk)
        if doc_ids:
            yield from cut(1)
            yield frame(_index(chunk, sizes, doc_ids, lengths))

    return write


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str, chunk_ids: int = CHUNK_IDS, planes: int = BYTE_PLANES) -> None:
    """Encode ``text`` of every document and write the ids to a new ``folder``, in ascending ``doc_id``.

    Each document ends with the id 1. A null text is empty; a null id comes first, and rows
    with equal ids are all written, ordered by text. An empty input leaves a folder without
    token files.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    n_files = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    ordered = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInArrow(_writer(share_vocabulary(docs.sparkSession, vocabulary_file), chunk_ids, planes), "part binary")
    # A string column takes any bytes, and the text writer stores them as they are.
    parts.select(F.col("part").cast("string")).write.option("lineSep", "\n").text(folder)


def _open(content: bytes) -> tuple[dict, np.ndarray, np.ndarray]:
    """Metadata, document ids and document lengths of a file."""
    end = len(content) - _BREAK
    if content[end - 4 : end] != _MARK:
        raise ValueError("not a token file, or cut short")
    at = end - 12 - struct.unpack("<Q", content[end - 12 : end - 4])[0]
    parts = []
    for _ in range(3):
        size = struct.unpack_from("<I", content, at)[0]
        parts.append(content[at + 4 : at + 4 + size])
        at += 4 + size
    return json.loads(parts[0]), decode_planes(parts[1]).view(np.int64), decode_planes(parts[2]).astype(np.int64)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if content.as_py():
                about, doc_ids, lengths = _open(content.as_py())
                first = None if about["null_id"] else int(doc_ids[0])
                yield pa.record_batch({"path": pa.array([path]), "first_id": pa.array([first], pa.int64()), "n_ids": pa.array([int(lengths.sum())])})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            content = value.as_py()
            if not content:
                continue
            about, doc_ids, lengths = _open(content)
            at, chunks, done = 0, iter(about["sizes"]), 0
            ready = np.zeros(0, "<u4")
            starts = np.cumsum(lengths) - lengths
            for low in range(0, len(lengths), 1000):
                high, ids = min(low + 1000, len(lengths)), []
                for k in range(low, high):
                    got = [ready]
                    size = len(ready)
                    while size < lengths[k]:
                        packed = next(chunks)
                        got.append(decode_planes(content[at : at + packed]))
                        at, size = at + packed + _BREAK, size + len(got[-1])
                    joined = np.concatenate(got) if len(got) > 1 else ready
                    ids.append(joined[: lengths[k]].tobytes())
                    ready = joined[lengths[k] :]
                    done += 1
                yield pa.record_batch({
                    "path": pa.array([path] * (high - low)),
                    "doc_id": pa.array(doc_ids[low:high], pa.int64(), mask=np.arange(low, high) < about["null_id"]),
                    "in_file": pa.array(starts[low:high], pa.int64()),
                    "n_tokens": pa.array(lengths[low:high], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                })


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: ``path``, ``doc_id``, ``in_file``, ``n_tokens``, ``ids`` (little-endian 32-bit)."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_documents, "path string, doc_id long, in_file long, n_tokens long, ids binary")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in all files before each one, by the files' indexes; one row per file."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    totals = files.mapInArrow(_totals, "path string, first_id long, n_ids long")
    return totals.selectExpr("path", "sum(n_ids) OVER (ORDER BY first_id NULLS FIRST, path) - n_ids AS before")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back from them."""
    target = scratch_folder(spark, "token-files")
    write_token_files(read_raw(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"), target)
    documents = read_token_files(spark, target).select("path", "doc_id", "in_file", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    start = (F.col("before") + F.col("in_file")).alias("start")
    return documents.join(file_starts(spark, target), "path").select("doc_id", start, "n_tokens", "ids_crc32")
