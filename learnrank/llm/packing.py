"""Packing of documents into full token windows that keep a mixture of sources.

Each source is a queue of tokens, served in turns of a fixed number of tokens. Deficit
round-robin gives a turn to the source whose share of the turns so far is furthest behind its
target; what a source is owed is carried from window to window. The order of turns has a
closed form, so every document finds its own places: no task follows the whole stream, and
a window at a partition's border is filled like any other.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrank.llm.store import stored
from learnrank.llm.tokens import encoder_of, share_vocabulary, vocabulary_path
from learnrank.llm.words import slices
from learnrank.sources.tables import read_raw

#: Token id that ends every document.
END_ID = 1

#: A queue is put in order in parts: at least so many, and of about so many documents at most.
LEAST_PARTS, PART_DOCUMENTS = 256, 500_000

#: Most rows of queue offsets (about 40 bytes each) that are broadcast; more are joined by a shuffle.
MOST_BROADCAST_ROWS = 500_000


class Phase(NamedTuple):
    """A stretch of turns in which the same sources take part."""

    start: int
    served: dict[str, int]
    weights: dict[str, int]


def turn_of(number: int, source: str, weights: Mapping[str, int]) -> int:
    """Place of a source's turn ``number`` (from 0) among the turns of all sources.

    Source by source, the turns left over by those before it are divided: it gets its
    weight's share of them, rounded down, and the rounding is carried along.
    """
    left, above = sum(weights.values()), []
    for name, weight in weights.items():
        if name == source:
            place = -(-(number + 1) * left // weight) - 1
            break
        above.append((left, left - weight))
        left -= weight
    for whole, rest in reversed(above):
        place = place * whole // rest
    return place


def _served(turns: int, weights: Mapping[str, int]) -> dict[str, int]:
    """How many of the first ``turns`` turns each source has."""
    left, out = sum(weights.values()), {}
    for name, weight in weights.items():
        out[name] = turns * weight // left
        turns, left = turns - out[name], left - weight
    return out


def schedule(turns: Mapping[str, int], targets: Mapping[str, int] | None = None) -> list[Phase]:
    """Phases that serve all turns of each source; when a queue runs dry, the others share its part."""
    left, served, start, phases = {s: n for s, n in turns.items() if n}, dict.fromkeys(turns, 0), 0, []
    while left:
        weights = {s: (targets or turns)[s] for s in left}
        length = min(turn_of(n, s, weights) for s, n in left.items())
        phases.append(Phase(start, dict(served), weights))
        for s, n in _served(length, weights).items():
            served[s] += n
            left[s] -= n
        start, left = start + length, {s: n for s, n in left.items() if n}
    return phases


_ENCODED = "doc_id long, source string, position double, block int, row long, in_block long, doc_tokens long, check long, ids binary"


def _narrow(ids: list[bytes], size: int) -> pa.Array:
    """The 32-bit ids of each document as numbers of ``size`` bytes."""
    numbers = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{size}")
    ends = np.cumsum([0, *(len(x) * size // 4 for x in ids)], dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(numbers)])


def _encode(vocabulary, ordered: bool):
    """Token ids of each document, in two bytes each if the vocabulary allows it.

    ``block`` and ``row`` say where it was found; ``check`` tells documents apart that are to be put in order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, before, row = encoder_of(vocabulary), TaskContext.get().partitionId(), defaultdict(int), 0
        end, size = END_ID.to_bytes(4, "little"), 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [x + end for x in encoder.encode(part.column(3).to_pylist())]
                starts = []
                for source, x in zip(part.column(1).to_pylist(), ids, strict=True):
                    starts.append(before[source])
                    before[source] += len(x) // 4
                yield pa.record_batch({
                    "doc_id": part.column(0), "source": part.column(1), "position": part.column(2),
                    "block": pa.array([block] * len(ids), pa.int32()), "row": pa.array(range(row, row + len(ids)), pa.int64()),
                    "in_block": pa.array(starts, pa.int64()), "doc_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "check": pa.array(map(zlib.crc32, ids) if ordered else [0] * len(ids), pa.int64()), "ids": _narrow(ids, size),
                })
                row += len(ids)

    return encode


class _Layout(NamedTuple):
    window: int
    turn: int
    phases: list[Phase]
    full_turns: dict[str, int]
    tails: dict[str, int]

    def places(self, source: str, begin: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Places in the stream of ``length`` tokens from ``begin`` on in a queue: start, place, length."""
        at, end, starts = begin, begin + length, [p.served[source] for p in self.phases]
        while at < end:
            turn, within = divmod(at, self.turn)
            if turn < self.full_turns[source]:
                phase = self.phases[bisect_right(starts, turn) - 1]
                place = (phase.start + turn_of(turn - phase.served[source], source, phase.weights)) * self.turn + within
                size = min(self.turn - within, end - at)
            else:
                place = self.tails[source] + at - self.full_turns[source] * self.turn
                size = min(self.window - place % self.window, end - at)
            yield at - begin, place, size
            at += size


def _place(layout: _Layout):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            rows = []
            for doc_id, source, begin, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last, ids = None, np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
                for start, at, size in layout.places(source, begin, n):
                    if last and last[1] + last[2] == at and at % layout.window:
                        last[2] += size
                        continue
                    if last:
                        rows.append((doc_id, last[0], last[2], n, last[1] // layout.window, last[1] % layout.window, ids[4 * last[0] : 4 * (last[0] + last[2])]))
                    last = [start, at, size]
                rows.append((doc_id, last[0], last[2], n, last[1] // layout.window, last[1] % layout.window, ids[4 * last[0] : 4 * (last[0] + last[2])]))
                if len(rows) > 20_000:
                    yield _batch(names, rows)
                    rows = []
            yield _batch(names, rows)

    return place


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in zip(names, columns, strict=True)], names=names)


def _as_found(encoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``begin``, each document's place in its queue; a queue goes block by block."""
    offsets = blocks.selectExpr("source", "block", "sum(n) OVER (PARTITION BY source ORDER BY block) - n AS before")
    if blocks.count() <= MOST_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    return encoded.join(offsets, ["source", "block"]).withColumn("begin", F.col("before") + F.col("in_block"))


def _by_position(encoded: DataFrame) -> DataFrame:
    """Add ``begin``; queues go by ``position``, then document id, however the rows were found.

    Only a few numbers of each document are put in order, in parts of its queue.
    """
    numbers = encoded.select("block", "row", "source", "position", "doc_id", "doc_tokens", "check")
    parts = max(LEAST_PARTS, math.ceil(numbers.count() / PART_DOCUMENTS))
    numbers = numbers.withColumn("part", F.floor(F.col("position") * parts))
    sums = numbers.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    before = sums.selectExpr("source", "part", "sum(n) OVER (PARTITION BY source ORDER BY part) - n AS before")
    here = Window.partitionBy("source", "part").orderBy("position", "doc_id", "doc_tokens", "check", "block", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = numbers.withColumn("upto", F.sum("doc_tokens").over(here)).join(before, ["source", "part"])
    return encoded.join(placed.select("block", "row", (F.col("before") + F.col("upto") - F.col("doc_tokens")).alias("begin")), ["block", "row"])


def pack_documents(
    docs: DataFrame, vocabulary_file: str, window: int = 2048, turn: int = 256, targets: Mapping[str, int] | None = None, position: str | None = None
) -> DataFrame:
    """Pack all tokens of all documents (``doc_id``, ``text``, ``source``) into windows.

    ``targets`` gives each source a whole-number weight; by default that is its share of
    all tokens, so that all queues last to the end. ``turn`` must divide ``window``. A queue
    goes by the column ``position`` (numbers in [0, 1), nulls as 0) and then by document id, so
    equal tables give equal windows; without the column it goes as the rows are read. Returns
    one row per piece: ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` (in the window, without gaps)
    and ``ids`` (little-endian 32-bit). Only the last window may be partly filled. A null text
    is empty and holds the end id alone; a null source is a queue named by a blank. Repeated
    rows are packed as often as they occur, and an empty input gives an empty result.
    """
    if window % turn:
        raise ValueError(f"a window of {window} tokens isn't a whole number of turns of {turn}")
    spark = docs.sparkSession
    place = F.coalesce(F.col(position).cast("double"), F.lit(0.0)) if position else F.lit(0.0)
    queues = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), place.alias("position"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = stored(queues.mapInArrow(_encode(share_vocabulary(spark, vocabulary_file), bool(position)), _ENCODED), "encoded")
    blocks = stored(encoded.groupBy("source", "block").agg(F.sum("doc_tokens").alias("n")), "queues")
    # One row per source; a mixture names its sources, so they are few.
    totals = {r.source: r.n for r in blocks.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()}
    full_turns = {s: n // turn for s, n in totals.items()}
    tails, at = {}, turn * sum(full_turns.values())
    for source, n in totals.items():
        tails[source] = at
        at += n % turn
    layout = _Layout(window, turn, schedule(full_turns, targets), full_turns, tails)
    placed = (_by_position(encoded) if position else _as_found(encoded, blocks)).select("doc_id", "source", "begin", "doc_tokens", "ids")
    return placed.mapInArrow(_place(layout), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in windows of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_raw(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
