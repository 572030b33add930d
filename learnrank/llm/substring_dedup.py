"""Removal of passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents are dealt into
blocks of bounded size; a block reports each different window hash once, with the smallest
document id that holds it, and the hashes of all blocks meet in ranges of the hash space.
There the smallest id over all blocks is found, and each block gets one bit back for each
of its hashes: does a document outside it, with a smaller id, hold this window? Repeated
windows then merge into maximal removal intervals. A passage that a third of all documents
share costs one entry per block, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from learnrank.llm.planes import decode_planes, encode_planes
from learnrank.llm.words import SPACE_CLASS, Words, split_words, window_hashes, window_index
from learnrank.sources.tables import read_raw

#: Bytes of text in one block, and windows that meet in one range of the hash space.
BLOCK_BYTES = 8_000_000
WINDOWS_PER_RANGE = 2_000_000

_LAST_ID = np.iinfo(np.int64).max
_ADDED = ("n_words", "n_removed", "removed", "kept_text")
_SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType())]))


class _Block:
    """Windows of one block of documents, in ascending document id."""

    def __init__(self, table: pa.Table, id_column: str, text_column: str, window: int):
        ids = table[id_column].cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.table, self.ids = table.take(pa.array(self.order)), ids[self.order]
        self.words: Words = split_words(self.table[text_column])
        self.starts, owner = window_index(self.words.first, window)
        hashes = window_hashes(self.words.hashes, window)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)
        self.by_hash = np.argsort(hashes, kind="stable")
        ordered = hashes[self.by_hash]
        self.is_new = np.ones(len(ordered), dtype=bool)
        self.is_new[1:] = ordered[1:] != ordered[:-1]
        self.hashes = ordered[self.is_new]
        self.owner_ids = self.ids[owner]
        self.first_ids = self.owner_ids[self.by_hash[self.is_new]]

    def cuts(self, n_ranges: int) -> np.ndarray:
        edges = np.array([(k << 64) // n_ranges for k in range(1, n_ranges)], dtype=np.uint64)
        return np.concatenate([[0], np.searchsorted(self.hashes, edges), [len(self.hashes)]]).astype(np.int64)


def _report(block_of: str, id_column: str, text_column: str, window: int, n_ranges: int):
    def report(table: pa.Table) -> pa.Table:
        block = _Block(table, id_column, text_column, window)
        cuts = block.cuts(n_ranges)
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.table({
            "block": pa.array([table[block_of][0].as_py()] * len(parts), pa.int64()),
            "part": pa.array([k for k, _, _ in parts], pa.int64()),
            "hashes": pa.array([encode_planes(np.diff(block.hashes[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "first_ids": pa.array([encode_planes(block.first_ids[a:b].view(np.uint64)) for _, a, b in parts], pa.binary()),
        })

    return report


def _compare(table: pa.Table) -> pa.Table:
    """For one range of the hash space: which of each block's hashes has a smaller id elsewhere?"""
    hashes = [np.cumsum(decode_planes(x), dtype=np.uint64) for x in table["hashes"].to_pylist()]
    ids = np.concatenate([decode_planes(x) for x in table["first_ids"].to_pylist()]).view(np.int64)
    sizes = [len(x) for x in hashes]
    joined = np.concatenate(hashes)
    order = np.argsort(joined)
    ordered, ids = joined[order], ids[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(ids, heads), np.diff(heads, append=len(ids)))
    later = np.zeros(len(joined), dtype=bool)
    later[order] = ids > smallest
    bits = [np.packbits(x).tobytes() for x in np.split(later, np.cumsum(sizes)[:-1])]
    return pa.table({"block": table["block"], "part": table["part"], "held_before": pa.array(bits, pa.binary())})


def _spans(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of covered words that do not cross from one text into the next."""
    cuts = first[(first > 0) & (first < len(covered))]
    before, after = np.zeros(len(covered), dtype=bool), np.zeros(len(covered), dtype=bool)
    before[1:], after[:-1] = covered[:-1], covered[1:]
    before[cuts], after[cuts - 1] = False, False
    return np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1


def _remove(id_column: str, text_column: str, window: int, n_ranges: int, schema: pa.Schema):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        block = _Block(table, id_column, text_column, window)
        cuts, words = block.cuts(n_ranges), block.words
        elsewhere = np.zeros(len(block.hashes), dtype=bool)
        for part, bits in zip(answers["part"].to_pylist(), answers["held_before"].to_pylist(), strict=True):
            a, b = cuts[part], cuts[part + 1]
            elsewhere[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        which = np.cumsum(block.is_new) - 1
        repeated = elsewhere[which] | (block.first_ids[which] < block.owner_ids[block.by_hash])
        at = block.starts[block.by_hash[repeated]]
        steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + window, -1)
        covered = np.cumsum(steps[:-1]) > 0
        begin, end = _spans(covered, words.first)
        of_text = np.searchsorted(words.first, begin, side="right") - 1
        bounds = np.searchsorted(of_text, np.arange(block.table.num_rows + 1))
        texts, spans = block.table[text_column].to_pylist(), []
        data = words.data
        for k in range(len(texts)):
            a, b = bounds[k], bounds[k + 1]
            spans.append([(int(begin[j] - words.first[k]), int(end[j] - words.first[k])) for j in range(a, b)])
            if b > a:
                kept, at_byte = [], words.offsets[k]
                for j in range(a, b):
                    kept.append(data[at_byte : words.starts[begin[j]]].tobytes())
                    at_byte = words.starts[end[j]] if end[j] < words.first[k + 1] else words.offsets[k + 1]
                kept.append(data[at_byte : words.offsets[k + 1]].tobytes())
                texts[k] = b"".join(kept).decode("utf-8", "replace")
        totals = np.concatenate([[0], np.cumsum(covered)])
        added = {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(np.diff(totals[words.first]), pa.int64()),
            "removed": pa.array([[{"first_word": a, "end_word": b} for a, b in x] for x in spans], schema.field("removed").type),
            "kept_text": pa.array(texts, schema.field("kept_text").type),
        }
        return pa.table([added[f.name] if f.name in added else block.table[f.name].cast(f.type) for f in schema], schema=schema)

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every word that lies in a window which a document with a smaller id also holds.

    Windows are judged on the input, not on what is left of it. The result has the
    columns and rows of ``docs`` and

    - ``n_words``, ``n_removed``: words of the text, and how many of them are cut;
    - ``removed``: the maximal removal intervals as word positions, end exclusive;
    - ``kept_text``: the text without them (separators between kept words stay).

    Input columns with these four names are replaced; others pass through. A null text
    has no words and stays null; texts shorter than a window are never cut. Repeated ids
    do not cut each other, and a null id counts as the largest. An empty input gives an
    empty result.
    """
    docs = docs.drop(*_ADDED)
    n_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_blocks, n_ranges = 1 + n_bytes // BLOCK_BYTES, 1 + n_bytes // (6 * WINDOWS_PER_RANGE)
    block_of = "_block_of_text"
    dealt = docs.withColumn(block_of, F.pmod(F.xxhash64(id_column, text_column), F.lit(n_blocks)).cast("long"))
    answers = (
        dealt.groupBy(block_of)
        .applyInArrow(_report(block_of, id_column, text_column, window, n_ranges), "block long, part long, hashes binary, first_ids binary")
        .groupBy("part")
        .applyInArrow(_compare, "block long, part long, held_before binary")
    )
    schema = T.StructType([
        *docs.schema.fields,
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("removed", _SPANS),
        T.StructField("kept_text", T.StringType()),
    ])
    remove = _remove(id_column, text_column, window, n_ranges, to_arrow_schema(schema))
    return dealt.groupBy(block_of).cogroup(answers.groupBy("block")).applyInArrow(remove, schema)


def words_digest(text: Column) -> Column:
    """Lowercase SHA-256 of a text's words, joined by one space."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+", " ")
    return F.sha2(F.trim(joined), 256)


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that an earlier document's 13-word windows cover, and a digest of the rest."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    result = remove_repeated_passages(docs, window=13)
    return result.select("doc_id", "n_words", "n_removed", words_digest(F.col("kept_text")).alias("kept_sha256"))
