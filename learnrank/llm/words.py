"""Vectorised word splitting and rolling hashes over Arrow string columns.

A word is a maximal run of characters other than ASCII white space (0x20 and 0x09 to
0x0D). All functions work on the UTF-8 bytes of a whole Arrow batch at once, so the cost
per byte is a few NumPy operations. Null and empty texts have no words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Character class of ASCII white space, for regular expressions in SQL functions.
SPACE_CLASS = r"[\x20\x09-\x0D]"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BYTE_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_INVERSE = pow(_BYTE_BASE, -1, 2**64)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 18


class Words(NamedTuple):
    """Words of a batch of texts: byte spans, hashes, and each text's first word (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, back to back, and each text's byte offset (one entry more than texts)."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split every text into words and hash each word; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = _IS_WORD[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[cuts] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, _span_hashes(data, starts, ends), np.searchsorted(starts, offsets), offsets)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from prefix sums over pieces that end between words."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    powers = inverses = np.zeros(0, np.uint64)
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        size = int(ends[upto - 1] - low)
        if size >= len(powers):
            powers, inverses = _powers(_BYTE_BASE, max(size, _PIECE) + 1), _powers(_BYTE_INVERSE, max(size, _PIECE) + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low : low + size]] * powers[:size], out=sums[1:])
        first, last = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = (sums[last] - sums[first]) * inverses[first]
        done = upto
    return mix(hashes)


def window_index(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window of ``size`` words that lies within one text, and the text it belongs to."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][owner] + within, owner


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of the ``size`` words that begin at each word (text borders are not regarded)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= _WORD_BASE
        total += hashes[k : k + count]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4_000_000):
    """Cut a batch into runs of rows whose texts have at most ``limit`` bytes (a longer text stands alone)."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
