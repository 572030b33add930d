"""Bit and byte planes of integer arrays, each compressed with zstandard.

Values of similar size share their high bits. Stored value by value those bits are
scattered; stored plane by plane they form long even runs that compress well.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

BYTE_PLANES, BIT_PLANES = 0, 1


def encode_planes(values: np.ndarray, kind: int = BYTE_PLANES, level: int = 1) -> bytes:
    """Transpose an unsigned integer array into planes and compress each plane.

    The result begins with the count (u32), the value width in bytes (u8), the kind of
    plane (u8) and one u32 size per plane; the compressed planes follow, lowest first.
    """
    width = values.dtype.itemsize
    rows = np.ascontiguousarray(values).astype(values.dtype.newbyteorder("<"), copy=False).view(np.uint8).reshape(-1, width)
    if kind == BIT_PLANES:
        bits = np.unpackbits(rows, axis=1, bitorder="little")
        planes = [np.packbits(bits[:, k]).tobytes() for k in range(8 * width)]
    else:
        planes = [rows[:, k].tobytes() for k in range(width)]
    packer = zstandard.ZstdCompressor(level=level)
    packed = [packer.compress(plane) for plane in planes]
    head = struct.pack(f"<IBB{len(packed)}I", len(values), width, kind, *map(len, packed))
    return head + b"".join(packed)


def decode_planes(data: bytes) -> np.ndarray:
    """Invert :func:`encode_planes`."""
    count, width, kind = struct.unpack_from("<IBB", data)
    n_planes = width * (8 if kind == BIT_PLANES else 1)
    sizes = struct.unpack_from(f"<{n_planes}I", data, 6)
    at, planes, unpacker = 6 + 4 * n_planes, [], zstandard.ZstdDecompressor()
    for size in sizes:
        planes.append(np.frombuffer(unpacker.decompress(data[at : at + size]), dtype=np.uint8))
        at += size
    if kind == BIT_PLANES:
        bits = np.stack([np.unpackbits(plane, count=count) for plane in planes], axis=1) if count else np.zeros((0, n_planes), np.uint8)
        rows = np.packbits(bits, axis=1, bitorder="little")
    else:
        rows = np.stack(planes, axis=1)
    return np.ascontiguousarray(rows).view(f"<u{width}").reshape(-1)
