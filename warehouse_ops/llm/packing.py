"""Compact binary columns for integers that travel between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ZSTD = pa.Codec("zstd", 1)


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane: small ones leave whole planes empty."""
    return _ZSTD.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` integers of type ``kind`` that ``pack`` compressed."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(_ZSTD.decompress(data, n * size), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0] if n else np.zeros(0, kind)


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending 64-bit integers by their differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(data, n, np.uint64), dtype=np.uint64)


def range_edges(ordered: np.ndarray, ranges: int, bits: int = 64) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of ``bits``-bit integers begins in ``ordered``, and its end."""
    bounds = np.array([(k << bits) // ranges for k in range(ranges)], np.uint64)
    return np.append(np.searchsorted(ordered, bounds), len(ordered))
