"""Words of a text: runs of characters other than ASCII white space.

The column expressions serve the SQL-only operators. ``WordHashes`` serves the Arrow
ones: it hashes every word of a batch of texts with array arithmetic on the UTF-8 bytes,
so that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
SPACE_PATTERN = "[\\x20\\x09-\\x0D]+"

#: Texts are processed in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: The longest powers of each base so far; longer ones than a slice needs aren't kept.
_powers: dict[int, np.ndarray] = {}


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """The words in order as an array of strings; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(known := _powers.get(base, ())) >= max(n, 1):
        return known[:n]
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    out = np.multiply.accumulate(out)
    if n <= SLICE_BYTES:
        _powers[base] = out
    return out[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column joined, and the ``n + 1`` offsets of its rows; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes each, and one row at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of the texts in ``data``: ``(hashes, word offsets per text)``.

    Equal words have equal 64-bit hashes in every batch; different words have different
    ones but for a chance of about 2**-60 a pair. ``fold_case`` lower-cases A to Z first.
    """
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = np.flatnonzero(inside)
    at = np.searchsorted(letters, first)
    lengths = np.diff(np.append(at, len(letters)))
    depth = np.arange(len(letters)) - np.repeat(at, lengths)
    terms = _BYTE_CODES[data[letters]] * powers(int(lengths.max()))[depth]
    hashes = mix(np.add.reduceat(terms, at) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(first, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each run ``data[starts[i]:starts[i + 1]]`` of bytes; the last one goes to the end."""
    lengths = np.diff(np.append(starts, len(data)))
    at = starts - starts[0]
    # powers count from the first run on, and each sum is taken back to its own start
    terms = _BYTE_CODES[data[starts[0]:]] * powers(len(data) - int(starts[0]))
    return mix(np.add.reduceat(terms, at) * powers(int(at[-1]) + 1, _INVERSE)[at] + lengths.astype(np.uint64))


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words within a text: ``(hashes, offsets per text)``.

    A text with fewer words, but one at least, has a single shingle of all its words.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.concatenate(([0], np.cumsum(n)))
    start = np.repeat(offsets[:-1] - out[:-1], n) + np.arange(out[-1])
    end = np.repeat(offsets[1:], n)
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        there = start + k < end
        total = total * np.uint64(_BASE)
        total[there] += words[start[there] + k]
        total = mix(total)
    return total, out
