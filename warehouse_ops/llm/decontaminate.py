"""Find benchmark items that leaked into documents, also with small changes.

Documents are compared with an item in windows as long as the item. A window counts as a
leak when its five-word shingles, weighted by how often they occur, have a similarity of
at least the threshold to the item's. Three steps find such windows:

1. Only windows that hold a shingle of an item of their length can be similar at all.
2. Their SimHash fingerprints, from running sums over the document, are looked up in an index
   of the items' fingerprints. The 64 bits are cut into one block more than the radius, so two
   fingerprints within the radius agree in a whole block, and none is missed.
3. The weighted similarity is computed exactly for what is left.

SimHash itself is random: a window right at a similarity of 0.8 lies beyond the radius with a
chance of about 1 in 5,000, a closer one practically never.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hash_words, shingles, slices, utf8

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
#: Benchmarks are sent to the executors in parts of at most about so many bytes of text.
PART_BYTES = 16 << 20

_BITS = np.arange(64, dtype=np.uint64)
_STRETCH = 4_096


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``hashes[s:s + size]`` for each start: the sign of each bit's sum over the window."""
    votes = ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(votes, 0, dtype=np.int32)))
    return np.packbits(sums[starts + size] > sums[starts], axis=1).view(np.uint64)[:, 0]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two multisets; 0 if both are empty."""
    return (a & b).total() / max((a | b).total(), 1)


class _SameLength:
    """Items of one length in shingles, with the block index of their fingerprints."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.ids = size, [i for i, _ in items]
        self.weights = [Counter(h.tolist()) for _, h in items]
        self.own = np.unique(np.concatenate([h for _, h in items]))
        self.prints = np.concatenate([_fingerprints(h, np.zeros(1, np.int64), size) for _, h in items])
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = []
        for low, high in zip(edges[:-1], edges[1:]):
            mask = np.uint64((1 << int(high - low)) - 1)
            value = (self.prints >> np.uint64(low)) & mask
            self.blocks.append((np.uint64(low), mask, np.arange(int(mask) + 1, dtype=np.uint64)[:, None] == value))

    def near(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, item and distance of all pairs of fingerprints within the radius."""
        share = np.zeros((len(found), len(self.ids)), bool)
        for low, mask, table in self.blocks:
            share |= table[((found >> low) & mask).astype(np.int64)]
        window, item = np.nonzero(share)
        distance = np.bitwise_count(found[window] ^ self.prints[item])
        near = distance <= RADIUS
        return window[near], item[near], distance[near]

    def search(self, hashes: np.ndarray, similarity: float) -> Iterator[tuple[int, int, float]]:
        """Item, first word and similarity of the closest leak of each item."""
        size, n = min(self.size, len(hashes)), len(hashes)
        hits = np.flatnonzero(_among(hashes, self.own))
        if not len(hits):
            return
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, np.maximum(hits - size + 1, 0), 1)
        np.add.at(change, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(change)[:n - size + 1] > 0)
        best: dict[int, tuple[float, int]] = {}
        while len(starts):
            first = starts[0]
            some, starts = starts[starts < first + _STRETCH], starts[starts >= first + _STRETCH]
            window, item, distance = self.near(_fingerprints(hashes[first:some[-1] + size], some - first, size))
            for k in np.argsort(distance, kind="stable"):
                i, at = int(item[k]), int(some[window[k]])
                if best.get(i, (0.0,))[0] < 1:
                    alike = weighted_similarity(Counter(hashes[at:at + size].tolist()), self.weights[i])
                    if alike >= similarity and alike > best.get(i, (0.0,))[0]:
                        best[i] = alike, at
        for i, (alike, at) in best.items():
            yield self.ids[i], at, alike


def _among(hashes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, hashes)
    return ordered[np.minimum(at, len(ordered) - 1)] == hashes


class ItemIndex:
    """Benchmark items by length; items without a word are left out."""

    def __init__(self, items: list[tuple[int, str | None]]):
        data, offsets = utf8(pa.array([t for _, t in items], pa.string()))
        hashes, ends = shingles(*hash_words(data, offsets, fold_case=True), SHINGLE_WORDS)
        by_size: dict[int, list] = {}
        for (item, _), a, b in zip(items, ends[:-1], ends[1:]):
            if b > a:
                by_size.setdefault(int(b - a), []).append((item, hashes[a:b]))
        self.groups = [_SameLength(n, found) for n, found in sorted(by_size.items())]
        self.known = np.unique(hashes)

    def search(self, texts: pa.Array, similarity: float) -> Iterator[tuple[int, int, int, float]]:
        """Row, item, first word and similarity of each leak in ``texts``."""
        data, offsets = utf8(texts)
        for a, b in slices(offsets) if len(self.known) else ():
            part = data[offsets[a]:offsets[b]]
            hashes, ends = shingles(*hash_words(part, offsets[a:b + 1] - offsets[a], fold_case=True), SHINGLE_WORDS)
            hits = np.flatnonzero(_among(hashes, self.known))
            for row in np.unique(np.searchsorted(ends, hits, "right") - 1):
                for group in self.groups:
                    for item, at, alike in group.search(hashes[ends[row]:ends[row + 1]], similarity):
                        yield a + int(row), item, at, alike


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word`` and ``similarity`` of each leaked item's closest window.

    Case of A to Z and white space don't matter. Null and wordless texts match nothing; equal
    documents give equal rows each, and items repeated in ``benchmark`` are used once. The
    benchmark goes to the executors in parts of bounded size, with one pass over ``docs`` for each.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    found = None
    for k in range(max(parts, 1)):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1))) == k).collect()
        part = _leaks_of(docs, docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows]), similarity)
        found = part if found is None else found.unionByName(part)
    return found


def _leaks_of(docs: DataFrame, items, similarity: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value)
        for batch in batches:
            found = list(index.search(batch["text"], similarity))
            if found:
                row, item, at, alike = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(item, pa.int64()), pa.array(at, pa.int64()),
                     pa.array(alike)], ["doc_id", "item_id", "start_word", "similarity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, start_word long, similarity double")
