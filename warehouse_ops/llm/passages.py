"""Remove passages that occur more than once, found through a difference cover and suffix names.

Every byte under a string of ``length`` bytes that also starts elsewhere goes. Whether two
suffixes agree over that length is all that matters, not which sorts first, so suffixes are
ordered by a 64-bit hash of their first ``length`` bytes and equal neighbours are repeats. The
order is built in blocks, with bounded memory:

1. Positions in a difference cover are sampled: 12 of every 133, so that for any two
   positions some equal step leads both to a sampled one. The strings at sampled positions get
   names, and only names that occur twice matter. Two equal long strings contain equal
   sampled ones, so suffixes without such a string nearby are unique and drop out.
2. The remaining suffixes are dealt into ranges of their hash, and one task at a time
   sorts one range.

Documents travel in blocks, and a block sends each distinct hash once: thousands of copies of
a text add one entry a block to a range. Answers come back as a bit for each hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packing import pack, pack_sorted, range_edges, unpack, unpack_sorted
from .words import _BASE, _BYTE_CODES, mix, powers, utf8

LENGTH = 200
#: Differences between these residues modulo the period take every value.
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
PERIOD = 133
BLOCK_BYTES = 12 << 20

_STRETCH = 1 << 20
_INVERSE = pow(_BASE, -1, 1 << 64)
_ASKED = "block long, range int, n int, keys binary, twice binary"


def _string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``data[s:s + length]`` for each ascending start, from running sums."""
    out = np.empty(len(starts), np.uint64)
    up, down = powers(_STRETCH + length), powers(_STRETCH, _INVERSE)
    for first in range(0, len(data), _STRETCH):
        a, b = np.searchsorted(starts, (first, first + _STRETCH))
        if b > a:
            part = _BYTE_CODES[data[first:first + _STRETCH + length]]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)))
            at = starts[a:b] - first
            out[a:b] = mix((sums[at + length] - sums[at]) * down[at])
    return out


class _Block:
    """The texts of one block, joined, with the strings they ask about."""

    def __init__(self, table: pa.Table, length: int, name_bits: int):
        self.table, self.length, self.name_bits = table, length, name_bits
        text = table["text"].combine_chunks()
        self.data, self.offsets = utf8(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)
        self.ends = np.repeat(self.offsets[1:], np.diff(self.offsets)).astype(np.int32)

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the names of the strings there, short enough to lie in any match."""
        short = self.length - PERIOD + 1
        depth = np.arange(len(self.data), dtype=np.int32) - np.repeat(self.offsets[:-1], np.diff(self.offsets)).astype(np.int32)
        chosen = np.isin(np.arange(PERIOD), COVER)[depth % PERIOD]
        chosen &= np.arange(short, len(self.data) + short, dtype=np.int32) <= self.ends
        starts = np.flatnonzero(chosen)
        return starts, _string_hashes(self.data, starts, short) >> np.uint64(64 - self.name_bits)

    def suffixes(self, samples: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions followed by a repeated sample within a period, and their strings' hashes."""
        change = np.zeros(len(self.data) + 1, np.int32)
        live = samples[repeated]
        np.add.at(change, np.maximum(live - PERIOD + 1, 0), 1)
        np.add.at(change, live + 1, -1)
        near = np.cumsum(change[:-1], dtype=np.int32) > 0
        near &= np.arange(self.length, len(self.data) + self.length, dtype=np.int32) <= self.ends
        starts = np.flatnonzero(near)
        return starts, _string_hashes(self.data, starts, self.length)

    def spans(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each run of bytes under strings that begin at ``starts``."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.length, -1)
        gone = np.cumsum(change[:-1]) > 0
        before = np.concatenate(([False], gone[:-1]))
        before[self.offsets[:-1][self.offsets[:-1] < len(gone)]] = False
        first = np.flatnonzero(gone & ~before)
        after = np.concatenate((gone[1:], [False]))
        last = self.offsets[1:] - 1
        after[last[last >= 0]] = False
        return first, np.flatnonzero(gone & ~after) + 1


def _questions(block: int, hashes: np.ndarray, ranges: int, bits: int) -> pa.Table:
    """One row for each range: the block's distinct hashes, and which of them it has twice itself."""
    found, counts = np.unique(hashes, return_counts=True)
    edges = range_edges(found, ranges, bits)
    parts = list(zip(edges[:-1], edges[1:]))
    return pa.table({
        "block": np.full(ranges, block, np.int64), "range": np.arange(ranges, dtype=np.int32),
        "n": np.diff(edges).astype(np.int32), "keys": pa.array([pack_sorted(found[a:b]) for a, b in parts], pa.binary()),
        "twice": pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in parts], pa.binary())})


def _answers(group: pa.Table) -> pa.Table:
    """Sort one range of hashes over all blocks; a bit for each hash that occurs twice."""
    sizes = group["n"].to_numpy()
    keys = np.concatenate([unpack_sorted(k, n) for k, n in zip(group["keys"].to_pylist(), sizes)])
    twice = np.concatenate([np.unpackbits(np.frombuffer(t, np.uint8), count=n)
                            for t, n in zip(group["twice"].to_pylist(), sizes)]).astype(bool)
    ordered = np.sort(keys)
    repeated = np.unique(np.concatenate((ordered[1:][ordered[1:] == ordered[:-1]], keys[twice])))
    hit = np.zeros(len(keys), bool)
    if len(repeated):
        hit = repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys
    ends = np.concatenate(([0], np.cumsum(sizes)))
    bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.table({"block": group["block"], "range": group["range"], "n": group["n"], "bits": pa.array(bits, pa.binary())})


def _repeated(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """For each of the hashes that a block asked about, whether it occurs twice."""
    rows = sorted(answers.select(["range", "n", "bits"]).to_pylist(), key=lambda r: r["range"])
    bits = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]) for r in rows]
    at = np.unique(hashes, return_inverse=True)[1]
    return np.concatenate(bits).astype(bool)[at] if len(hashes) else np.zeros(0, bool)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """The id, ``n_bytes``, ``spans`` (removed ``start`` and ``end`` in bytes) and ``kept`` (binary).

    Texts are UTF-8 bytes, null is empty. A byte goes if a string of ``length`` bytes over it also
    starts at another place of any document, the same one included; strings are judged on the
    input and never cross documents. All copies go, the first as well. ``length`` must exceed
    the cover's period. Two different strings share a hash with a chance of 2**-64 a pair.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(max(8, -(-size // BLOCK_BYTES)))
    name_bits = min(64, max(size, 2).bit_length() + 12)
    kind = docs.schema[id_column].dataType.simpleString()
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    # all three passes below read this one shuffle of the texts
    texts = docs.select(F.col(id_column).alias("id"), "text", dealt.alias("block")).repartition(blocks, "block")

    def ask_names(table: pa.Table) -> pa.Table:
        return _questions(table["block"][0].as_py(), _Block(table, length, name_bits).samples()[1], blocks, name_bits)

    def ask_suffixes(table: pa.Table, names: pa.Table) -> pa.Table:
        block = _Block(table, length, name_bits)
        samples, found = block.samples()
        return _questions(table["block"][0].as_py(), block.suffixes(samples, _repeated(found, names))[1], blocks, 64)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length, name_bits)
        names, suffixes = (answers.filter(pa.array(answers["suffixes"].to_numpy() == k)) for k in (False, True))
        samples, found = block.samples()
        starts, hashes = block.suffixes(samples, _repeated(found, names))
        first, end = block.spans(starts[_repeated(hashes, suffixes)])
        row = np.searchsorted(block.offsets, first, "right") - 1
        counts = np.searchsorted(row, np.arange(table.num_rows + 1))
        spans = pa.StructArray.from_arrays([pa.array(first - block.offsets[row]), pa.array(end - block.offsets[row])],
                                           ["start", "end"])
        keep = np.ones(len(block.data), bool)
        for a, b in zip(first, end):
            keep[a:b] = False
        left = np.concatenate(([0], np.cumsum(keep)))[block.offsets]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), table.num_rows, [
            None, pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(block.data[keep].tobytes())])
        return pa.table({"id": table["id"], "n_bytes": np.diff(block.offsets),
                         "spans": pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans),
                         "kept": kept.cast(pa.binary())})

    answered = "block long, range int, n int, bits binary"
    names = texts.groupBy("block").applyInArrow(ask_names, _ASKED).groupBy("range").applyInArrow(_answers, answered)
    suffixes = (texts.groupBy("block").cogroup(names.groupBy("block")).applyInArrow(ask_suffixes, _ASKED)
                .groupBy("range").applyInArrow(_answers, answered))
    answers = names.withColumn("suffixes", F.lit(False)).unionByName(suffixes.withColumn("suffixes", F.lit(True)))
    fields = f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return (texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, fields)
            .withColumnRenamed("id", id_column))
