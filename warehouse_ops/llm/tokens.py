"""Token ids of a corpus as Parquet, in document order, for selective reads.

Each row is one document with its ids as a list column. Ids are dictionary-encoded, which
packs them into as many bits as the vocabulary in use needs, and the ascending document id
and start are delta-encoded. Row groups and pages are small and carry page indexes, so a
reader that filters on documents or positions skips the other pages, and one that
needs only lengths never reads the ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import hash_runs, slices, utf8

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000
#: Bytes of text encoded at once.
SLICE_BYTES = 1_000_000
#: Text pieces whose ids a worker remembers, at about 40 bytes each; then it starts anew.
REMEMBERED_PIECES = 2_000_000
#: The table that finds them has two to the power of this many slots, twice as many as pieces.
SLOT_BITS = 22

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LINE = re.compile(f" ?[^{_SPACE}]+")
#: Letters alone, which the usual splitting pattern never takes apart.
_WORD = re.compile(" ?[A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u017f]+")

_code = np.arange(256)
_OWN = (_code > 32) & (_code < 127) | (_code > 160) & (_code != 173)
#: The characters by which byte-level vocabularies write bytes: visible ones stand for themselves.
_WRITTEN = np.where(_OWN, _code, 255 + np.cumsum(~_OWN)).astype("<u4")

_encoders: dict[str, "Encoder"] = {}


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Which bytes are ASCII characters from ``low`` to ``high``; smaller ones wrap around and are out as well."""
    return data - np.uint8(ord(low)) <= np.uint8(ord(high) - ord(low))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin that byte-level vocabularies never join a token across.

    These are a blank or line end between visible characters, what follows such a line end,
    ASCII punctuation after a letter, and the start of a text. Characters other than ASCII
    and the accented Latin ones, U+00C0 to U+017F, are left inside pieces.
    """
    begins, between = np.zeros(len(data) + 1, bool), np.zeros(len(data), bool)
    lead = (data >= 0xC3) & (data <= 0xC5)
    accented = np.concatenate(([False], lead[:-1]))
    visible = _between(data, "!", "~")
    between[1:-1] = (visible | accented)[:-2] & (visible | lead)[2:]
    line_end = between & (data == 10)
    begins[:-1] = line_end | (between & (data == 32))
    begins[1:] |= line_end
    latin = _between(data | np.uint8(32), "a", "z")
    letter = latin | (accented & (data != 0x97) & (data != 0xB7))
    begins[1:-1] |= letter[:-1] & (visible & ~latin & ~_between(data, "0", "9"))[1:]
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class Encoder:
    """Encode texts with a byte-level tokenizer file, remembering the ids of pieces seen before.

    Pieces are looked up by a 64-bit hash of their bytes, all of a batch at once. The text of an
    added token, such as an end mark, is a piece of its own and gets that token's id.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.any_added = re.compile(b"|".join(map(re.escape, self.added)) or b"(?!)")
        #: Whether a match depends on the characters around it.
        self.in_context = any(t.single_word or t.lstrip or t.rstrip for t in added)
        self.line_end = self._ids("\n")
        self.of_words = self._for_words(json.loads(tokenizer))
        self._forget()

    def _for_words(self, settings: dict):
        """The tokenizer without its splitting into words, for text that is split and written as bytes; None if that isn't the usual one."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split
        split = settings.get("pre_tokenizer") or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if not usual or settings.get("normalizer") or any(_WORD.fullmatch(token.decode() + "a") for token in self.added):
            return None
        plain = Tokenizer.from_str(json.dumps(settings | {"added_tokens": [], "post_processor": None}))
        plain.pre_tokenizer = Split(chr(_WRITTEN[10]), "isolated")
        return plain

    def _ids(self, text: str, words: bool = False) -> np.ndarray:
        tokenizer = self.of_words if words else self.tokenizer
        if words:
            text = _WRITTEN[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")
        # the fast form leaves out character offsets
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _forget(self) -> None:
        self.slots, self.numbers = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.first, self.count, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _starts(self, data: np.ndarray, text: bytes, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin; added tokens stay whole, and so do texts with one if its surroundings matter."""
        starts = _pieces(data, offsets)
        if not any(token in text for token in self.added):
            return starts
        begins = np.zeros(len(data) + 1, bool)
        begins[starts] = True
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for found in self.any_added.finditer(text, a, b):
                first, last = (a, b) if self.in_context else found.span()
                begins[first + 1:last] = False
                begins[[first, last]] = True
        return np.flatnonzero(begins[:-1])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in ``data``, ``end`` after each, and the offsets of the texts' ids."""
        text = data.tobytes()
        starts = self._starts(data, text, offsets)
        if not len(starts):
            return np.full(len(offsets) - 1, end, np.int32), np.arange(len(offsets))
        found = hash_runs(data, starts) | np.uint64(1)  # 0 marks an empty slot
        slot = self._slots_of(found)
        known = self.slots[slot] == found
        if not known.all():
            if len(self.first) + np.count_nonzero(~known) > REMEMBERED_PIECES:
                self._forget()
                known[:] = False
            ends = np.append(starts[1:], len(data))
            new = np.flatnonzero(~known)
            hashes, example = np.unique(found[new], return_index=True)
            some = new[example]
            self._learn(hashes, [text[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())])
            slot[new] = self._slots_of(found[new])
        place = self.numbers[slot]
        count = self.count[place]
        upto = np.concatenate(([0], np.cumsum(count)))
        ids = self.pool[np.repeat(self.first[place] - upto[:-1], count) + np.arange(upto[-1])]
        edges = upto[np.searchsorted(starts, offsets)]
        return np.insert(ids, edges[1:], end), edges + np.arange(len(offsets))

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or else the empty one where it belongs."""
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        held = self.slots[slot]
        taken = np.flatnonzero((held != hashes) & (held != 0))
        while len(taken):
            slot[taken] = (slot[taken] + 1) % len(self.slots)
            held = self.slots[slot[taken]]
            taken = taken[(held != hashes[taken]) & (held != 0)]
        return slot

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, many at a time as lines: a line end after a piece is always a token."""
        def kind(piece: str) -> int:
            if self.of_words and _WORD.fullmatch(piece):
                return 0
            return 1 if _LINE.fullmatch(piece) and not (self.in_context and self.any_added.search(piece.encode())) else 2

        kinds = np.fromiter(map(kind, pieces), np.int8, len(pieces))
        ids, counts = [], []
        for k in (0, 1):
            lines = [pieces[i] for i in np.flatnonzero(kinds == k).tolist()]
            for at in range(0, len(lines), 20_000):
                flat = self._ids("\n".join(lines[at:at + 20_000]) + "\n", words=k == 0)
                line_end = flat == self.line_end[0]
                ids.append(flat[~line_end])
                counts.append(np.diff(np.flatnonzero(line_end), prepend=-1) - 1)
        for i in np.flatnonzero(kinds == 2).tolist():
            ids.append(self._ids(pieces[i]))
            counts.append([len(ids[-1])])
        count = np.concatenate(counts).astype(np.int64)
        self.first = np.append(self.first, len(self.pool) + np.cumsum(count) - count)
        self.count, self.pool = np.append(self.count, count), np.concatenate((self.pool, *ids))
        new = hashes[np.argsort(kinds, kind="stable")]
        number = np.arange(len(self.first) - len(new), len(self.first))
        while len(new):
            slot = self._slots_of(new)
            self.slots[slot] = new
            placed = self.slots[slot] == new  # of several that chose an empty slot, one has got it
            self.numbers[slot[placed]] = number[placed]
            new, number = new[~placed], number[~placed]


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id`` and ``text`` into the new folder ``path``, ascending by ``doc_id``.

    ``tokenizer`` is the text of a byte-level tokenizer file. A null text is empty and yields
    the end id alone; null ids come first. Rows that share an id stay apart, in the
    order of ``docs``. Files follow each other in document order; ``shard`` numbers them
    and ``shard_start`` counts the ids before a document in its shard.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in slices(offsets, SLICE_BYTES):
                ids, ends = encoder.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], end_id)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a), pa.array(np.full(b - a, shard, np.int32)),
                    pa.array(ends[:-1] + start), pa.array(np.diff(ends).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start += int(ends[-1])

    # the position spreads rows that share an id over partitions
    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("_tie")).repartitionByRange("doc_id", "_tie")
    rows = ordered.sortWithinPartitions("doc_id", "_tie").select("doc_id", "text").mapInArrow(
        encode, "doc_id long, shard int, shard_start long, n_tokens int, ids array<int>")
    (rows.write.option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.enable.dictionary#doc_id", "false").option("parquet.enable.dictionary#shard_start", "false")
     .parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()  # a row per file
    before, starts = 0, {}
    for shard, n in sorted(totals):
        starts[shard], before = before, before + n
    if not starts:
        return rows.select("doc_id", F.col("shard_start").alias("start"), "n_tokens", "ids")
    first = spark.createDataFrame(list(starts.items()), "shard int, first long")
    return rows.join(F.broadcast(first), "shard").select(
        "doc_id", (F.col("first") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def with_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: their checksum as little-endian 32-bit integers."""
    import zlib

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            crc = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", F.col("n_tokens").cast("long"), "ids").mapInArrow(
        sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
