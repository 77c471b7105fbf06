"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: the pair's relative frequency
after the first word, the word's own relative frequency, and a uniform one. Mixture weights
depend on how often the first word was seen and are learned by expectation-maximisation on
tuning documents, with the occurrence at hand deleted from the counts (Jelinek and Mercer, 1980).

Counts of all pairs don't fit into one machine, and a join on every word of the corpus would
move each of them several times. So documents are encoded in blocks. Each block asks
for the corpus counts of its distinct words and pairs once, as sorted hashes dealt into ranges;
a task sums one range over all blocks and answers with counts in the same order. A pair that
makes up most of the corpus is still one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .packing import pack, pack_sorted, range_edges, unpack, unpack_sorted
from .storage import discard, stored
from .words import hash_words, mix, slices, utf8

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
#: One in so many learning documents tunes the mixture weights.
TUNING_SHARE = 8
#: Context frequencies share weights by powers of two, up to the last class.
CLASSES = 20

#: Ends every text, and is what the first word follows.
_END = np.uint64(0x51ED270B8A4C3D17)
_BIN = 4  # bins a factor of two, for the tuning statistics


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; ``_END`` stands before the first."""
    before = np.concatenate(([_END], tokens[:-1]))
    return mix(before * np.uint64(0xA24BAED4963EE407) + tokens)


_BLOCK_FIELDS = ("block long, tuning boolean, ids array<{id}>, learned array<boolean>, lengths array<int>, "
                 "n int, words binary, tokens binary, range int, pairs boolean, counts binary")


def _encode(ranges: int, id_type: pa.DataType):
    """Turn documents into blocks: a row with their tokens, and one for each range of hashes asked for."""
    fields = [("block", pa.int64()), ("tuning", pa.bool_()), ("ids", pa.list_(id_type)), ("learned", pa.list_(pa.bool_())),
              ("lengths", pa.list_(pa.int32())), ("n", pa.int32()), ("words", pa.binary()), ("tokens", pa.binary()),
              ("range", pa.int32()), ("pairs", pa.bool_()), ("counts", pa.binary())]
    schema = pa.schema(fields)

    def rows(block: int, tuning: bool, docs: list) -> Iterator[dict]:
        ids, learned, tokens, lengths = (np.concatenate([d[k] for d in docs]) if k else
                                         [x for d in docs for x in d[0]] for k in range(4))
        counted = np.repeat(learned, lengths)
        for pairs, hashes in ((False, tokens), (True, _pairs(tokens))):
            found, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at, counted, len(found)).astype(np.uint32)
            if not pairs:
                yield {"block": block, "tuning": tuning, "ids": ids, "learned": learned, "lengths": lengths,
                       "n": len(found), "words": pack_sorted(found), "tokens": pack(at.astype(np.uint32))}
            edges = range_edges(found, ranges)
            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                yield {"block": block, "tuning": tuning, "range": k, "pairs": pairs, "n": int(b - a),
                       "words": pack_sorted(found[a:b]), "counts": pack(counts[a:b])}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: dict[bool, list] = {False: [], True: []}
        size = {False: 0, True: 0}
        for batch in batches:
            data, offsets = utf8(batch["text"])
            tune, learn = (batch[c].to_numpy(zero_copy_only=False).astype(bool) for c in ("tuning", "learned"))
            for a, b in slices(offsets):
                words, at = hash_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], fold_case=True)
                tokens = np.insert(words, at[1:], _END)
                at = at + np.arange(len(at))
                ids = batch["id"].slice(a, b - a).to_pylist()
                for tuning in (False, True):
                    some = np.flatnonzero(tune[a:b] == tuning)
                    if len(some):
                        lengths = np.diff(at)
                        held[tuning].append(([ids[k] for k in some], learn[a:b][some],
                                             tokens[np.repeat(tune[a:b] == tuning, lengths)], lengths[some]))
                        size[tuning] += int(np.diff(offsets)[a:b][some].sum())
                    if size[tuning] >= BLOCK_BYTES:
                        yield from _batches(rows(block, tuning, held[tuning]), schema)
                        block, held[tuning], size[tuning] = block + 1, [], 0
        for tuning, docs in held.items():
            if docs:
                yield from _batches(rows(block, tuning, docs), schema)
                block += 1

    return encode


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for row in rows:
        yield pa.RecordBatch.from_pylist([row], schema)


def _answer(group: pa.Table) -> pa.Table:
    """Sum one range of hashes over all blocks and return each block's hashes' totals in their order."""
    sizes = group["n"].to_numpy()
    keys = np.concatenate([unpack_sorted(k, n) for k, n in zip(group["words"].to_pylist(), sizes)])
    own = np.concatenate([unpack(c, n, np.uint32) for c, n in zip(group["counts"].to_pylist(), sizes)])
    found, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, own, len(found)).astype(np.uint64)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    once = np.zeros((2, len(sizes)), np.int64)
    once[:, 0] = np.count_nonzero(total), total.sum()
    return pa.table({
        "block": group["block"], "tuning": group["tuning"], "range": group["range"], "pairs": group["pairs"],
        "n": group["n"], "counts": pa.array([pack(total[at[a:b]]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
        "distinct": once[0], "total": once[1]})


def _estimates(block: pa.Table, answers: pa.Table, tokens_seen: int, words_seen: int, deleted: int):
    """For each token: its count, its context's class, and the three estimates.

    ``deleted`` is what to take off each count for the occurrence itself.
    """
    row = block.slice(0, 1).to_pylist()[0]
    order = sorted(answers.select(["pairs", "range", "n", "counts"]).to_pylist(), key=lambda r: (r["pairs"], r["range"]))
    of = lambda pairs: np.concatenate([unpack(r["counts"], r["n"], np.uint64) for r in order if r["pairs"] == pairs])
    words = unpack_sorted(row["words"], row["n"])
    at = unpack(row["tokens"], sum(row["lengths"]), np.uint32)
    hashes = words[at]
    counts = of(False)[at].astype(np.int64)
    end = np.searchsorted(words, _END)
    context = np.concatenate(([of(False)[end].astype(np.int64)], counts[:-1])) - deleted
    pair = of(True)[np.unique(_pairs(hashes), return_inverse=True)[1]].astype(np.int64) - deleted
    level = np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(int) + 1, CLASSES - 1), 0)
    return row, counts, level, (pair / np.maximum(context, 1), (counts - deleted) / max(tokens_seen - deleted, 1),
                                np.full(len(at), 1 / (words_seen + 1)))


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each context class from rows of (class, number, three estimates)."""
    weights = np.full((CLASSES, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if len(cells):
        level = cells[:, 0].astype(int)
        for _ in range(rounds):
            share = weights[level] * cells[:, 2:]
            share *= (cells[:, 1] / share.sum(1))[:, None]
            # one vote for each estimate keeps every weight above zero
            votes = np.stack([np.bincount(level, share[:, k], CLASSES) for k in range(3)], 1) + 1e-3
            votes[0, 0] = 0
            weights = votes / votes.sum(1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, learn: Column, id_column: str = "doc_id") -> DataFrame:
    """Log10 probabilities of all texts under models learned from the rows where ``learn`` holds.

    Tokens are words with A to Z in lower case, then one end. Columns: the id, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score``
    (single words, one added to each count) and ``score`` (the interpolated bigram model).
    Null and empty texts are a single end. Repeated rows count and score like any others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    rows = rows.withColumn("tuning", F.col("learned") & (F.pmod(F.xxhash64("text"), F.lit(TUNING_SHARE)) == 0))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = rows.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    made = stored(rows.mapInArrow(_encode(max(8, -(-size // BLOCK_BYTES)), to_arrow_type(kind)),
                                  _BLOCK_FIELDS.format(id=kind.simpleString())).withColumn(
        "asks", F.col("range").isNotNull()), "blocks", partition_by="asks")
    blocks = made.where("not asks").select("block", "tuning", "ids", "learned", "lengths", "n", "words", "tokens")
    asked = made.where("asks").select("block", "tuning", "range", "pairs", "n", "words", "counts")
    answers = stored(asked.groupBy("pairs", "range").applyInArrow(
        _answer, "block long, tuning boolean, range int, pairs boolean, n int, counts binary, distinct long, total long"),
        "counts")
    discard(made, "asks=true")
    seen = answers.where("not pairs").agg(F.sum("distinct"), F.sum("total")).first()
    words_seen, tokens_seen = seen[0] or 0, seen[1] or 0

    def tune(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, level, estimates = _estimates(block, answers, tokens_seen, words_seen, 1)
        with np.errstate(divide="ignore"):
            bins = [np.where(e > 0, np.round(-np.log2(e) * _BIN), 255).astype(np.int64) for e in estimates[:2]]
        cell, n = np.unique((level * 256 + np.minimum(bins[0], 255)) * 256 + np.minimum(bins[1], 255), return_counts=True)
        return pa.table({"cell": cell, "n": n})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, counts, level, estimates = _estimates(block, answers, tokens_seen, words_seen, 0)
        starts = np.cumsum([0, *row["lengths"]])[:-1]
        chance = sum(weights[level, k] * e for k, e in enumerate(estimates))
        base = (counts + 1) / (tokens_seen + words_seen + 1)
        return pa.table({
            "id": pa.array(row["ids"], block.schema.field("ids").type.value_type), "learned": row["learned"],
            "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), tokens_seen, np.int64),
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(chance), starts)})

    both = lambda f, schema, keep: blocks.where(keep).groupBy("block").cogroup(
        answers.where(keep).groupBy("block")).applyInArrow(f, schema)
    cells = both(tune, "cell long, n long", "tuning").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    chance = lambda b: 0.0 if b == 255 else 2.0 ** (-b / _BIN)
    weights = learn_weights(np.array([(c >> 16, n, chance(c >> 8 & 255), chance(c & 255), 1 / (words_seen + 1))
                                      for c, n in cells], float).reshape(-1, 5))
    fields = (f"id {kind.simpleString()}, learned boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    return both(score, fields, "true").withColumnRenamed("id", id_column)
