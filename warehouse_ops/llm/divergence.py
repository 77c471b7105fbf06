"""Audit how far the sources of a language differ in their choice of words.

Only terms in several documents of a language count. They are found by iceberg prefix
refinement: a prefix of a term is in at least as many documents as the term, so one pass
counts the documents of each short byte prefix, the next looks only at longer prefixes of those
that reached the threshold, and the last counts the whole terms whose prefixes all did. Rare
terms, most of a vocabulary, are dropped inside the tasks and never shuffled.

What a pass lets through is sent to the next one as a bit table of fixed size. If other prefixes
share a bit, some rare terms are counted needlessly and then dropped by their own count, so the
result is exact for any size of the vocabulary.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import bounded_broadcast
from .storage import stored

#: Terms are letters A to Z, lower-cased, and bytes beyond ASCII; all other bytes separate them.
LETTERS = bytes(k if k > 127 or chr(k).isalpha() else 32 for k in range(256)).lower()
#: Bytes of the prefixes that are counted before the whole terms.
PREFIX_BYTES = (8, 16)
#: Size of the bit table, and the bits that one row of it holds.
TABLE_BITS, ROW_BITS = 1 << 26, 1 << 15
#: A task passes its counts on when it holds this many, which bounds its memory.
COUNTS_HELD = 400_000
#: Long texts are searched in pieces of about this many bytes.
PIECE_BYTES = 4_000_000
#: Shares of terms are counted in parts of this.
WHOLE = 1_000_000_000


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, in lists that each cover one piece of it."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)  # no term crosses the end of a piece
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _passing(table: np.ndarray, lang: str, terms: list[bytes], length: int) -> np.ndarray:
    """Whether the ``length``-byte prefix of each term is in the bit table."""
    seed = zlib.crc32(lang.encode() + b"\0")
    bits = np.fromiter((zlib.crc32(term[:length], seed) for term in terms), np.int64, len(terms)) % TABLE_BITS
    return table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


def _counter(length: int | None, before: int, table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the documents of each prefix of ``length`` bytes, or of each whole term if None.

    ``table`` has the prefixes of ``before`` bytes that may go on. Whole terms are counted per
    source, and their occurrences too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, uses = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in docs.items():
                terms, used = list(found), uses[lang, source]
                columns = [pa.array(terms, pa.binary()), pa.array(found.values(), pa.int64()),
                           pa.array([used[term] for term in terms] if used else [0] * len(terms), pa.int64())]
                if table:
                    passing = pa.array(_passing(table.value, lang, terms, before))
                    columns = [c.filter(passing) for c in columns]
                group = [pa.repeat(pa.scalar(name, pa.string()), len(columns[0])) for name in (lang, source)]
                yield pa.record_batch(group + columns, ["lang", "source", "term", "docs", "uses"])
            docs.clear()
            uses.clear()

        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                group, own = (lang, "" if length else source), set()
                for terms in _terms(text.as_py()):
                    own.update(terms)
                    if not length:
                        uses[group].update(terms)
                docs[group].update({term[:length] for term in own} if length else own)
                if sum(map(len, docs.values())) >= COUNTS_HELD:
                    yield from counted()
        yield from counted()
    return count


COUNTS = "lang string, source string, term binary, docs long, uses long"


def _table_of(frequent: DataFrame) -> np.ndarray:
    """The bit table of frequent prefixes; its size is ``TABLE_BITS`` whatever their number."""
    key = F.concat(F.col("lang").cast("binary"), F.lit(bytearray(b"\0")), F.col("term"))
    bit = F.crc32(key) % TABLE_BITS
    rows = frequent.select(F.floor(bit / ROW_BITS).alias("row"), (bit % ROW_BITS).alias("bit"))
    table = np.zeros((TABLE_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, bits in rows.groupBy("row").agg(F.bitmap_construct_agg("bit")).collect():
        table[row] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def count_common_terms(docs: DataFrame, least_docs: int = 3, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """``lang``, ``term``, ``source``, ``uses`` and ``lang_uses`` of the terms in at least ``least_docs`` documents of a language.

    ``docs`` has the string columns ``lang``, ``source`` and ``text`` without nulls. There is a
    row for each source that uses the term; ``lang_uses`` adds them up.
    """
    table, before = None, 0
    for length in prefix_bytes:
        counts = docs.mapInArrow(_counter(length, before, table), COUNTS)
        frequent = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        table, before = docs.sparkSession.sparkContext.broadcast(_table_of(frequent)), length
    counts = docs.mapInArrow(_counter(None, before, table), COUNTS)
    # the tasks have counted already, so one shuffle by term serves the sums per source and per language
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
    term = Window.partitionBy("lang", "term")
    return by_source.withColumns({"docs": F.sum("docs").over(term), "lang_uses": F.sum("uses").over(term)}).where(
        F.col("docs") >= least_docs).select("lang", F.col("term").cast("string").alias("term"), "source", "uses", "lang_uses")


def _share(uses: str, total: str, terms: str) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down; null without terms.

    Divides three digits at a time, so that no product leaves 64 bits below 10**15 uses.
    """
    whole, rest, share = F.nullif(F.expr(f"{total} + {terms}"), F.lit(0)), F.expr(f"{uses} + 1L"), F.lit(0)
    for _ in range(3):
        share = share * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return share + 1


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: the distances of all terms, added up.

    Most terms are missing from most sources, and a missing one has the same share everywhere
    in a source. So the sum starts as if no term were in both sources, from the numbers of terms
    with each share, and only terms that are in both correct it.
    """
    side = lambda name: groups.select("lang", "terms", F.col("source").alias(name), F.col("own_terms").alias(f"{name}_terms"),
                                      F.col("missing").alias(f"{name}_missing"))
    pairs = side("a").join(side("b").drop("terms"), "lang").where("a <> b")
    neither = pairs.select("lang", "a", "b", ((F.col("terms") - F.col("a_terms") - F.col("b_terms"))
                                              * _distance("a_missing", "b_missing")).alias("value"))
    equal = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    one = lambda own, p, q: equal.withColumnRenamed("source", own).join(bounded_broadcast(pairs), ["lang", own]).select(
        "lang", "a", "b", (F.col("n") * _distance(p, q)).alias("value"))
    pair = shares.select("lang", "term", F.struct("source", "p", "missing").alias("x")).join(
        shares.select("lang", "term", F.struct("source", "p", "missing").alias("y")), ["lang", "term"]).where("x.source < y.source")
    more = lambda x, y: F.sum(_distance(f"{x}.p", f"{y}.p") - _distance(f"{x}.p", f"{y}.missing")
                              - _distance(f"{x}.missing", f"{y}.p") + _distance(f"{x}.missing", f"{y}.missing"))
    summed = pair.groupBy("lang", F.col("x.source").alias("x"), F.col("y.source").alias("y")).agg(
        more("x", "y").alias("xy"), more("y", "x").alias("yx"))
    both = summed.select("lang", F.inline(F.array(F.struct(F.col("x").alias("a"), F.col("y").alias("b"), F.col("xy").alias("value")),
                                                  F.struct(F.col("y").alias("a"), F.col("x").alias("b"), F.col("yx").alias("value")))))
    parts = neither.union(one("a", "p", "b_missing")).union(one("b", "a_missing", "p")).union(both)
    return parts.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How each source of a language differs from the others, and the terms that stand out in it.

    Reads ``lang``, ``source`` and ``text`` of ``docs``, nulls as empty; other columns are
    ignored and each row is a document. A term's share ``p`` in a source is
    ``1 + floor(10**9 * (uses + 1) / (all uses + number of terms))`` over the language's common
    terms, and two shares differ by ``floor((p - q)**2 / q)``. Rows of part ``pair`` hold for each
    other source (``item``) the sum over all terms; rows of part ``term`` hold the ``most_terms``
    terms that the source uses above the language's share ``q`` and that differ most. ``rank``
    counts from 1 per source and part, ties in the order of ``item``. A language with one source
    has no pairs; without common terms, pairs have the value 0.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    docs = docs.select(text("lang"), text("source"), text("text"))
    used = stored(count_common_terms(docs, least_docs), "common-terms")
    langs = used.groupBy("lang", "term").agg(F.first("lang_uses").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    sources = used.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("own_terms"), F.sum("uses").alias("total"))
    zero = dict.fromkeys(("terms", "lang_total", "own_terms", "total"), 0)
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sources, ["lang", "source"], "left").na.fill(zero)
    groups = stored(groups.withColumn("missing", _share("0", "total", "terms")), "source-totals")
    shares = stored(used.join(bounded_broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "term", "missing", _share("uses", "total", "terms").alias("p"),
        _share("lang_uses", "lang_total", "terms").alias("q")), "term-shares")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(order).alias("rank"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value"))
    return ranked(_source_distances(shares, groups), "pair").union(
        ranked(terms, "term").where(F.col("rank") <= most_terms))
