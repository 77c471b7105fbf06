"""Remove lines that repeat, exactly or nearly, across a corpus.

Lines are reduced to their words, without case, digits and punctuation, and equal ones are copies
whatever their length.
Near copies are found by SimHash. A line's distinct words are dealt to blocks by their hash, and
each block of the fingerprint holds the majority of its own words' bits. A changed word thus
touches two blocks at most and leaves the others whole, so near copies agree in some block. Short
lines have one fingerprint for each word left out instead. Edit similarity decides about lines that
agree. Lines connected by such pairs form a group, of which the first occurrence stays.

All lines that agree in a block are compared with one of them; those that don't match it, or
lines connected to it, are compared with all others. A block that thousands of near copies share
thus costs one comparison a line. Texts aren't shuffled: only hashes and positions are, and
the text of a candidate is looked up in its document. Fingerprints and edit distances are
computed on Arrow batches, all else by DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.relational import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from .edits import edits_within
from .line_prints import BREAKS, SCHEMA, UNSPACED, line_prints
from .storage import stored

SIMILARITY = 0.8

_BREAKS = "[" + re.escape(BREAKS) + "]+"
_UNSPACED = "([" + "".join(f"\\x{{{low:x}}}-\\x{{{high:x}}}" for low, high in UNSPACED) + "])"


def whole_lines(text: Column) -> Column:
    """The lines of ``text`` with their line ends; joined they are the text again."""
    return F.regexp_extract_all(text, F.lit("[^\\n]++\\n?|\\n"), F.lit(0))


def _words(line: Column) -> Column:
    """The words of a lower-case line, without digits and punctuation."""
    spaced = F.when(F.octet_length(line) == F.length(line), line).otherwise(F.regexp_replace(line, _UNSPACED, " $1 "))
    return F.array_remove(F.split(spaced, _BREAKS), "")


def _lines_of_words(text: Column) -> Column:
    return F.posexplode(F.split(F.lower(text), "\n")).alias("at", "text")


def _line_hashes(docs: DataFrame) -> DataFrame:
    """``row``, ``at``, ``line`` (hash of the words) and ``blocks`` of each line with a word."""
    return docs.select("row", F.lower("text").alias("text")).mapInArrow(line_prints, SCHEMA)


def _agreeing(hashes: DataFrame) -> DataFrame:
    """``block``, ``line`` and ``centre`` (the block's smallest line) where different lines have a block in common."""
    blocks = hashes.select("line", F.explode("blocks").alias("block"))
    shared = blocks.groupBy("block").agg(F.min("line").alias("centre"), F.max("line").alias("last")).where("centre <> last")
    return stored(blocks.join(bounded_broadcast(stored(shared.drop("last"), "line-centres")), "block").distinct(), "line-blocks")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose edit similarity reaches ``similarity``."""
    side = lambda key, column, name: texts.select(F.col("line").alias(key), F.col(column).alias(name))
    most = F.floor(F.greatest("m", "n") * (1 - similarity) + 1e-9).cast("int")
    # lengths rule many pairs out before any text is moved
    near = pairs.distinct().join(bounded_broadcast(side("a", "size", "m")), "a").join(bounded_broadcast(side("b", "size", "n")), "b")
    near = near.select("a", "b", most.alias("most"), F.abs(F.col("m") - F.col("n")).alias("apart")).where("apart <= most").drop("apart")
    both = near.join(side("a", "text", "x"), "a").join(side("b", "text", "y"), "b")
    return both.select("a", "b", edits_within("x", "y", "most").alias("match")).where("match").select("a", "b")


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``line``, its normalised ``text`` and that text's ``size`` for each of ``places`` (``line``, ``row``, ``at``)."""
    wanted = stored(places.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "line"))).alias("wanted")), "line-places")
    if places.count() <= DEFAULT_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = docs.select("row", "text").join(wanted, "row").select("wanted", _lines_of_words(F.col("text")))
    found = found.select(F.col("wanted")[F.col("at")].alias("line"), "text").where("line is not null")
    texts = found.select("line", F.array_join(_words(F.col("text")), " ").alias("text"))
    return stored(texts.withColumn("size", F.length("text")), "line-texts")


def _groups(matches: DataFrame) -> DataFrame:
    """``line`` and ``component`` of every line that has a match."""
    nodes = matches.select(F.col("a").alias("node")).union(matches.select("b"))
    return stored(connected_components(nodes, matches).withColumnRenamed("node", "line"), "line-groups")


def _matches(agreeing: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of matching lines that connect all lines that any matching pair connects."""
    first = stored(_alike(agreeing.where("line <> centre").select(F.col("centre").alias("a"), F.col("line").alias("b")), texts, similarity), "line-matches")
    group = _groups(first)
    centres = group.select(F.col("line").alias("centre"), F.col("component").alias("centre_group"))
    members = stored(agreeing.join(group, "line", "left").join(centres, "centre", "left").select(
        "block", "line", F.coalesce("component", "line").alias("group"), F.coalesce("centre_group", "centre").alias("centre_group")), "line-members")
    apart = members.where(F.col("group") != F.col("centre_group")).select("block", F.col("line").alias("other"), F.col("group").alias("other_group"))
    rest = members.join(apart, "block").where(F.col("group") != F.col("other_group")).select(
        F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b"))
    return stored(first.unionByName(_alike(rest, texts, similarity)), "line-matches")


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    Two lines match if their words are equal, or agree in a block of their fingerprints and have an
    edit similarity (one less edits by the longer length) of at least ``similarity``, whatever their
    length. The first occurrence of a group in the order of ``docs`` stays, and so do lines without
    letters. Null texts stay null with 0 lines; repeated rows are documents of their own, so the second loses its lines.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    docs = stored(docs.select(F.struct(*own).alias("doc"), F.monotonically_increasing_id().alias("row")), "line-docs")
    docs = docs.withColumn("text", F.col("doc.text"))
    hashes = stored(_line_hashes(docs), "line-hashes")
    lines = stored(hashes.groupBy("line").agg(F.min(F.struct("row", "at")).alias("first"), F.count(F.lit(1)).alias("copies")), "lines")
    agreeing = _agreeing(hashes)
    places = stored(lines.join(bounded_broadcast(agreeing.select("line").distinct()), "line").select("line", "first.*"), "line-places")
    near = _groups(_matches(agreeing, _texts(docs, places), similarity))
    grouped = lines.join(bounded_broadcast(near), "line", "left").withColumn("component", F.coalesce("component", "line"))
    keeps = grouped.groupBy("component").agg(F.min("first").alias("keep"), F.sum("copies").alias("all")).where("all > 1")
    repeated = stored(grouped.join(keeps, "component").select("line", "keep"), "repeated-lines")
    gone = stored(hashes.select("row", "at", "line").join(bounded_broadcast(repeated), "line")
                  .where(F.struct("row", "at") != F.col("keep")).groupBy("row").agg(F.collect_set("at").alias("gone")), "gone-lines")
    if (gone.agg(F.sum(F.size("gone"))).first()[0] or 0) <= DEFAULT_BROADCAST_ROWS:
        gone = F.broadcast(gone)
    parts = whole_lines(F.col("text"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(parts, lambda _, k: ~F.array_contains("gone", k)), ""))
    return docs.join(gone, "row", "left").select(
        *[kept.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in own], F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
