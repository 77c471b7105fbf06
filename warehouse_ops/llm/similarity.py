"""Join documents with similar sets of five-word shingles, and group them.

MinHash signatures propose candidates and Bayesian pruning thins them out (Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing", VLDB 2012):

1. Documents with the same words are one text from here on; only its count goes along.
2. A signature is cut into bands. Texts that agree in a whole band may be similar; each is
   tied to the smallest text of its bucket, and connected texts form a cluster. Every
   similar pair lies within one cluster.
3. A cluster is dealt into tiles of bounded size and each pair of tiles is compared in one
   task. Signatures are compared a stretch at a time; a pair is dropped once the posterior
   probability that its similarity reaches the threshold is below ``TOLERANCE``. What
   remains is verified on the whole shingle sets.

Tasks return links per text and one tie each, never the pairs, so a group of many thousand
near copies doesn't flood the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.relational import bounded_broadcast
from .storage import stored
from .words import hash_words, mix, powers, shingles, slices, utf8

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 4 values: a pair at a similarity of 0.8 shares none with a chance of 5 in 10**8.
BANDS, BAND_VALUES = 32, 4
#: Values compared before each decision to drop a pair, and the probability that decides.
STRETCH, TOLERANCE = 32, 1e-7
TILE_TEXTS = 256

_VALUES = BANDS * BAND_VALUES
_FACTORS = np.random.default_rng(7).integers(0, 2**63, _VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fewest_matches(compared: int, similarity: float, tolerance: float = TOLERANCE) -> int:
    """Matches among ``compared`` values below which a pair is dropped.

    With a uniform prior the posterior of the similarity is a beta distribution; its mass from
    ``similarity`` upwards equals the chance of at most ``m`` hits in ``compared + 1`` draws.
    """
    n, mass = compared + 1, 0.0
    for m in range(n):
        mass += comb(n, m) * similarity ** m * (1 - similarity) ** (n - m)
        if mass >= tolerance:
            return m
    return n


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty run ``hashes[ends[i]:ends[i + 1]]``."""
    out = np.empty((len(ends) - 1, _VALUES), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), ends[:-1])
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text hash and band keys of each document with a word."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in slices(offsets):
            part = data[offsets[a]:offsets[b]]
            words, at = hash_words(part, offsets[a:b + 1] - offsets[a])
            full = np.flatnonzero(np.diff(at))
            if not len(full):
                continue
            found, ends = shingles(words, at, SHINGLE_WORDS)
            ends = np.append(ends[full], ends[-1])
            node = _text_hash(words, at[full])
            values = signatures(found, ends)
            keys = np.full((len(full), BANDS), 0, np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(BAND_VALUES):
                keys = mix(keys * np.uint64(31) + values[:, k::BAND_VALUES])
            yield pa.RecordBatch.from_arrays([
                *(batch[c].take(pa.array(a + full)) for c in ("id", "key")), pa.array(node.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                                         pa.array(keys.ravel().view(np.int64)))], ["id", "key", "node", "bands"])


def _text_hash(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each text's words in order; ``starts`` are the first words of non-empty texts."""
    lengths = np.diff(np.append(starts, len(words)))
    depth = np.arange(len(words)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(words * powers(int(lengths.max()))[depth], starts) + lengths.astype(np.uint64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and distinct shingles of each text in a cluster."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in slices(offsets):
            words, at = hash_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            found, ends = shingles(words, at, SHINGLE_WORDS)
            sets = [np.unique(found[x:y]).view(np.int64) for x, y in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].slice(a, b - a) for c in ("node", "cluster", "tiles", "copies")),
                 pa.array([v.tobytes() for v in signatures(found, ends)], pa.binary()),
                 pa.array(sets, pa.list_(pa.int64()))], ["node", "cluster", "tiles", "copies", "signature", "shingles"])


def _compare(similarity: float):
    """A function that links the texts of one pair of tiles."""
    steps = [(k, fewest_matches(k, similarity)) for k in range(STRETCH, _VALUES + 1, STRETCH)]

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, tile, copies = (group[c].to_numpy() for c in ("node", "tile", "copies"))
        values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(node), _VALUES)
        lists = group["shingles"].chunk(0)
        sizes = lists.value_lengths().to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes)))
        number = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        mark = np.zeros(int(number.max()) + 1 if len(number) else 0, bool)
        cross = group["low"][0].as_py() != group["high"][0].as_py()
        for i in range(len(node) - 1):
            # within a tile all pairs, between two tiles those of different tiles
            others = np.arange(i + 1, len(node))
            if cross:
                others = others[tile[others] != tile[i]]
            matches = np.zeros(len(others), np.int64)
            for upto, least in steps:
                stretch = slice(upto - STRETCH, upto)
                matches += (values[others, stretch] == values[i, stretch]).sum(1)
                others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                continue
            mark[number[ends[i]:ends[i + 1]]] = True
            shared = np.array([np.count_nonzero(mark[number[ends[j]:ends[j + 1]]]) for j in others])
            mark[number[ends[i]:ends[i + 1]]] = False
            linked = others[shared >= similarity * (sizes[i] + sizes[others] - shared)]
            if len(linked):
                links[i] += copies[linked].sum()
                links[linked] += copies[i]
                met = np.unique(root[np.append(linked, i)])
                root[np.isin(root, met)] = met[0]
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "root": node[root[some]], "links": links[some]})

    return compare


def group_similar(docs: DataFrame, id_column: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``(id, class_id, n_links)`` for every document, the first under the name ``id_column``.

    Documents link if the Jaccard similarity of their shingle sets reaches ``similarity``;
    ``n_links`` counts a document's links, equal texts included, and ``class_id`` is the
    smallest id among documents connected by links. Texts under five words are one shingle.
    Null and wordless texts link to nothing and have their own id as class. Rows that repeat
    an id count as documents of their own.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("key"), "text")
    kind = docs.schema[id_column].dataType.simpleString()
    sketches = stored(rows.mapInArrow(_sketch, f"id {kind}, key long, node long, bands array<long>"), "sketches")
    texts = stored(sketches.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "key")).alias("first")), "texts")
    band = sketches.select("node", F.explode("bands").alias("band"))
    buckets = stored(band.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                     .where("a < b").select("band", "a"), "buckets")
    ties = band.join(buckets, "band").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    clusters = stored(_connected(ties), "clusters")
    links = stored(_links(rows, texts, clusters, similarity), "links")
    classes = _connected(links.where("node <> root").select(F.col("root").alias("a"), F.col("node").alias("b")))
    texts = (texts.join(classes, "node", "left").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .withColumn("class", F.coalesce("cluster", "node")))
    smallest = texts.groupBy("class").agg(F.min("first.id").alias("class_id"))
    found = stored(texts.join(smallest, "class").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    whole = sketches.select("id", "node").join(found, "node").select("id", "class_id", "n_links")
    bare = rows.where(~F.coalesce(F.col("text"), F.lit("")).rlike("[^\\x20\\x09-\\x0D]")).select(
        "id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return whole.unionByName(bare).withColumnRenamed("id", id_column)


def _connected(ties: DataFrame) -> DataFrame:
    """``(node, cluster)`` for the nodes of the edges ``(a, b)``."""
    ties = stored(ties, "ties")
    nodes = ties.select(F.col("a").alias("node")).union(ties.select("b"))
    return connected_components(nodes, ties).withColumnRenamed("component", "cluster")


def _links(rows: DataFrame, texts: DataFrame, clusters: DataFrame, similarity: float) -> DataFrame:
    """``(node, root, links)``: links per text and tile pair, and a text it is connected to."""
    tiles = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / TILE_TEXTS).cast("int").alias("tiles"))
    # one document stands for each text; it may still be there several times
    chosen = stored(clusters.join(tiles, "cluster").join(texts, "node")
                    .select("node", "cluster", "tiles", "copies", "first.*"), "members")
    same = rows["id"].eqNullSafe(chosen["id"]) & (rows["key"] == chosen["key"])
    own = rows.join(bounded_broadcast(chosen), same).select("node", "cluster", "tiles", "copies", "text")
    sets = own.mapInArrow(_sets, "node long, cluster long, tiles int, copies long, signature binary, "
                                 "shingles array<long>").dropDuplicates(["node"])
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (sets.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other", "tiles"))
    return dealt.groupBy("cluster", "low", "high").applyInArrow(_compare(similarity), "node long, root long, links long")
