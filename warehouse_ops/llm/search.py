"""Exact search for the vectors with the highest inner products, by the MaxScore method.

Turtle and Flood, "Query evaluation: strategies and optimizations" (1995). A vector is a
document whose terms are its dimensions. Within a shard, a dimension's largest and smallest
value bound what it can add to a query's score. The dimensions with the lowest bounds are
non-essential: together they can't lift a vector over the query's k-th best score so far.
Scores are first summed over the essential dimensions; the others are then probed one by one,
only for vectors that can still reach the k-th best score.

Each task goes through its part of the vectors shard by shard and keeps the best k of every
query; the tasks' lists are merged per query. Queries are sent to the tasks in blocks of
bounded size. All vectors are compared: nothing is approximated or capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Components of the queries that are sent to the tasks at once (8 bytes each).
BLOCK_COMPONENTS = 1 << 22
#: Vectors and queries that are compared at once within a task.
SHARD_ROWS, GROUP_ROWS = 8192, 512
#: Sums below this are exact in double precision.
EXACT = float(1 << 53)


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as longs; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The integer lists as rows; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class _Best:
    """The best ``k`` vectors of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.query, self.vector, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(ids), np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector, score = (np.concatenate(x) for x in (
            (self.query, query), (self.vector, vector), (self.score, score)))
        order = np.lexsort((vector, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = (x[rank < self.k] for x in (order, query, rank))
        self.query, self.vector, self.score = query, vector[order], score[order]
        full = rank == self.k - 1
        self.least[query[full]] = self.score[full]

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one shard of vectors."""
        width = max(vectors.shape[1], self.queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, self.queries))
        high, low = vectors.max(0).astype(float), vectors.min(0).astype(float)
        exact = np.abs(queries).max(0, initial=0).astype(float) @ np.maximum(np.abs(high), np.abs(low)) < EXACT
        postings = vectors.astype(float) if exact else vectors
        for at in range(0, len(queries), GROUP_ROWS):
            part = slice(at, at + GROUP_ROWS)
            weights, least = queries[part].astype(postings.dtype), self.least[part]
            if exact:
                found = _competitive(weights, postings, high, low, least)
            else:  # too large for bounds in double precision: all dimensions, as wrapping 64-bit integers
                found = _reaching(weights @ postings.T, least)
            query, vector, score = found
            other = self.ids[part][query] != ids[vector]
            if self.k < len(ids):  # of a first shard's scores, those below the k-th best aren't worth sorting
                self._trim(query, score, other)
            self.add(query[other] + at, ids[vector[other]], score[other].astype(np.int64))

    def _trim(self, query: np.ndarray, score: np.ndarray, wanted: np.ndarray) -> None:
        """Take from ``wanted`` what scores below the ``k``-th best wanted one of its query."""
        ends = np.searchsorted(query, np.arange(query.max(initial=-1) + 2))
        for first, last in zip(ends[:-1], ends[1:]):
            if last - first > 4 * self.k:
                own = score[first:last][wanted[first:last]]
                if len(own) > self.k:
                    wanted[first:last] &= score[first:last] >= np.partition(own, len(own) - self.k)[len(own) - self.k]


def _reaching(scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query, vector = np.nonzero(scores >= least[:, None])
    return query, vector, scores[query, vector]


def _competitive(weights: np.ndarray, postings: np.ndarray, high: np.ndarray, low: np.ndarray,
                 least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, score)`` of all pairs that reach the query's ``least`` score."""
    bounds = np.maximum(np.maximum(weights * high, weights * low), 0)
    order = np.argsort(bounds.sum(0), kind="stable")
    reach = np.cumsum(bounds[:, order], axis=1)
    split = int((reach < least[:, None]).all(0).sum())  # the bounds only grow, so these come first
    others, essential = order[:split][::-1], order[split:]
    left = reach[:, split - 1] if split else np.zeros(len(weights))
    query, vector, score = _reaching(weights[:, essential] @ postings[:, essential].T, least - left)
    for term in others:
        left = left - bounds[:, term]
        score = score + weights[query, term] * postings[vector, term]
        open_ = score + left[query] >= least[query]
        query, vector, score = query[open_], vector[open_], score[open_]
    return query, vector, score


def _searcher(block, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting = _Best(*block.value, k), []

        def shard() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            for at in range(0, len(table), SHARD_ROWS):
                part = table.slice(at, SHARD_ROWS).combine_chunks()
                vectors = pa.concat_arrays(part["vector"].chunks)
                best.compare(part["id"].to_numpy(), _matrix(vectors))
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SHARD_ROWS:
                shard()
        if sum(map(len, waiting)):
            shard()
        for at in range(0, len(best.query), 100_000):
            part = slice(at, at + 100_000)
            yield pa.record_batch({"query_id": best.ids[best.query[part]], "vec_id": best.vector[part],
                                   "score": best.score[part]})
    return search


def best_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both tables have a long ``id`` and an integer list ``vector``; other columns are ignored. A
    query isn't compared with vectors of its own id. Ties go to the smaller id, and a query with
    fewer than ``k`` candidates gets them all. Copies of a query count once. Null ids, and vectors that are null or hold a null,
    take no part. Of vectors of different lengths, the missing components count as zero.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    tidy = lambda df: df.where(usable).select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    queries, vectors = tidy(queries).distinct(), tidy(vectors)
    spark = vectors.sparkSession
    components = queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    blocks = -(-components // BLOCK_COMPONENTS)
    if blocks > 1:
        queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")),
                         "query-blocks", partition_by="block")
    else:
        queries = queries.withColumn("block", F.lit(0))
    found = []
    for block in range(max(blocks, 1)):
        own = queries.where(F.col("block") == block).toArrow().combine_chunks()
        lists = pa.concat_arrays(own["vector"].chunks) if len(own) else pa.array([], pa.list_(pa.int64()))
        sent = spark.sparkContext.broadcast((own["id"].to_numpy(), _matrix(lists)))
        found.append(vectors.mapInArrow(_searcher(sent, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
