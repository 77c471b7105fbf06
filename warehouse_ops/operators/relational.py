"""Relational building blocks shared by the jobs.

Every operator here is a composition of built-in DataFrame operations, so it stays
inside whole-stage code generation and lets Catalyst prune and push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Default row bound for broadcasting a lookup side; about 100 MB of hashed rows
# for the narrow lookup tables used here.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it measurably holds at most ``max_rows`` rows.

    The row count is measured, so the broadcast has a proven size bound. Beyond it the DataFrame is returned unmarked and the join
    shuffles, with adaptive execution left to split skewed partitions.
    """
    if df.isStreaming:
        return df
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def anti_join_not_in(left: DataFrame, right: DataFrame, key: str,
                     value: str, right_value: str) -> DataFrame:
    """Rows of ``left`` where ``value NOT IN (right_value of right rows with the same key)``.

    Standard SQL semantics: an empty list keeps the row; a NULL in the list, or a NULL
    ``value`` facing a non-empty list, drops it. The right side is first reduced to its
    distinct (key, value) pairs, so many rows repeating one name cost one pair.
    """
    names = right.select(F.col(key).alias("_nk"), F.col(right_value).alias("_nv")).distinct()
    cond = (F.col(key) == F.col("_nk")) & F.coalesce(F.col(value) == F.col("_nv"), F.lit(True))
    return left.join(names, cond, "left_anti")


def latest_versions(df: DataFrame, key, version: str) -> DataFrame:
    """One row per ``key`` (a column name or a list of them): the row with the greatest ``version``.

    Rows sharing key and version must be identical. The row is one maximum over
    ``(version, other columns)`` per key: a single scan and a single shuffle, and each task
    sends one row per key at most, so a key holding a large share of rows costs no more than
    any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c != version and c not in keys]
    newest = df.groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("_newest"))
    return newest.select(*[c if c in keys else F.col("_newest")[c].alias(c) for c in df.columns])


def mark_copies(df: DataFrame, status_col: str, first: str, rest: str,
                chunk_rows: int = 100_000) -> DataFrame:
    """Give one row of every group of identical rows ``first`` and its other copies ``rest``.

    Identical rows are interchangeable, so rows are counted per distinct value (partial
    aggregation, safe for a group holding many rows) and the copies are generated
    back from the counts. Copies are generated in chunks of at most ``chunk_rows``
    that are spread over tasks, so no single task emits a huge group.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    firsts = counts.select(*cols, F.lit(first).alias(status_col))
    chunks = (counts.where(F.col("_n") > 1)
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.expr(f"(_n - 2) div {chunk_rows}"))))
              .withColumn("_m", F.least(F.lit(chunk_rows).cast("long"),
                                        F.col("_n") - 1 - F.col("_chunk") * chunk_rows))
              .repartition("_chunk", *cols))
    rests = (chunks.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))))
             .select(*cols, F.lit(rest).alias(status_col)))
    return firsts.unionByName(rests)


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most ``n`` rows per partition, so no stage sorts the whole input.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def with_rank(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """``df`` with each row's 1-based position under ``order`` in ``rank_col``, without one task for all rows.

    The rows are sorted by ranges over many tasks and stored; a row's position is its place
    within its task after the rows of all tasks before. ``order`` should tell rows apart.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))  # a row per task
    return placed.join(F.broadcast(sizes), task == F.col("_task")).select(
        (F.col("_before") + place + 1).alias(rank_col), *df.columns)


def count_rows(df: DataFrame) -> DataFrame:
    """One row, one column ``row_count``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
