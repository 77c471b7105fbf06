"""Exact per-group medians that stay balanced when one group, or one value, holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .relational import bounded_broadcast


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, n, median)`` over non-NULL values; an even count averages the two middle values.

    Rows are first counted per distinct value. The distinct values are then sorted by ranges over
    many tasks, and running counts within a range, on top of the counts of the ranges before,
    show which values hold the middle ranks. So no task ever holds all values of a group.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count(F.lit(1)).alias("_rows")))
    placed = cut_lineage(counts.orderBy(group, value).withColumn("_range", F.spark_partition_id()), "value_counts")
    ranges = placed.groupBy(group, "_range").agg(F.sum("_rows").alias("_rows"))  # a row per group and task at most
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut_lineage(ranges.select(
        F.col(group).alias("_group"), F.col("_range").alias("_at"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.col("_rows").alias("_in"), F.sum("_rows").over(Window.partitionBy(group)).alias("n")).where(
        "_before <= n div 2 and _before + _in > (n - 1) div 2"), "value_ranges")  # those with a middle rank
    middle = placed.join(bounded_broadcast(ranges), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
    within = Window.partitionBy("_group", "_range").orderBy(value)
    ranked = middle.withColumn("_upto", F.col("_before") + F.sum("_rows").over(within))
    low, high = (F.min(F.when(F.col("_upto") > F.expr(rank), F.col(value))) for rank in ("(n - 1) div 2", "n div 2"))
    return ranked.groupBy(group, "n").agg(((low + high) / 2).alias("median"))
