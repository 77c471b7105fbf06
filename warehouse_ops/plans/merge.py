"""Incremental merge of arriving realizations into a resolved target keyed by ``row_id``.

Batches are calendar days (UTC) of ``loaded_at``. A batch row replaces the stored row of
its ``row_id`` when its ``loaded_at`` is later, and a new ``row_id`` is inserted. Stored rows
carry the rule-resolution labels.

A run writes the latest version per key of each pending day, partitioned by day, as one
commit under ``days/``, and then notes how many source rows each of those days had under
``counts/``. A day is pending while its row count differs from the noted one, so rows that
land on a day merged long ago are picked up by the next run. Merging a day again changes
nothing, because an equal ``loaded_at`` never replaces a row. ``base/`` holds compacted
snapshots; the target is the latest version per key over the newest one and later commits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import utc_date
from ..operators.relational import bounded_broadcast, latest_versions
from ..sinks.commits import commit_folder, committed, read_commits
from .rules import resolve_indicator_rules


#: A day's rows are written by as many tasks as it takes to give each about this many.
ROWS_PER_TASK = 1_000_000


def merged_target(spark: SparkSession, target_root: str) -> DataFrame:
    """The current target: latest version per ``row_id`` over the newest base and later commits."""
    bases = committed(spark, f"{target_root}/base")
    later = [n for n in committed(spark, f"{target_root}/days") if not bases or n > bases[-1]]
    base = read_commits(spark, f"{target_root}/base", bases[-1:])
    days = read_commits(spark, f"{target_root}/days", later)
    if base is None and days is None:
        raise ValueError(f"nothing merged into {target_root} yet")
    if days is None:
        return base
    return merge_batch(base, days.drop("batch_day"))


def merge_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The target after merging labelled rows: the latest version per ``row_id``."""
    return latest_versions(batch if target is None else target.unionByName(batch), "row_id", "loaded_at")


def pending_days(rows: DataFrame, target_root: str, until: dt.date | None = None) -> DataFrame:
    """``(batch_day, source_rows)`` of the days whose source rows aren't all merged yet."""
    spark = rows.sparkSession
    days = rows.groupBy(utc_date("loaded_at").alias("batch_day")).agg(F.count(F.lit(1)).alias("source_rows"))
    if until is not None:
        days = days.where(F.col("batch_day") <= F.lit(until))
    noted = [commit_folder(f"{target_root}/counts", n) for n in committed(spark, f"{target_root}/counts")]
    if not noted:
        return days
    # the folder names give the column ``commit``
    seen = spark.read.option("basePath", f"{target_root}/counts").parquet(*noted).groupBy("batch_day").agg(
        F.max_by("source_rows", "commit").alias("merged_rows"))
    same = days["batch_day"].eqNullSafe(seen["batch_day"]) & (days["source_rows"] == seen["merged_rows"])
    return days.join(seen, same, "left_anti")


def merge_days(spark: SparkSession, rows: DataFrame, rules: DataFrame, indicators: DataFrame,
               target_root: str, until: dt.date | None = None, compact_at_end: bool = True) -> DataFrame:
    """Merge every pending day of ``rows``, up to ``until``, into the target; returns the target.

    Each day is reduced to its latest version per key on its own. A run that stops before its
    commit leaves the target as it was. With ``compact_at_end`` the run folds all commits into
    a new base.
    """
    number = max([-1, *committed(spark, f"{target_root}/days")]) + 1
    # one row per calendar day, fixed before the merge so that later arrivals stay pending
    counts = f"{target_root}/pending"
    pending_days(rows, target_root, until).coalesce(1).write.mode("overwrite").parquet(commit_folder(counts, number))
    days = spark.read.parquet(commit_folder(counts, number))
    if days.isEmpty():
        return merged_target(spark, target_root)
    day = utc_date("loaded_at")
    arrived = rows.join(bounded_broadcast(days.select("batch_day")), day.eqNullSafe(F.col("batch_day")), "left_semi")
    # labelled after older versions are gone, so that the rows sent to find these carry no labels
    latest = latest_versions(arrived.withColumn("batch_day", day), ["row_id", "batch_day"], "loaded_at")
    labelled = resolve_indicator_rules(latest, rules, indicators)
    slices = -(-days.agg(F.max("source_rows")).first()[0] // ROWS_PER_TASK)
    (labelled.repartition("batch_day", F.pmod("row_id", F.lit(slices)))
     .write.mode("overwrite").partitionBy("batch_day").parquet(commit_folder(f"{target_root}/days", number)))
    days.write.mode("overwrite").parquet(commit_folder(f"{target_root}/counts", number))
    if compact_at_end:
        merged_target(spark, target_root).write.mode("overwrite").parquet(commit_folder(f"{target_root}/base", number))
    return merged_target(spark, target_root)
