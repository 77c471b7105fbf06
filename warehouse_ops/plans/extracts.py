"""The storage inventory across catalog extracts: growth of its objects, and refreshes of a stored copy."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import bounded_broadcast
from ..session import cut_lineage
from ..sinks.commits import commit_folder, committed, read_commits
from ..sources.tables import Catalog
from .inventory import INVENTORY_COLUMNS, lob_table_ids, object_inventory, space_per_partition

OBJECT = ("dbname", "tabid", "kind", "tabname")


def _object_sizes(cat: Catalog, side: str) -> DataFrame:
    """``kib_<side>`` and ``extents_<side>`` of each partition's row in the inventory, with its object.

    Of statistics that were read twice while a partition grew, the greatest size counts.
    """
    same = [c for c in INVENTORY_COLUMNS if c not in ("spcused", "extents")]
    once = object_inventory(cat).groupBy(*same).agg(F.max(F.struct("spcused", "extents")).alias("s"))
    kind = F.when(F.col("tipo").isin("T", "TF"), "table").otherwise("index").alias("kind")
    return once.select("dbname", "tabid", kind, "tabname", F.col("s.spcused").alias(f"kib_{side}"),
                       F.col("s.extents").cast("bigint").alias(f"extents_{side}"))


def inventory_growth(before: Catalog, now: Catalog, extracts: DataFrame) -> DataFrame:
    """Change in KiB and extents of every table and index between two catalog extracts.

    An object is known by database, table id, kind and name, not by its partitions, so one that
    was rebuilt or fragmented in between keeps its history. Sizes are NULL where the object is
    absent. ``extracts`` has the times ``extracted_at``; ``kib_per_day`` is NULL if none lies
    between the first and the last.
    """
    rows = _object_sizes(before, "before").unionByName(_object_sizes(now, "now"), allowMissingColumns=True)
    sizes = ("kib_before", "kib_now", "extents_before", "extents_now")
    summed = rows.groupBy(*OBJECT).agg(*[F.sum(c).alias(c) for c in sizes])
    change = lambda what: F.coalesce(f"{what}_now", F.lit(0)) - F.coalesce(f"{what}_before", F.lit(0))
    between = F.unix_micros(F.max("extracted_at")) - F.unix_micros(F.min("extracted_at"))
    days = extracts.agg(F.nullif(between / 86_400_000_000, F.lit(0.0)).alias("days"))
    return summed.select(*OBJECT, "kib_before", "kib_now", change("kib").alias("kib_change"), "extents_before", "extents_now",
                         change("extents").alias("extents_change"), (change("kib") / days.scalar()).alias("kib_per_day"))


# --- a stored inventory that follows the catalog -------------------------------------------
#
# The target is a folder: ``base/`` has numbered copies of the whole inventory and ``changes/``
# the rows that each later refresh deleted and inserted. A refresh writes its changes as one
# commit, so one that stops on the way leaves the target as it was.

ACTIONS = {"delete": -1, "insert": 1}
#: So many refreshes are read together before the next one writes a whole copy.
COMPACT_AFTER = 20


def _only_in_one(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct rows that one of two tables lacks, NULL equal to NULL; ``in_second`` tells which."""
    sides = first.withColumn("in_second", F.lit(False)).unionByName(second.withColumn("in_second", F.lit(True)))
    return sides.groupBy(*first.columns).agg(F.min("in_second").alias("in_second"), F.max("in_second").alias("_other")).where(
        F.col("in_second") == F.col("_other")).drop("_other")


def _partition_rows(cat: Catalog) -> DataFrame:
    if cat.partitions is not None:
        return cat.partitions
    names = cat.systabnames.select("partnum", "dbsname", "tabname")
    return names.join(cat.systabinfo.withColumnRenamed("ti_partnum", "partnum"), "partnum").join(
        space_per_partition(cat.partition_spaces), "partnum", "left")


def affected_tables(before: Catalog, now: Catalog) -> DataFrame:
    """``tabid`` of each table whose objects the changes between two extracts can alter.

    These are the tables with changed catalog rows and those with a changed partition. An index
    counts as detached or not by all fragments of its table, so a fragment affects the whole table.
    """
    views = (lambda c: c.systables.select("tabid", "partnum", "tabtype"), lambda c: lob_table_ids(c.syscolumns),
             lambda c: c.sysindices.select("tabid", "idxname"),
             lambda c: c.sysfragments.select("tabid", "fragtype", "indexname", "partn", "strategy"))
    found = [_only_in_one(view(before), view(now)).select("tabid") for view in views]
    stats = ("partnum", "dbsname", "tabname", "dbspace", "ti_npdata", "ti_npused", "ti_pagesize", "ti_nextns")
    moved = _only_in_one(*[_partition_rows(c).select(*stats) for c in (before, now)]).select("partnum").distinct()
    for cat in (before, now):
        places = cat.systables.select("tabid", "partnum").union(cat.sysfragments.select("tabid", "partn"))
        found.append(places.join(moved, "partnum", "left_semi").select("tabid"))
    return reduce(DataFrame.union, found).distinct()


def store_inventory(cat: Catalog, target_root: str) -> None:
    """Write the whole inventory as the first copy of a target."""
    object_inventory(cat).write.mode("errorifexists").parquet(commit_folder(f"{target_root}/base", 0))


def stored_inventory(spark: SparkSession, target_root: str) -> DataFrame:
    """The target's rows: the newest whole copy with later changes applied."""
    bases = committed(spark, f"{target_root}/base")
    if not bases:
        raise ValueError(f"no inventory stored under {target_root} yet")
    base = read_commits(spark, f"{target_root}/base", bases[-1:])
    changes = read_commits(spark, f"{target_root}/changes",
                           [n for n in committed(spark, f"{target_root}/changes") if n > bases[-1]])
    if changes is None:
        return base
    sign = F.when(F.col("action") == "delete", ACTIONS["delete"]).otherwise(ACTIONS["insert"])
    rows = base.withColumn("_n", F.lit(1)).unionByName(changes.withColumn("_n", sign).drop("action"))
    return rows.groupBy(*INVENTORY_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n > 0").drop("_n")


def refresh_inventory(spark: SparkSession, before: Catalog, now: Catalog, target_root: str) -> DataFrame:
    """Bring a target that holds the inventory of ``before`` to ``now``; returns the changes applied.

    Only tables that a changed catalog row can affect are computed again. The changes have the
    inventory's columns and ``action``, ``delete`` or ``insert``; repeating a refresh applies none.
    """
    tabids = bounded_broadcast(cut_lineage(affected_tables(before, now), "affected_tables"))
    own = lambda df: df.join(tabids, "tabid", "left_semi")
    part = replace(now, systables=own(now.systables), syscolumns=own(now.syscolumns), sysindices=own(now.sysindices),
                   sysfragments=own(now.sysfragments))
    changes = _only_in_one(own(stored_inventory(spark, target_root)).select(*INVENTORY_COLUMNS), object_inventory(part))
    done = committed(spark, f"{target_root}/changes")
    number = max([0, *done]) + 1
    changes.select(F.when(F.col("in_second"), "insert").otherwise("delete").alias("action"), *INVENTORY_COLUMNS).write.mode(
        "overwrite").parquet(commit_folder(f"{target_root}/changes", number))
    if number % COMPACT_AFTER == 0:
        stored_inventory(spark, target_root).write.mode("overwrite").parquet(commit_folder(f"{target_root}/base", number))
    return read_commits(spark, f"{target_root}/changes", [number])
