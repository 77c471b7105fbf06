"""Catalog reports: partition lookups and sizes, large-object tables, dropped or orphaned entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import size_kib
from ..operators.relational import with_rank
from ..sources.tables import Catalog
from .inventory import FIRST_USER_TABID, is_lob_column, lob_table_ids, object_inventory, space_per_partition


def partition_space_lookup(systabnames: DataFrame, partition_spaces: DataFrame) -> DataFrame:
    """Every named partition with its storage space (NULL when unknown); conflicting spaces raise."""
    spaces = space_per_partition(partition_spaces)
    return systabnames.join(spaces, "partnum", "left").select("partnum", "dbsname", "tabname", "dbspace")


def partition_size_kib(systabinfo: DataFrame) -> DataFrame:
    """Data, used and residual KiB of every distinct statistics row, in 64-bit arithmetic."""
    return systabinfo.select(
        "ti_partnum",
        size_kib("ti_npdata", "ti_pagesize").alias("data_kib"),
        size_kib("ti_npused", "ti_pagesize").alias("used_kib"),
        size_kib("CAST(ti_npused AS BIGINT) - ti_npdata", "ti_pagesize").alias("residual_kib"),
        F.col("ti_nextns").alias("extents"),
        # the row count is part of what makes two statistics rows differ
        "ti_nrows", "ti_npdata", "ti_npused", "ti_pagesize",
    ).distinct().select("ti_partnum", "data_kib", "used_kib", "residual_kib", "extents")


def lob_tables(syscolumns: DataFrame) -> DataFrame:
    """Tables with at least one large-object column and how many such columns they have."""
    return syscolumns.where(is_lob_column()).groupBy("tabid").agg(
        F.count(F.lit(1)).alias("lob_columns"))


def tables_without_lob(systables: DataFrame, syscolumns: DataFrame) -> DataFrame:
    """Catalog entries with no large-object column (no tabid or tabtype filter)."""
    return systables.join(lob_table_ids(syscolumns), "tabid", "left_anti").select(
        "tabid", "tabname", "tabtype")


def unmatched_index_partitions(sysfragments: DataFrame, systabnames: DataFrame) -> DataFrame:
    """Index partitions dropped from the inventory because their name differs from the index name."""
    frags = sysfragments.where((F.col("tabid") >= FIRST_USER_TABID) & (F.col("fragtype") == "I"))
    names = systabnames.select(F.col("partnum").alias("partn"), F.col("tabname").alias("partition_name"))
    return (frags.join(names, "partn")
            .where(F.col("indexname").isNull() | (F.col("indexname") != F.col("partition_name")))
            .select("tabid", "partn", "indexname", "strategy", "partition_name"))


def partitions_missing_stats(systables: DataFrame, sysfragments: DataFrame,
                             systabnames: DataFrame, systabinfo: DataFrame) -> DataFrame:
    """Table and fragment partitions lacking a name, statistics or both."""
    candidates = (systables.where(F.col("partnum") != 0)
                  .select("partnum", F.lit("table").alias("source"))
                  .unionByName(sysfragments.select(F.col("partn").alias("partnum"),
                                                   F.lit("fragment").alias("source")))
                  .distinct())
    named = systabnames.select("partnum", F.lit(True).alias("_named")).distinct()
    stated = systabinfo.select(F.col("ti_partnum").alias("partnum"),
                               F.lit(True).alias("_stats")).distinct()
    checked = candidates.join(named, "partnum", "left").join(stated, "partnum", "left")
    no_names, no_stats = F.col("_named").isNull(), F.col("_stats").isNull()
    missing = (F.when(no_names & no_stats, "both").when(no_names, "names")
               .when(no_stats, "stats"))
    return checked.where(no_names | no_stats).select("partnum", "source", missing.alias("missing"))


def orphan_fragments(sysfragments: DataFrame, systables: DataFrame) -> DataFrame:
    """Fragments whose owning table is missing from systables."""
    return sysfragments.join(systables.select("tabid"), "tabid", "left_anti").select(
        "tabid", "fragtype", "indexname", "partn", "strategy", "dbspace", "exprtext")


def partition_reorg_candidates(cat: Catalog, extents_per_mib: float = 8.0) -> DataFrame:
    """Partitions with at least two extents and more than ``extents_per_mib``, worst first.

    Indexes inside their table's partition are left out, and all used pages count, as extents
    hold them all. Of several statistics rows the one with the greatest size, then extents, is
    taken. A partition without used pages has no ratio (NULL) and comes first.
    """
    kept = ["partnum", "tabid", "tipo"]
    objects = object_inventory(cat).where(F.col("tipo") != "IA").groupBy(*kept).agg(
        F.min(F.struct("dbname", "tabname", "dbspace")).alias("_names"))
    used = cat.systabinfo.groupBy(F.col("ti_partnum").cast("bigint").alias("partnum")).agg(F.max(F.struct(
        size_kib("ti_npused", "ti_pagesize").alias("used_kib"), F.col("ti_nextns").cast("int").alias("extents")))
        .alias("_used"))
    ratio = F.when(F.col("used_kib") > 0, F.col("extents") * F.lit(1024.0) / F.col("used_kib"))
    rows = (objects.join(used, "partnum").select(*kept, "_names.*", "_used.*").withColumn("extents_per_mib", ratio)
            .where((F.col("extents") >= 2) & F.coalesce(F.col("extents_per_mib") > extents_per_mib, F.lit(True))))
    order = [F.col("extents_per_mib").desc_nulls_first(), F.col("extents").desc(), *map(F.col, kept)]
    return with_rank(rows.select(*kept, "dbname", "tabname", "dbspace", "used_kib", "extents", "extents_per_mib"), order, "rnk")


def table_schema_changes(systables: DataFrame, syscolumns: DataFrame, previous: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped since an earlier extract, for tables found in both.

    ``previous`` has a table's earlier columns as the list ``table_columns``. A column's types
    are compared as lists in position order, so a name that a table repeats is compared as a
    whole and a mere move is no change. Copies of a row count once.
    """
    kind = F.concat_ws("/", F.col("coltype").cast("string"), F.col("extended_id").cast("string"))
    typed = lambda rows, side: rows.where(
        F.col("colname").isNotNull() & F.col("coltype").isNotNull() & F.col("extended_id").isNotNull()).select(
        "tabid", "colname", F.struct(F.col("at").cast("int").alias("at"), kind.alias("type")).alias(side))
    earlier = typed(previous.select("tabid", F.posexplode("table_columns").alias("at", "c")).select("tabid", "at", "c.*"),
                    "before")
    both = systables.select("tabid", "tabname").join(previous.select("tabid").distinct(), "tabid", "left_semi").distinct()
    now = typed(syscolumns.withColumnRenamed("colno", "at"), "now")
    types = lambda side: F.transform(F.sort_array(F.collect_set(side)), lambda c: c["type"])
    listed = earlier.unionByName(now, allowMissingColumns=True).groupBy("tabid", "colname").agg(
        types("before").alias("types_before"), types("now").alias("types_now"))
    change = F.when(F.size("types_before") == 0, "added").when(F.size("types_now") == 0, "dropped").otherwise("retyped")
    return (listed.where(F.col("types_before") != F.col("types_now")).join(both, "tabid")
            .select("tabid", "colname", "tabname", change.alias("change"), "types_before", "types_now"))
