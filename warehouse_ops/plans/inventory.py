"""Object inventory: storage of every table, table fragment and index partition.

The inventory combines seven kinds of object into one nine-column table:

========  =======  ==============================================================
tipo      conblob  object
========  =======  ==============================================================
``T``     N / S    unfragmented user table (tabid > 99, tabtype T, partnum <> 0)
``TF``    N / S    table fragment of a table listed in systables
``I``     N        detached index in a single partition (strategy ``I``)
``IF``    N        fragment of a detached, fragmented index (strategy not ``I``)
``IA``    N        index stored inside its table's partition (approximate size)
========  =======  ==============================================================

``conblob`` is ``S`` when the table has a large-object column (``coltype`` 41 or 297
with ``extended_id`` 10 or 11). Every object is a partition ``p`` that must have a
name (systabnames) and statistics (systabinfo, every row); its storage space comes
from partition_spaces, NULL when absent. Sizes are pages x page size in KiB, 64-bit.

Plan shape: the four kinds of driving row are reduced to one narrow frame
``(tabid, partnum, tipo, conblob, indexname, idxname)`` (large-object flags joined to
the table and fragment rows only), then joined once to names, statistics and spaces
on ``partnum``; those joins share one partitioning, and the final ``distinct`` is
satisfied by it, so it adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import size_kib
from ..operators.relational import anti_join_not_in, ranked_top
from ..sources.tables import Catalog

# Column type codes of extended types (41) and the same with NOT NULL (41 + 256).
LOB_COLTYPES = (41, 297)
# Extended type ids of BLOB (10) and CLOB (11).
LOB_EXTENDED_IDS = (10, 11)
# Table ids below 100 belong to the system catalog.
FIRST_USER_TABID = 100

INVENTORY_COLUMNS = ("tabname", "tabid", "dbspace", "partnum", "dbname",
                     "tipo", "spcused", "extents", "conblob")

def _null_name() -> Column:
    return F.lit(None).cast("string")


def is_lob_column() -> Column:
    return F.col("coltype").isin(*LOB_COLTYPES) & F.col("extended_id").isin(*LOB_EXTENDED_IDS)


def lob_table_ids(syscolumns: DataFrame) -> DataFrame:
    """Distinct ids of tables having at least one large-object column."""
    return syscolumns.where(is_lob_column()).select("tabid").distinct()


def space_per_partition(partition_spaces: DataFrame) -> DataFrame:
    """One storage space per partition; a partition given two different spaces raises an error.

    The check is part of the plan (``raise_error`` in a projection over the grouped
    spaces), so it costs no extra pass and fails the job that reads the conflict.
    """
    grouped = partition_spaces.groupBy("partnum").agg(
        F.min("dbspace").alias("_lo"), F.max("dbspace").alias("_hi"))
    checked = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).when(
        F.col("_lo").isNull(), F.col("_lo")).otherwise(F.raise_error(F.concat(
            F.lit("partition_spaces gives partition "), F.col("partnum").cast("string"),
            F.lit(" two spaces: "), F.col("_lo"), F.lit(", "), F.col("_hi"))))
    return grouped.select("partnum", checked.cast("string").alias("dbspace"))


def _driving_rows(cat: Catalog) -> DataFrame:
    """The four kinds of driving row as one frame (tabid, partnum, tipo, conblob, indexname, idxname).

    Only table and fragment rows need the large-object flag, so it is joined to those
    two branches alone: the fragment branch is already partitioned by ``tabid`` from
    its semi join, and the joined inventory is never re-shuffled by ``tabid``.
    """
    tables = cat.systables
    user = F.col("tabid") >= FIRST_USER_TABID
    lob = lob_table_ids(cat.syscolumns).withColumn("_lob", F.lit(True))

    def with_lob_flag(df: DataFrame) -> DataFrame:
        flagged = df.join(lob, "tabid", "left")
        return flagged.select(
            "tabid", "partnum", "tipo",
            F.when(F.col("_lob").isNotNull(), "S").otherwise("N").alias("conblob"),
            _null_name().alias("indexname"), _null_name().alias("idxname"))

    plain_tables = with_lob_flag(tables.where(
        user & (F.col("tabtype") == "T") & (F.col("partnum") != 0)).select(
        "tabid", "partnum", F.lit("T").alias("tipo")))

    table_fragments = with_lob_flag(cat.sysfragments.where(F.col("fragtype") == "T")
                                    .join(tables.select("tabid"), "tabid", "left_semi")
                                    .select("tabid", F.col("partn").alias("partnum"),
                                            F.lit("TF").alias("tipo")))

    # A NULL strategy is neither single-partition nor fragmented, so it is dropped.
    index_partitions = (cat.sysfragments
                        .where(user & (F.col("fragtype") == "I") & F.col("strategy").isNotNull())
                        .select("tabid", F.col("partn").alias("partnum"),
                                F.when(F.col("strategy") == "I", "I").otherwise("IF").alias("tipo"),
                                F.lit("N").alias("conblob"), "indexname",
                                _null_name().alias("idxname")))

    indexes = cat.sysindices.where(user).select("tabid", "idxname")
    attached = anti_join_not_in(indexes, cat.sysfragments, "tabid", "idxname", "indexname")
    attached_indexes = attached.join(tables.select("tabid", "partnum"), "tabid").select(
        "tabid", "partnum", F.lit("IA").alias("tipo"), F.lit("N").alias("conblob"),
        _null_name().alias("indexname"), "idxname")

    return (plain_tables.unionByName(table_fragments).unionByName(index_partitions)
            .unionByName(attached_indexes))


def _with_partitions(driving: DataFrame, cat: Catalog) -> DataFrame:
    """Driving rows joined to each statistics row of their partition, with its names and space."""
    if cat.partitions is not None:
        stored = cat.partitions.select("partnum", "dbsname", F.col("tabname").alias("_pname"), "dbspace", "ti_npdata",
                                       "ti_npused", "ti_pagesize", "ti_nextns")
        return driving.join(stored, "partnum")
    names = cat.systabnames.select("partnum", "dbsname", F.col("tabname").alias("_pname"))
    stats = cat.systabinfo.select(F.col("ti_partnum").alias("partnum"), "ti_npdata",
                                  "ti_npused", "ti_pagesize", "ti_nextns")
    spaces = space_per_partition(cat.partition_spaces)
    return driving.join(names, "partnum").join(stats, "partnum").join(spaces, "partnum", "left")


def object_inventory(cat: Catalog) -> DataFrame:
    """The whole storage inventory: the distinct union of the seven kinds of object."""
    tipo = F.col("tipo")
    # detached index partitions count only under their index's exact name
    located = _with_partitions(_driving_rows(cat), cat).where(
        ~tipo.isin("I", "IF") | (F.col("_pname") == F.col("indexname")))

    spcused = F.when(tipo.isin("T", "TF"), size_kib("ti_npdata", "ti_pagesize")).when(
        tipo.isin("I", "IF"), size_kib("ti_npused", "ti_pagesize")).otherwise(
        size_kib("ti_npused - ti_npdata", "ti_pagesize"))
    # the distinct is clustered by partnum, which the joins above already provide
    return located.select(
        F.when(tipo == "IA", F.col("idxname")).otherwise(F.col("_pname")).alias("tabname"),
        F.col("tabid").cast("bigint"),
        "dbspace",
        F.col("partnum").cast("bigint"),
        F.col("dbsname").alias("dbname"),
        "tipo",
        spcused.alias("spcused"),
        F.col("ti_nextns").cast("int").alias("extents"),
        "conblob",
    ).distinct()


def inventory_kind(cat: Catalog, tipo: str, conblob: str | None = None) -> DataFrame:
    """One kind of object of the inventory; the filter is pushed below the joins."""
    inv = object_inventory(cat).where(F.col("tipo") == tipo)
    if conblob is not None:
        inv = inv.where(F.col("conblob") == conblob)
    return inv


def inventory_tables_plain(cat: Catalog) -> DataFrame:
    """Unfragmented user tables without large-object columns."""
    return inventory_kind(cat, "T", "N")


def inventory_tables_lob(cat: Catalog) -> DataFrame:
    """Unfragmented user tables with a large-object column (several give one row)."""
    return inventory_kind(cat, "T", "S")


def inventory_fragments_plain(cat: Catalog) -> DataFrame:
    """Table fragments of tables without large-object columns, one row per fragment."""
    return inventory_kind(cat, "TF", "N")


def inventory_fragments_lob(cat: Catalog) -> DataFrame:
    """Table fragments of tables with a large-object column, one row per fragment."""
    return inventory_kind(cat, "TF", "S")


def inventory_indexes_detached(cat: Catalog) -> DataFrame:
    """Detached indexes stored in a single partition of their own, with used size."""
    return inventory_kind(cat, "I")


def inventory_indexes_fragmented(cat: Catalog) -> DataFrame:
    """Fragments of detached, fragmented indexes, with used size."""
    return inventory_kind(cat, "IF")


def inventory_indexes_attached(cat: Catalog) -> DataFrame:
    """Indexes inside their table's partition; each gets the partition's whole residual size."""
    return inventory_kind(cat, "IA")


def inventory_unfragmented(cat: Catalog) -> DataFrame:
    """Unfragmented user tables, with and without large objects."""
    return inventory_kind(cat, "T")


def _size_order() -> list[Column]:
    return [F.col("spcused").desc_nulls_last(), F.col("partnum").asc_nulls_first(),
            F.col("tipo").asc_nulls_first(), F.col("tabname").asc_nulls_first(),
            F.col("tabid").asc_nulls_first(), F.col("dbname").asc_nulls_first(),
            F.col("dbspace").asc_nulls_first(), F.col("conblob").asc_nulls_first(),
            F.col("extents").asc_nulls_first()]


def inventory_preview(cat: Catalog, n: int = 20) -> DataFrame:
    """The ``n`` largest inventory rows in a fixed total order, with their position ``pos``."""
    return ranked_top(object_inventory(cat), _size_order(), n, "pos")


def largest_objects(cat: Catalog, n: int = 100) -> DataFrame:
    """The ``n`` largest objects, ranked by size (``rnk`` 1-based)."""
    return ranked_top(object_inventory(cat), _size_order(), n, "rnk")


def most_extents(cat: Catalog, n: int = 100) -> DataFrame:
    """The ``n`` objects with the most extents, the usual sign of a partition needing reorganisation."""
    order = [F.col("extents").desc_nulls_last(), F.col("spcused").desc_nulls_last(),
             F.col("partnum").asc_nulls_first(), F.col("tipo").asc_nulls_first(),
             F.col("tabname").asc_nulls_first(), F.col("tabid").asc_nulls_first(),
             F.col("dbname").asc_nulls_first(), F.col("dbspace").asc_nulls_first(),
             F.col("conblob").asc_nulls_first()]
    return ranked_top(object_inventory(cat), order, n, "rnk")


def _totals_by(inv: DataFrame, key: str) -> DataFrame:
    return inv.groupBy(key, "tipo").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("spcused").cast("bigint").alias("total_kib"),
        F.sum("extents").cast("bigint").alias("total_extents"))


def inventory_by_database(cat: Catalog) -> DataFrame:
    """Object count, total KiB and total extents per database and object kind."""
    return _totals_by(object_inventory(cat), "dbname")


def inventory_by_dbspace(cat: Catalog) -> DataFrame:
    """Object count, total KiB and total extents per storage space (NULL its own) and kind."""
    return _totals_by(object_inventory(cat), "dbspace")


def table_storage_totals(cat: Catalog) -> DataFrame:
    """KiB per table split into data (T, TF) and index (I, IF, IA) parts, with partition count."""
    inv = object_inventory(cat)
    is_data = F.col("tipo").isin("T", "TF")
    per_partition = inv.groupBy("tabid", "partnum").agg(
        F.sum(F.when(is_data, F.col("spcused"))).alias("_d"),
        F.sum(F.when(~is_data, F.col("spcused"))).alias("_i"))
    return per_partition.groupBy("tabid").agg(
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("data_kib"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("index_kib"),
        F.count(F.col("partnum")).alias("partitions"),
    ).select("tabid", "data_kib", "index_kib",
             (F.col("data_kib") + F.col("index_kib")).alias("total_kib"), "partitions")


def approx_object_size_quantiles(cat: Catalog, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of object size per object kind.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a kind holding most objects costs no more memory than any other.
    """
    inv = object_inventory(cat)
    q = F.percentile_approx("spcused", [0.5, 0.9, 0.99], accuracy)
    return inv.groupBy("tipo").agg(F.count("spcused").alias("objects"), q.alias("_q")).select(
        "tipo", "objects", F.col("_q")[0].cast("bigint").alias("p50_kib"),
        F.col("_q")[1].cast("bigint").alias("p90_kib"),
        F.col("_q")[2].cast("bigint").alias("p99_kib"))


def storage_by_owner(cat: Catalog) -> DataFrame:
    """Objects and total KiB per owner of the owning table (from systables), per object kind.

    Objects whose table is missing from systables are grouped under a NULL owner.
    """
    owners = cat.systables.select("tabid", "owner")
    return (object_inventory(cat).join(owners, "tabid", "left")
            .groupBy("owner", "tipo").agg(F.count(F.lit(1)).alias("objects"),
                                          F.sum("spcused").cast("bigint").alias("total_kib")))
