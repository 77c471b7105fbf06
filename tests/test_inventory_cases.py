"""Inventory edge cases on small hand-built catalogs, and laws over the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from warehouse_ops.plans import inventory as inv
from warehouse_ops.sources.tables import Catalog

from .conftest import data, plan_text

SYSTABLES = "tabid long, tabname string, owner string, partnum long, tabtype string, nrows long"
SYSCOLUMNS = "tabid long, colno int, colname string, coltype int, extended_id int"
SYSINDICES = "tabid long, idxname string, owner string, idxtype string, clustered string"
SYSFRAGMENTS = ("tabid long, fragtype string, indexname string, partn long, strategy string, "
                "dbspace string, exprtext string")
SYSTABNAMES = "partnum long, dbsname string, owner string, tabname string"
SYSTABINFO = ("ti_partnum long, ti_npdata int, ti_npused int, ti_pagesize int, ti_nextns int, "
              "ti_nrows long")
SPACES = "partnum long, dbspace string"


def catalog(spark, tables=(), columns=(), indices=(), fragments=(), names=(), info=(), spaces=()):
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)
    return Catalog(df(tables, SYSTABLES), df(columns, SYSCOLUMNS), df(indices, SYSINDICES),
                   df(fragments, SYSFRAGMENTS), df(names, SYSTABNAMES), df(info, SYSTABINFO),
                   df(spaces, SPACES))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_pages_truncate_and_large_products_stay_exact(spark):
    cat = catalog(
        spark,
        tables=[(100, "t1", "o", 10, "T", 1), (101, "t2", "o", 11, "T", 1)],
        names=[(10, "db", "o", "t1"), (11, "db", "o", "t2")],
        # 3 pages of 512 bytes is 1.5 KiB, truncated to 1; 2e9 pages of 16 KiB overflow 32 bits
        info=[(10, 3, 3, 512, 1, 1), (11, 2_000_000_000, 2_000_000_000, 16384, 2, 1)],
        spaces=[(10, "s1")])
    got = {r["tabname"]: (r["spcused"], r["dbspace"]) for r in inv.object_inventory(cat).collect()}
    assert got == {"t1": (1, "s1"), "t2": (32_000_000_000, None)}


def test_duplicate_statistics_row_changes_nothing(spark):
    base = dict(tables=[(100, "t", "o", 10, "T", 1)], names=[(10, "db", "o", "t")],
                info=[(10, 5, 6, 2048, 1, 1)])
    once = inv.object_inventory(catalog(spark, **base))
    twice = inv.object_inventory(catalog(spark, **{**base, "info": base["info"] * 2}))
    assert rows(once) == rows(twice) and len(rows(once)) == 1


def test_conflicting_spaces_raise(spark):
    cat = catalog(spark, tables=[(100, "t", "o", 10, "T", 1)], names=[(10, "db", "o", "t")],
                  info=[(10, 5, 6, 2048, 1, 1)], spaces=[(10, "a"), (10, "b")])
    with pytest.raises(Exception, match="two spaces"):
        inv.object_inventory(cat).collect()


def test_attached_indexes_follow_sql_not_in(spark):
    cat = catalog(
        spark,
        tables=[(100, "t100", "o", 10, "T", 1), (101, "t101", "o", 11, "T", 1),
                (102, "t102", "o", 12, "T", 1)],
        indices=[(100, "ix_a", "o", "D", "R"), (100, None, "o", "D", "R"),
                 (101, "ix_b", "o", "D", "R"), (101, "ix_c", "o", "D", "R"),
                 (102, "ix_d", "o", "D", "R")],
        # table 101 lists ix_b; table 102 has a NULL index name, which removes all its indexes
        fragments=[(101, "I", "ix_b", 20, "I", "d", None), (102, "T", None, 21, "R", "d", None)],
        names=[(10, "db", "o", "t100"), (11, "db", "o", "t101"), (12, "db", "o", "t102"),
               (20, "db", "o", "ix_b"), (21, "db", "o", "t102")],
        info=[(10, 5, 9, 2048, 1, 1), (11, 5, 9, 2048, 1, 1), (12, 5, 9, 2048, 1, 1),
              (20, 1, 2, 2048, 1, 1), (21, 1, 2, 2048, 1, 1)])
    attached = inv.inventory_indexes_attached(cat).select("tabname", "tabid", "spcused").collect()
    # a NULL index name survives only when its table has no fragments at all
    assert sorted(attached, key=str) == sorted(
        [("ix_a", 100, 8), (None, 100, 8), ("ix_c", 101, 8)], key=str)


def test_detached_indexes_need_exact_names_and_a_strategy(spark):
    cat = catalog(
        spark,
        fragments=[(200, "I", "ix_x", 30, "I", "d", None), (200, "I", "ix_y", 31, "E", "d", None),
                   (200, "I", "ix_z", 32, None, "d", None), (200, "I", "ix_w", 33, "I", "d", None),
                   (50, "I", "ix_sys", 34, "I", "d", None)],
        names=[(30, "db", "o", "ix_x"), (31, "db", "o", "ix_y"), (32, "db", "o", "ix_z"),
               (33, "db", "o", "IX_W "), (34, "db", "o", "ix_sys")],
        info=[(p, 1, 4, 4096, 1, 1) for p in (30, 31, 32, 33, 34)])
    got = rows(inv.object_inventory(cat).select("tabname", "tipo", "spcused", "conblob"))
    assert got == [("ix_x", "I", 16, "N"), ("ix_y", "IF", 16, "N")]


def test_fragments_skip_user_table_filters_but_need_a_table_row(spark):
    cat = catalog(
        spark,
        tables=[(5, "sys", "o", 0, "T", 1), (300, "f", "o", 0, "V", 1)],
        columns=[(300, 1, "doc", 297, 11)],
        fragments=[(5, "T", None, 40, "R", "d", None), (300, "T", None, 41, "R", "d", None),
                   (999, "T", None, 42, "R", "d", None)],
        names=[(40, "db", "o", "sys"), (41, "db", "o", "f"), (42, "db", "o", "orphan")],
        info=[(40, 2, 2, 2048, 3, 1), (41, 2, 2, 2048, 3, 1), (42, 2, 2, 2048, 3, 1)])
    got = rows(inv.object_inventory(cat).select("tabname", "tabid", "tipo", "conblob"))
    assert got == [("f", 300, "TF", "S"), ("sys", 5, "TF", "N")]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_branches_are_disjoint_and_add_up(spark, dataset):
    cat = Catalog.from_folder(spark, data(dataset))
    whole = inv.object_inventory(cat)
    parts = [inv.inventory_tables_plain(cat), inv.inventory_tables_lob(cat),
             inv.inventory_fragments_plain(cat), inv.inventory_fragments_lob(cat),
             inv.inventory_indexes_detached(cat), inv.inventory_indexes_fragmented(cat),
             inv.inventory_indexes_attached(cat)]
    assert sum(p.count() for p in parts) == whole.count()
    assert whole.where(F.col("tipo").isin("I", "IF", "IA") & (F.col("conblob") != "N")).count() == 0


def test_inventory_plan_has_no_python_or_cartesian_product(spark):
    plan = plan_text(inv.object_inventory(Catalog.from_folder(spark, data("sf0.001"))))
    assert "CartesianProduct" not in plan and "EvalPython" not in plan
    # filters and column pruning reach the Parquet scans
    assert "EqualTo(tabtype,T)" in plan and "EqualTo(fragtype,I)" in plan
    assert "ReadSchema: struct<tabid:bigint,partnum:bigint,tabtype:string>" in plan


def test_bucketed_catalog_gives_the_same_inventory_with_fewer_shuffles(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cat = Catalog.from_folder(spark, data("sf0.001"))
        spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_catalog")
        cat.store_bucketed("bucketed_catalog", 8)
        bucketed = Catalog.from_tables(spark, "bucketed_catalog")
        assert rows(inv.object_inventory(bucketed)) == rows(inv.object_inventory(cat))
        assert (plan_text(inv.object_inventory(bucketed)).count("Exchange")
                < plan_text(inv.object_inventory(cat)).count("Exchange"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
