"""Reorganisation candidates, schema changes and the declared refresh against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from warehouse_ops import queries as q
from warehouse_ops.plans import catalog
from warehouse_ops.sources.tables import Catalog

from .conftest import data
from .plain_inventory import inventory, load


def test_reorganisation_candidates(spark):
    folder = data("sf0.001")
    cat = load(folder)
    used = defaultdict(list)
    for s in cat["systabinfo"]:
        used[s["ti_partnum"]].append((s["ti_npused"] * s["ti_pagesize"] // 1024, s["ti_nextns"]))
    want = set()
    for name, table, space, part, database, kind, *_ in inventory(cat):
        kib, extents = max(used[part])
        if kind != "IA" and extents >= 2 and (not kib or extents * 1024 / kib > 0.05):
            want.add((part, table, kind, database, name, space, kib, extents))
    rows = catalog.partition_reorg_candidates(Catalog.from_folder(spark, folder), 0.05).orderBy("rnk").collect()
    assert {tuple(r)[1:-1] for r in rows} == want and len(rows) == len(want) > 0
    ratios = [float("inf") if r.extents_per_mib is None else r.extents_per_mib for r in rows]
    assert ratios == sorted(ratios, reverse=True) and [r.rnk for r in rows] == list(range(1, len(rows) + 1))
    assert q.run_partition_reorg_candidates(spark, folder).count() <= len(rows)


def test_schema_changes(spark):
    tables = spark.createDataFrame([(1, "a"), (2, "new")], "tabid long, tabname string")
    columns = spark.createDataFrame(
        [(1, 1, "moved", 2, 0), (1, 2, "kept", 2, 0), (1, 3, "typed", 258, 0), (1, 4, "added", 41, 10), (2, 1, "x", 1, 0),
         (1, 5, "twice", 1, 0), (1, 6, "twice", 2, 0)],
        "tabid long, colno int, colname string, coltype int, extended_id int")
    before = spark.createDataFrame(
        [(1, [("kept", 2, 0), ("typed", 2, 0), ("gone", 1, 0), ("moved", 2, 0), (None, 1, 0), ("twice", 2, 0), ("twice", 1, 0)]),
         (3, [("dropped table", 1, 0)])],
        "tabid long, table_columns array<struct<colname: string, coltype: int, extended_id: int>>")
    got = {r.colname: tuple(r)[2:] for r in catalog.table_schema_changes(tables, columns, before).collect()}
    assert got == {"typed": ("a", "retyped", ["2/0"], ["258/0"]), "added": ("a", "added", [], ["41/10"]),
                   "gone": ("a", "dropped", ["1/0"], []), "twice": ("a", "retyped", ["2/0", "1/0"], ["1/0", "2/0"])}
    assert q.run_table_schema_changes(spark, data("sf0.001")).count() > 0
