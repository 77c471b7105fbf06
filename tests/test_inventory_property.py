"""The inventory against the plain-Python one on random small catalogs.

The catalogs are generated: NULL names and strategies, repeated statistics rows,
partition 0, index partitions under other names and tables missing from systables.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from warehouse_ops.plans import inventory as inv
from warehouse_ops.sources.tables import Catalog

from .conftest import spark_rows
from .plain_inventory import inventory, load

tabids = st.sampled_from([5, 98, 99, 100, 101, 102, 150])
partnums = st.sampled_from([0, 10, 11, 12, 13, 14])
names = st.sampled_from(["a", "b", "ix_1", "ix_2", "ix_1 ", "IX_1", None])
flags = st.sampled_from(["T", "V", "I", "t", None])


@st.composite
def catalogs(draw):
    systables = draw(st.lists(st.tuples(tabids, partnums, st.sampled_from(["T", "V", "S"])),
                              max_size=6, unique_by=lambda r: r[0]))
    syscolumns = draw(st.lists(st.tuples(tabids, st.sampled_from([2, 41, 297]),
                                         st.sampled_from([0, 5, 10, 11])), max_size=6))
    sysindices = draw(st.lists(st.tuples(tabids, names), max_size=6))
    sysfragments = draw(st.lists(st.tuples(tabids, st.sampled_from(["T", "I"]), names,
                                           st.sampled_from([20, 21, 22, 23, 24, 25]),
                                           st.sampled_from(["I", "E", "R", None])),
                                 max_size=6, unique_by=lambda r: r[3]))
    part = st.sampled_from([10, 11, 12, 13, 14, 20, 21, 22, 23, 24, 25])
    systabnames = draw(st.lists(st.tuples(part, st.sampled_from(["db1", "db2"]), names),
                                max_size=10, unique_by=lambda r: r[0]))
    systabinfo = draw(st.lists(st.tuples(part, st.integers(0, 3_000_000_000 // 2),
                                         st.integers(0, 50), st.sampled_from([512, 2048, 16384]),
                                         st.integers(1, 9)), max_size=12))
    spaces = draw(st.lists(st.tuples(part, st.sampled_from(["s1", "s2"])), max_size=8,
                           unique_by=lambda r: r[0]))
    return systables, syscolumns, sysindices, sysfragments, systabnames, systabinfo, spaces


def write_catalog(folder, c):
    systables, syscolumns, sysindices, sysfragments, systabnames, systabinfo, spaces = c
    frames = {
        "systables": pd.DataFrame(systables, columns=["tabid", "partnum", "tabtype"]).astype(
            {"tabid": "int64", "partnum": "int64", "tabtype": "string"}),
        "syscolumns": pd.DataFrame(syscolumns, columns=["tabid", "coltype", "extended_id"]).astype(
            {"tabid": "int64", "coltype": "int32", "extended_id": "int32"}),
        "sysindices": pd.DataFrame(sysindices, columns=["tabid", "idxname"]).astype(
            {"tabid": "int64", "idxname": "string"}),
        "sysfragments": pd.DataFrame(sysfragments, columns=[
            "tabid", "fragtype", "indexname", "partn", "strategy"]).astype(
            {"tabid": "int64", "fragtype": "string", "indexname": "string", "partn": "int64",
             "strategy": "string"}),
        "systabnames": pd.DataFrame(systabnames, columns=["partnum", "dbsname", "tabname"]).astype(
            {"partnum": "int64", "dbsname": "string", "tabname": "string"}),
        "systabinfo": pd.DataFrame(
            [(p, d, d + u, s, e) for p, d, u, s, e in systabinfo],
            columns=["ti_partnum", "ti_npdata", "ti_npused", "ti_pagesize", "ti_nextns"]).astype(
            {"ti_partnum": "int64", "ti_npdata": "int32", "ti_npused": "int32",
             "ti_pagesize": "int32", "ti_nextns": "int32"}),
        "partition_spaces": pd.DataFrame(spaces, columns=["partnum", "dbspace"]).astype(
            {"partnum": "int64", "dbspace": "string"}),
    }
    for name, frame in frames.items():
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(catalogs())
def test_inventory_matches_plain_python_on_random_catalogs(spark, catalog):
    folder = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    write_catalog(folder, catalog)
    got = spark_rows(inv.object_inventory(Catalog.from_folder(spark, folder)))
    assert len(got) == len(set(got)) and set(got) == inventory(load(folder))
