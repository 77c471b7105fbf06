"""The inventory and its reports against the plain-Python inventory."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from warehouse_ops import queries as q

from .conftest import data, spark_rows
from .plain_inventory import inventory, load

NAME, TABLE, SPACE, PART, DATABASE, KIND, KIB, EXTENTS, BLOB = range(9)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request):
    cat = load(data(request.param))
    return data(request.param), cat, inventory(cat)


def test_whole_inventory_and_each_kind(spark, stored):
    folder, _, rows = stored
    assert Counter(spark_rows(q.run_object_inventory(spark, folder))) == Counter(rows) and rows
    for job, kind, blob in [
            (q.run_inventory_tables_plain, "T", "N"), (q.run_inventory_tables_lob, "T", "S"),
            (q.run_inventory_fragments_plain, "TF", "N"), (q.run_inventory_fragments_lob, "TF", "S"),
            (q.run_inventory_indexes_detached, "I", "N"), (q.run_inventory_indexes_fragmented, "IF", "N"),
            (q.run_inventory_indexes_attached, "IA", "N"), (q.run_inventory_unfragmented, "T", "NS")]:
        assert set(spark_rows(job(spark, folder))) == {r for r in rows if r[KIND] == kind and r[BLOB] in blob}


def test_totals(spark, stored):
    folder, cat, rows = stored
    owners = {t["tabid"]: t["owner"] for t in cat["systables"]}
    for job, key in ((q.run_inventory_by_database, lambda r: r[DATABASE]), (q.run_inventory_by_dbspace, lambda r: r[SPACE])):
        groups = defaultdict(list)
        for r in rows:
            groups[key(r), r[KIND]].append(r)
        assert set(spark_rows(job(spark, folder))) == {
            (*k, len(g), sum(r[KIB] for r in g), sum(r[EXTENTS] for r in g)) for k, g in groups.items()}
    groups = defaultdict(list)
    for r in rows:
        groups[owners.get(r[TABLE]), r[KIND]].append(r[KIB])
    assert set(spark_rows(q.run_storage_by_owner(spark, folder))) == {(*k, len(g), sum(g)) for k, g in groups.items()}
    tables = defaultdict(list)
    for r in rows:
        tables[r[TABLE]].append(r)
    want = {(t, d := sum(r[KIB] for r in g if r[KIND][0] == "T"), i := sum(r[KIB] for r in g if r[KIND][0] == "I"),
             d + i, len({r[PART] for r in g})) for t, g in tables.items()}
    assert set(spark_rows(q.run_table_storage_totals(spark, folder))) == want


def test_ranked_extracts(spark, stored):
    folder, _, rows = stored
    for job, n, column in ((q.run_inventory_preview, 20, KIB), (q.run_largest_objects_top100, 100, KIB),
                           (q.run_most_extents_top100, 100, EXTENTS)):
        df = job(spark, folder)
        rank = "pos" if "pos" in df.columns else "rnk"
        got = sorted(df.collect(), key=lambda r: r[rank])
        assert [r[rank] for r in got] == list(range(1, min(n, len(rows)) + 1))
        values = [tuple(v for k, v in r.asDict().items() if k != rank)[column] for r in got]
        assert values == sorted((r[column] for r in rows), reverse=True)[:n]
        assert {tuple(v for k, v in r.asDict().items() if k != rank) for r in got} <= rows
