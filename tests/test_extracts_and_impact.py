"""Growth between catalog extracts and the impact of single rules, against plain Python."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from dataclasses import replace

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from warehouse_ops import queries as q
from warehouse_ops.plans import extracts, rules as R
from warehouse_ops.plans.inventory import INVENTORY_COLUMNS
from warehouse_ops.sources.tables import Catalog, read_table

from .conftest import data, norm, spark_rows
from .plain_inventory import inventory, load
from .test_inventory_property import catalogs, write_catalog
from .test_rules_cases import INDICATORS, RULES
from .test_rules_property import brute_force


def previous_catalog(folder: str) -> dict[str, list[dict]]:
    """The earlier extract as the tables of a current one."""
    rows = lambda name: duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchdf().astype(object).where(
        lambda d: d.notna(), None).to_dict("records")
    tables = rows("prev_systables")
    return {
        "systables": tables, "sysfragments": rows("prev_sysfragments"), "partitions": rows("prev_partitions"),
        "syscolumns": [c | {"tabid": t["tabid"]} for t in tables for c in t["table_columns"]],
        "sysindices": [{"tabid": t["tabid"], "idxname": i} for t in tables for i in t["index_names"]]}


def object_sizes(cat: dict[str, list[dict]]) -> dict[tuple, list[int]]:
    once = {}
    for name, tabid, space, part, db, tipo, kib, extents, blob in inventory(cat):
        key = (name, tabid, space, part, db, tipo, blob)
        once[key] = max(once.get(key, (-1, -1)), (kib, extents))
    sizes = defaultdict(lambda: [0, 0])
    for (name, tabid, _, _, db, tipo, _), (kib, extents) in once.items():
        own = sizes[db, tabid, "table" if tipo in ("T", "TF") else "index", name]
        own[0] += kib
        own[1] += extents
    return sizes


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_inventory_growth_matches_plain_python(spark, dataset):
    folder = data(dataset)
    before, now = object_sizes(previous_catalog(folder)), object_sizes(load(folder))
    first, last = duckdb.sql(f"SELECT min(epoch_us(extracted_at)), max(epoch_us(extracted_at)) "
                             f"FROM read_parquet('{folder}/catalog_extracts.parquet')").fetchall()[0]
    days = (last - first) / 86_400_000_000
    want = Counter()
    for key in before.keys() | now.keys():
        (kib0, ext0), (kib1, ext1) = before.get(key, (None, None)), now.get(key, (None, None))
        change = (kib1 or 0) - (kib0 or 0)
        want[key + (kib0, kib1, change, ext0, ext1, (ext1 or 0) - (ext0 or 0), norm(change / days))] += 1
    assert Counter(spark_rows(q.run_inventory_growth_between_extracts(spark, folder))) == want


def test_swapping_the_extracts_negates_every_change(spark):
    folder = data("sf0.001")
    before, now = Catalog.from_previous(spark, folder), Catalog.from_folder(spark, folder)
    times = read_table(spark, folder, "catalog_extracts")
    sizes = lambda df, sign: Counter((*r[:4], sign * r.kib_change, sign * r.extents_change) for r in df.collect())
    assert sizes(extracts.inventory_growth(before, now, times), 1) == sizes(extracts.inventory_growth(now, before, times), -1)
    one_time = extracts.inventory_growth(before, now, times.limit(1))
    assert one_time.where("kib_per_day is not null").count() == 0


def test_rule_impact_equals_deleting_each_rule(spark):
    rng = random.Random(11)
    code = lambda: rng.choice([None, 1, 2, 3, 4, 5])
    rows = [(k, rng.choice([None, 1, 2, 3]), *(code() for _ in range(5))) for k in range(150)]
    rules = [(rng.choice([None, 1, 2, 3]), code(), rng.choice(["I", "E", "i", None])) for _ in range(14)]
    rules += rules[:3]
    indicators = [(1, "n", "I", "u"), (2, "n", "E", "u"), (3, "n", " I", "u")]
    schema = "row_id long, ncodind long, " + ", ".join(f"{c} long" for c in R.LEVELS) + ", nvalor double, loaded_at int"
    values = {r[0]: rng.choice([None, 1.5, 2.0]) for r in rows}
    versions = [(*r, values[r[0]], 2) for r in rows] + [(r[0], 1, 1, 1, 1, 1, 1, 99.0, 1) for r in rows[:40]]
    got = R.rule_removal_impact(spark.createDataFrame(versions, schema), spark.createDataFrame(rules, RULES),
                                spark.createDataFrame(indicators, INDICATORS))
    want = Counter()
    full = {r[0]: r[-1] for r in brute_force(rows, rules, indicators)}
    for rule in {r for r in rules if None not in r and r[2] in ("I", "E")}:
        without = brute_force(rows, [r for r in rules if r != rule], indicators)
        turned = [r[0] for r in without if r[-1] != full[r[0]]]
        known = [values[k] for k in turned if values[k] is not None]
        want[(*rule, len(turned), sum(known) if known else None)] += 1
    assert Counter(map(tuple, got.collect())) == want and sum(n for *_, n, _ in want) > 5


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(catalogs(), catalogs(), st.sets(st.integers(0, 6), min_size=1, max_size=3))
def test_refreshed_inventory_equals_a_full_rebuild(spark, old, new, changed):
    """Some of the seven catalog tables change, whatever their rows were."""
    root = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    folders = [f"{root}/{k}" for k in range(2)]
    for folder, tables in zip(folders, (old, [new[k] if k in changed else old[k] for k in range(7)])):
        os.mkdir(folder)
        write_catalog(folder, tables)
    before, now = (Catalog.from_folder(spark, f) for f in folders)
    extracts.store_inventory(before, f"{root}/target")
    stored = lambda: Counter(spark_rows(extracts.stored_inventory(spark, f"{root}/target").select(*INVENTORY_COLUMNS)))
    was = stored()
    changes = spark_rows(extracts.refresh_inventory(spark, before, now, f"{root}/target"))
    rebuilt = Counter(inventory(load(folders[1])))
    assert stored() == rebuilt and was == Counter(inventory(load(folders[0])))
    assert Counter(changes) == Counter([("delete", *r) for r in was - rebuilt] + [("insert", *r) for r in rebuilt - was])
    assert extracts.refresh_inventory(spark, before, now, f"{root}/target").count() == 0 and stored() == rebuilt


def test_refresh_computes_only_affected_tables(spark):
    folder = data("sf0.001")
    now = Catalog.from_folder(spark, folder)
    one = now.systabinfo.orderBy("ti_partnum").first()["ti_partnum"]
    before = replace(now, systabinfo=now.systabinfo.withColumn(
        "ti_nextns", F.when(F.col("ti_partnum") == one, F.col("ti_nextns") + 1).otherwise(F.col("ti_nextns"))))
    assert extracts.affected_tables(now, now).count() == 0
    assert extracts.affected_tables(before, now).count() <= 1
