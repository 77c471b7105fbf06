"""Clustered files, key discovery, level shifts and distributed ranks, each against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from warehouse_ops import queries as q
from warehouse_ops.operators.levels import cut_levels
from warehouse_ops.operators.relational import with_rank
from warehouse_ops.plans import audit, keys
from warehouse_ops.sinks.writers import write_clustered_files
from warehouse_ops.sources.tables import ALL_TABLES, read_table

from .conftest import data, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clustered_files_keep_all_rows_and_let_filters_skip(spark, dataset):
    rows = read_table(spark, data(dataset), "indicator_rows")
    got = spark_rows(q.run_indicator_clustered_files(spark, data(dataset)))
    assert Counter(r[:-1] for r in got) == Counter(spark_rows(rows))
    sizes = Counter(r[-1] for r in got)
    assert len(sizes) == 64 and max(sizes.values()) - min(sizes.values()) <= 1
    for at in (rows.columns.index("ncodind"), rows.columns.index("fecha")):
        held = defaultdict(list)
        for r in got:
            if r[at] is not None:
                held[r[-1]].append(r[at])
        values = {v for listed in held.values() for v in listed}
        read = [sum(sizes[f] for f, own in held.items() if min(own) <= v <= max(own)) for v in values]
        assert sum(read) / len(read) < len(got) / 3


def test_clustered_files_of_few_rows(spark, scratch):
    for n, files in ((5, 5), (0, 1)):
        df = spark.range(n).select("id", F.lit(None).cast("int").alias("empty"))
        assert write_clustered_files(df, f"{scratch}/{n}", ["id", "empty"], 10, 8) == files
        assert spark.read.parquet(f"{scratch}/{n}").count() == n
    assert write_clustered_files(spark.range(100), f"{scratch}/100", ["id"], 30) == 4


def test_ranks_follow_the_order_without_a_single_task(spark):
    df = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(50)).alias("k"), "id").repartition(5)
    ranked = with_rank(df, [F.col("k").desc(), F.col("id")], "rnk")
    want = sorted(((r.k, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert sorted(map(tuple, ranked.collect())) == [(n, *x) for n, x in enumerate(want, 1)]
    assert with_rank(df.limit(0), [F.col("k")], "r").count() == 0


def plain_keys(rows: list[tuple], columns: list[str]) -> set[tuple]:
    once = set(rows)
    for size in range(1, len(columns) + 1):
        found = {s for s in combinations(range(len(columns)), size) if len({tuple(r[k] for k in s) for r in once}) == len(once)}
        if found:
            return {(tuple(columns[k] for k in s), any(r[k] is None for r in once for k in s), len(rows) - len(once)) for s in found}
    return set()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_smallest_keys_equal_trying_all_sets(spark, dataset):
    tables = {t: read_table(spark, data(dataset), t) for t in ALL_TABLES if t != "indicator_rows" or dataset == "sf0.001"}
    rng = random.Random(5)
    made = [(rng.randint(0, 9), rng.choice([None, "a", "A", "b "]), rng.randint(0, 5), rng.choice([None, 1.0])) for _ in range(60)]
    tables |= {"made": spark.createDataFrame(made, "a int, b string, c int, d double"), "none": spark.createDataFrame([], "x int, y int"),
               "one": spark.createDataFrame([(1, None)] * 3, "x int, y int")}
    got = Counter((r.table_name, tuple(r.key_columns), r.has_nulls, r.repeated_rows) for r in keys.smallest_keys(tables).collect())
    assert got == Counter((t, *key) for t, df in tables.items() for key in plain_keys([tuple(r) for r in df.collect()], df.columns))


def test_keys_are_the_same_however_few_rows_are_tried_first(spark, monkeypatch):
    rng = random.Random(7)
    made = [(rng.randint(0, 40), rng.choice([None, 0.0, -0.0, 1.5]), rng.choice([None, "", "a", "A"]), rng.randint(0, 60)) for _ in range(400)]
    table = spark.createDataFrame(made + made[:30], "a int, b double, c string, d int").repartition(8)
    want = {("made", *key) for key in plain_keys(made + made[:30], table.columns)}
    for tried in (20, 150, 100_000):
        monkeypatch.setattr(keys, "TRIAL_ROWS", tried)
        assert {(r[0], tuple(r[1]), r[2], r[3]) for r in keys.smallest_keys({"made": table}).collect()} == want
    # all rows were tried, so they need not be grouped again
    monkeypatch.setattr(keys, "_identifies", lambda rows, columns: pytest.fail("grouped twice"))
    assert keys.smallest_keys({"made": table}).count() == len(want)


def test_rows_tried_first_come_from_few_files(spark, scratch, monkeypatch):
    spark.range(4000).repartition(8, "id").write.parquet(scratch + "/rows")
    rows = spark.read.parquet(scratch + "/rows")
    files = {r.id: r.file for r in rows.select("id", F.input_file_name().alias("file")).collect()}
    monkeypatch.setattr(keys, "TRIAL_ROWS", 100)
    tried = [r.id for r in keys._trial_rows(rows, 4000).collect()]
    assert 20 < len(tried) < 200 and len({files[k] for k in tried}) == 1


def spread(values):
    middle = statistics.median(values)
    return sum(abs(v - middle) for v in values)


def cost(values, starts, penalty):
    return sum(spread(values[a:b]) + penalty for a, b in zip(starts, [*starts[1:], len(values)]))


def test_levels_are_cut_at_the_least_cost():
    rng = random.Random(2)
    for n in range(1, 10):
        for _ in range(30):
            values = [rng.choice([0, 0, 1, 5, 5.5]) + rng.random() for _ in range(n)]
            best = min(cost(values, (0, *c), 1.5) for k in range(n) for c in combinations(range(1, n), k))
            assert math.isclose(cost(values, cut_levels(values, 1.5), 1.5), best, abs_tol=1e-9)
    assert cut_levels([], 1.0) == []


def test_planted_load_shifts_are_found_and_steady_series_are_not(spark):
    """The loads are made up for the test."""
    rng, rows = random.Random(4), []
    day = lambda k, hour=3: dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=k + k // 5)
    for k in range(120):
        noisy = lambda level: int(level * math.exp(rng.gauss(0, 0.1)))
        rows += [("steady", noisy(1000), day(k)), ("shifted", noisy(1000 if k < 70 else 4000), day(k)), ("constant", 7, day(k)),
                 ("emptied", 0 if 40 <= k < 60 else noisy(500), day(k)), ("odd day", 9 if k == 50 else noisy(800), day(k))]
    rows += rows[:50] + [("once", -4, day(0)), ("twice a day", 10, day(0)), ("twice a day", 20, day(0, 9))]
    got = defaultdict(list)
    for r in audit.load_level_shifts(spark.createDataFrame(rows, "dataset string, row_count long, logged_at timestamp")).orderBy("period").collect():
        got[r.dataset].append(r)
    assert {k: [p.load_days for p in v] for k, v in got.items()} == {
        "steady": [120], "shifted": [70, 50], "constant": [120], "emptied": [40, 20, 60], "odd day": [50, 1, 69],
        "once": [1], "twice a day": [1]}
    assert got["shifted"][1].first_day == day(70).date() and got["emptied"][1].typical_rows == 0
    assert got["once"][0].typical_rows == 0 and got["twice a day"][0].typical_rows == 15
