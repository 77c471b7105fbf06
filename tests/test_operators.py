"""Operators against brute-force versions on small hand-built rows."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from warehouse_ops.operators import order_stats
from warehouse_ops.operators.components import connected_components
from warehouse_ops.operators.order_stats import group_medians
from warehouse_ops.operators.relational import (anti_join_not_in, bounded_broadcast,
                                                latest_versions, mark_copies, ranked_top)
from warehouse_ops.plans import realizations as RZ
from warehouse_ops.sources.tables import read_table

from .conftest import data, plan_text


def test_mark_copies_generates_every_copy_in_chunks(spark):
    rows = [("a", 1)] * 11 + [("b", None)] * 2 + [("c", 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = Counter(tuple(r) for r in mark_copies(df, "status", "ok", "dup", chunk_rows=3).collect())
    assert got == Counter({("a", 1, "ok"): 1, ("a", 1, "dup"): 10, ("b", None, "ok"): 1,
                           ("b", None, "dup"): 1, ("c", 3, "ok"): 1})


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, None), (4, None), (4, "z")],
                                 "k int, v string")
    right = spark.createDataFrame([(1, "x"), (2, None), (4, "q")], "k int, w string")
    got = sorted(map(tuple, anti_join_not_in(left, right, "k", "v", "w").collect()), key=str)
    # key 2 lists a NULL (drops everything); key 3 lists nothing (keeps even NULL);
    # key 4 lists 'q' (drops the NULL value, keeps 'z')
    assert got == sorted([(1, "y"), (3, None), (4, "z")], key=str)


def test_latest_versions_keeps_the_newest_row_once(spark):
    df = spark.createDataFrame([(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, None),
                                (None, 1, "a"), (None, 2, "b")], "k int, t int, v string")
    got = sorted(map(tuple, latest_versions(df, "k", "t").collect()), key=str)
    assert got == sorted([(1, 20, "new"), (2, 5, None), (None, 2, "b")], key=str)


def test_ranked_top_orders_and_numbers(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "a int, b int")
    got = ranked_top(df, [F.col("b").desc(), F.col("a").asc()], 4, "rnk").collect()
    assert [tuple(r) for r in got] == [(1, 2, 2), (2, 5, 2), (3, 8, 2), (4, 11, 2)]


def test_bounded_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000).withColumnRenamed("id", "x")
    assert "BroadcastExchange" in plan_text(big.join(bounded_broadcast(small, 100),
                                                     big.x == small.id))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(big.join(bounded_broadcast(small, 5), big.x == small.id))
        assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_group_medians_match_statistics_median_with_a_dominant_group(spark):
    rng = random.Random(7)
    rows = [(1, round(rng.uniform(-50, 50), 2)) for _ in range(3000)]
    rows += [(g, round(rng.uniform(0, 10), 2)) for g in range(2, 40) for _ in range(rng.randint(1, 6))]
    rows += [(41, None), (41, 4.0)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(7)
    got = {r["g"]: (r["n"], r["median"]) for r in group_medians(df, "g", "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        want[g] = (len(vals), statistics.median(vals))
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0] and abs(got[g][1] - want[g][1]) < 1e-9


def test_medians_share_a_dominant_group_among_tasks(spark):
    df = spark.range(40_000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(0).alias("g"),
                                    F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double").alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions aren't merged
    try:
        sizes = []
        stored = order_stats.cut_lineage
        order_stats.cut_lineage = lambda rows, label: sizes.append(stored(rows, label)) or sizes[-1]
        got = {r.g: r.median for r in group_medians(df, "g", "v").collect()}
    finally:
        order_stats.cut_lineage = stored
        spark.conf.unset("spark.sql.adaptive.enabled")
    ranges = [r["count"] for r in sizes[0].where("g = 0").groupBy("_range").count().collect()]
    assert len(ranges) == 8 and max(ranges) < 10_000
    values = defaultdict(list)
    for r in df.collect():
        values[r.g].append(r.v)
    assert got == {g: statistics.median(v) for g, v in values.items()}


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(200))
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(5, 5)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node long")
    edf = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(ndf, edf).collect()}
    assert got == _union_find_components(edges, nodes)


def test_hierarchy_components_with_codes_outside_the_packed_range(spark):
    schema = ("row_id long, ncodind long, ncodnivel1 long, ncodnivel2 long, ncodnivel3 long, "
              "ncodnivel4 long, ncodnivel5 long")
    rows = spark.createDataFrame([(1, 1, -5, 2, 3, None, None), (2, 1, 7, 2, 4, 9, 1 << 62),
                                  (3, 1, 8, 6, 3, None, None), (4, 1, 9, 10, 11, None, 12)], schema)
    got = {(r["level"], r["code"]): (r["comp_level"], r["comp_code"])
           for r in RZ.hierarchy_components(rows).collect()}
    first = (1, -5)
    assert got[(1, 7)] == first and got[(5, 1 << 62)] == first and got[(1, 8)] == first
    assert got[(1, 9)] == (1, 9) and got[(5, 12)] == (5, 12)


def test_hierarchy_components_match_union_find(spark):
    rows = read_table(spark, data("sf0.001"), "indicator_rows").collect()
    levels = ["ncodnivel1", "ncodnivel2", "ncodnivel3", "ncodnivel4", "ncodnivel5"]
    nodes, edges = set(), []
    for r in rows:
        for k in range(5):
            if r[levels[k]] is not None:
                nodes.add((k + 1, r[levels[k]]))
            if k < 4 and r[levels[k]] is not None and r[levels[k + 1]] is not None:
                edges.append(((k + 1, r[levels[k]]), (k + 2, r[levels[k + 1]])))
    want = _union_find_components(edges, nodes)
    got = RZ.hierarchy_components(read_table(spark, data("sf0.001"), "indicator_rows")).collect()
    assert {(r["level"], r["code"]): (r["comp_level"], r["comp_code"]) for r in got} == want


def test_approx_codes_are_exact_when_small_and_close_otherwise(spark):
    rows = read_table(spark, data("sf0.01"), "indicator_rows")
    exact = {r["ncodind"]: (r["n"], r["d"]) for r in rows.where(F.col("ncodind").isNotNull())
             .groupBy("ncodind").agg(F.count(F.lit(1)).alias("n"),
                                     F.countDistinct("ncodnivel5").alias("d")).collect()}
    got = {r["ncodind"]: (r["exact_rows"], r["approx_codes"])
           for r in RZ.approx_codes_per_indicator(rows).collect()}
    assert got.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        if d < 100:
            assert got[k][1] == d
        else:
            assert abs(got[k][1] - d) <= 0.05 * d


def test_approx_value_quantiles_within_one_percent_of_rank(spark):
    rows = read_table(spark, data("sf0.01"), "indicator_rows")
    latest = latest_versions(rows, "row_id", "loaded_at").where(
        F.col("ncodind").isNotNull() & F.col("nvalor").isNotNull())
    values = {}
    for r in latest.select("ncodind", "nvalor").collect():
        values.setdefault(r[0], []).append(r[1])
    import math
    for r in RZ.approx_value_quantiles(rows).collect():
        vals = sorted(values[r["ncodind"]])
        n = len(vals)
        assert r["n"] == n
        tol = math.ceil(0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= tol


def test_object_size_quantiles_within_one_percent_of_rank(spark):
    import math
    from warehouse_ops.plans import inventory as inv
    from warehouse_ops.sources.tables import Catalog
    cat = Catalog.from_folder(spark, data("sf0.01"))
    sizes = {}
    for r in inv.object_inventory(cat).select("tipo", "spcused").collect():
        sizes.setdefault(r[0], [])
        if r[1] is not None:
            sizes[r[0]].append(r[1])
    got = {r["tipo"]: r for r in inv.approx_object_size_quantiles(cat).collect()}
    assert got.keys() == sizes.keys()
    for tipo, vals in sizes.items():
        vals.sort()
        n = len(vals)
        assert got[tipo]["objects"] == n
        for q, col in ((0.5, "p50_kib"), (0.9, "p90_kib"), (0.99, "p99_kib")):
            value = got[tipo][col]
            if n == 0:
                assert value is None
                continue
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(x - math.ceil(q * n)) for x in ranks) <= math.ceil(0.01 * n)


def test_group_medians_with_one_value_holding_most_rows(spark):
    df = spark.range(60_000).selectExpr("'big' g", "case when id < 50000 then 7.5 else id / 100 end v").union(
        spark.createDataFrame([("two", 1.0), ("two", 4.0), ("none", None)], "g string, v double"))
    got = {r["g"]: (r["n"], r["median"]) for r in group_medians(df, "g", "v").collect()}
    assert got == {"big": (60_000, 7.5), "two": (2, 2.5)}


def test_latest_versions_scan_and_shuffle_once(spark):
    rows = spark.read.parquet(data("sf0.001") + "/indicator_rows.parquet")
    plan = plan_text(latest_versions(rows, "row_id", "loaded_at"))
    assert plan.count("Scan parquet") == 2 and plan.count("Arguments: hashpartitioning") == 1  # tree and details


def test_work_folders_need_a_shared_folder_on_a_cluster():
    from types import SimpleNamespace

    from warehouse_ops.session import shared_folder

    def session(master, checkpoint=None):
        conf = {"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": "/w/"}
        return SimpleNamespace(conf=SimpleNamespace(get=lambda k, d=None: conf[k]),
                               sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))

    assert shared_folder(session("local[4]")) == "/w"
    assert shared_folder(session("yarn", "hdfs://x/y/")) == "hdfs://x/y"
    with pytest.raises(ValueError):
        shared_folder(session("yarn"))
