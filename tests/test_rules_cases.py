"""Rule resolution on small hand-built rows, and its laws over the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from warehouse_ops.plans import rules as R
from warehouse_ops.sources.tables import Indicators

from .conftest import data, plan_text

ROWS = ("row_id long, ncodind long, ncodnivel1 long, ncodnivel2 long, ncodnivel3 long, "
        "ncodnivel4 long, ncodnivel5 long")
RULES = "ncodind long, ncodnivel long, flag string"
INDICATORS = "ncodind long, nombre string, tipo_operacion string, unidad string"


def resolve(spark, rows, rules=(), indicators=()):
    return R.resolve_indicator_rules(spark.createDataFrame(rows, ROWS),
                                     spark.createDataFrame(list(rules), RULES),
                                     spark.createDataFrame(list(indicators), INDICATORS))


def test_empty_rules_label_everything_included(spark):
    out = resolve(spark, [(1, 1, 1, 1, 1, 1, 1), (2, 2, 2, 2, 2, 2, 2), (3, 3, 3, 3, 3, 3, 3)])
    got = out.select(*R.include_flags(), *R.exclude_flags(), "v_Operacion_I", "Resultado").collect()
    assert [tuple(r) for r in got] == [(0,) * 11 + ("S",)] * 3


def test_code_in_two_levels_sets_both_flags_once(spark):
    out = resolve(spark, [(1, 7, 5, 5, 9, None, None)], rules=[(7, 5, "I"), (7, 5, "I")])
    r = out.collect()
    assert len(r) == 1
    assert (r[0]["v_Niv1_I"], r[0]["v_Niv2_I"], r[0]["v_Niv3_I"], r[0]["v_Niv4_I"]) == (1, 1, 0, 0)
    assert r[0]["Resultado"] == "S"


def test_repeated_input_rows_stay_repeated(spark):
    assert resolve(spark, [(1, 7, 1, 2, 3, 4, 5)] * 2, rules=[(7, 3, "E")]).count() == 2


def test_flags_other_than_exact_i_and_e_are_ignored(spark):
    rules = [(7, 1, "i"), (7, 2, "X"), (7, 3, None), (7, 4, " E"), (None, 5, "E"), (7, None, "I")]
    out = resolve(spark, [(1, 7, 1, 2, 3, 4, 5)], rules=rules).collect()[0]
    assert all(out[c] == 0 for c in R.include_flags() + R.exclude_flags())


def test_exclusion_wins_then_inclusion_then_allow_list(spark):
    rows = [(1, 7, 1, 2, 3, 4, 5), (2, 7, 1, 2, 9, 4, 5), (3, 8, 1, 2, 3, 4, 5),
            (4, 9, 1, 2, 3, 4, 5), (5, None, 1, 2, 3, 4, 5)]
    rules = [(7, 3, "E"), (7, 2, "I"), (8, 4, "I")]
    # indicator 9 is an allow-list indicator without a matching rule; ' I' is not 'I'
    indicators = [(7, "a", "I", "u"), (8, "b", " I", "u"), (9, "c", "I", "u")]
    got = {r["row_id"]: r["Resultado"] for r in resolve(spark, rows, rules, indicators).collect()}
    assert got == {1: "N", 2: "S", 3: "S", 4: "N", 5: "S"}


def test_adding_an_exclude_rule_never_turns_n_into_s(spark):
    ind = Indicators.from_folder(spark, data("sf0.001"))
    before = R.resolve_indicator_rules(ind.rows, ind.rules, ind.indicators)
    extra = ind.rules.where(F.col("flag") == "I").limit(50).withColumn("flag", F.lit("E"))
    after = R.resolve_indicator_rules(ind.rows, ind.rules.unionByName(extra), ind.indicators)
    b = before.groupBy("Resultado").count().collect()
    a = {r["Resultado"]: r["count"] for r in after.groupBy("Resultado").count().collect()}
    b = {r["Resultado"]: r["count"] for r in b}
    assert a.get("N", 0) >= b.get("N", 0)
    assert after.count() == ind.rows.count()
    joined = before.select("row_id", "loaded_at", F.col("Resultado").alias("b")).distinct().join(
        after.select("row_id", "loaded_at", F.col("Resultado").alias("a")).distinct(),
        ["row_id", "loaded_at"])
    assert joined.where((F.col("b") == "N") & (F.col("a") == "S")).count() == 0


def test_rule_quarantine_keeps_one_ok_per_copy_group(spark):
    rules = spark.createDataFrame([(1, 2, "I")] * 4 + [(1, 2, "E"), (None, 2, "I"), (1, 3, "x"),
                                                      (1, 3, None)], RULES)
    got = sorted((tuple(r) for r in R.rule_quarantine(rules).collect()), key=str)
    assert got == sorted([(1, 2, "I", "ok")] + [(1, 2, "I", "duplicate")] * 3 +
                         [(1, 2, "E", "ok"), (None, 2, "I", "bad_key"), (1, 3, "x", "bad_flag"),
                          (1, 3, None, "bad_flag")], key=str)


def test_resolution_plan_has_no_python_or_cartesian_product(spark):
    ind = Indicators.from_folder(spark, data("sf0.001"))
    plan = plan_text(R.resolve_indicator_rules(ind.rows, ind.rules, ind.indicators))
    assert "CartesianProduct" not in plan and "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_rules_beyond_the_broadcast_bound_split_a_dominant_indicator(spark):
    ind = Indicators.from_folder(spark, data("odd"))
    want = sorted(map(tuple, R.resolve_indicator_rules(ind.rows, ind.rules, ind.indicators).collect()), key=str)
    got = R.resolve_indicator_rules(ind.rows, ind.rules, ind.indicators, max_broadcast_rows=0)
    assert sorted(map(tuple, got.collect()), key=str) == want

    hot = ind.rows.where("ncodind is not null and ncodnivel1 is not null").first()
    rows = ind.rows.unionByName(spark.range(0, 200_000, 1, 8).select(
        *[F.lit(hot[f.name]).cast(f.dataType).alias(f.name) if f.name != "row_id" else F.col("id").alias("row_id")
          for f in ind.rows.schema]))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        flagged = R.with_level_flags(rows, ind.rules, ["ncodnivel1"], max_broadcast_rows=0)
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)
