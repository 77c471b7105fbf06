"""Indicator rule resolution: include (``I``) and exclude (``E``) rules over a five-level hierarchy.

A realization row carries an indicator code ``ncodind`` and five hierarchy codes
``ncodnivel1`` (top) to ``ncodnivel5`` (bottom). A rule ``(ncodind, ncodnivel, flag)``
matches level K of a row when the row has that indicator and its level-K code equals
``ncodnivel`` (the code, not its position: one code in two level columns sets both
flags). Flags compare exactly, so ``i``, `` E`` or NULL never match, and NULL keys
never match. The label ``Resultado`` is decided in this order:

1. any level has an exclude rule            -> ``N``
2. any level has an include rule            -> ``S``
3. the indicator's operation type is ``I``  -> ``N`` (its rules are an allow-list)
4. otherwise                                -> ``S``

Plan shape: the rule table is reduced to one row per ``(ncodind, ncodnivel)`` with an
include and an exclude bit, so repeated or conflicting rules can never multiply
rows. That reduced table is joined once per level. When its measured row count is
under a bound it is broadcast and the realizations are never shuffled; beyond the
bound the joins shuffle and adaptive execution splits skewed keys (one indicator may
hold a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import any_flag
from ..session import cut_lineage
from ..operators.relational import (DEFAULT_BROADCAST_ROWS, bounded_broadcast,
                                    latest_versions, mark_copies)

LEVELS = ("ncodnivel1", "ncodnivel2", "ncodnivel3", "ncodnivel4", "ncodnivel5")
INCLUDE, EXCLUDE = "I", "E"
ROW_KEY_COLUMNS = ("row_id", "ncodind") + LEVELS


def include_flags(levels=LEVELS) -> list[str]:
    return [f"v_Niv{k}_I" for k in range(1, len(levels) + 1)]


def exclude_flags(levels=LEVELS) -> list[str]:
    return [f"v_Niv{k}_E" for k in range(1, len(levels) + 1)]


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rules with both keys present and a flag exactly ``I`` or ``E``."""
    return rules.where(F.col("ncodind").isNotNull() & F.col("ncodnivel").isNotNull()
                       & F.col("flag").isin(INCLUDE, EXCLUDE))


def rule_bits(rules: DataFrame) -> DataFrame:
    """One row per ``(ncodind, ncodnivel)`` with 0/1 columns ``inc`` and ``exc``."""
    return valid_rules(rules).groupBy("ncodind", "ncodnivel").agg(
        F.max((F.col("flag") == INCLUDE).cast("int")).alias("inc"),
        F.max((F.col("flag") == EXCLUDE).cast("int")).alias("exc"))


def include_mode_ids(indicators: DataFrame) -> DataFrame:
    """Indicator codes whose operation type is exactly ``I``."""
    return indicators.where(F.col("tipo_operacion") == INCLUDE).select("ncodind").distinct()


def _join_level(rows: DataFrame, bits: DataFrame, k: int, level: str) -> DataFrame:
    """Left join of ``bits`` on (ncodind, ``level``), adding the level's two flags."""
    r = bits.alias(f"_r{k}")
    joined = rows.join(r, (rows["ncodind"] == F.col(f"_r{k}.ncodind"))
                       & (rows[level] == F.col(f"_r{k}.ncodnivel")), "left")
    return joined.select(*[rows[c] for c in rows.columns],
                         F.coalesce(F.col(f"_r{k}.inc"), F.lit(0)).alias(f"v_Niv{k}_I"),
                         F.coalesce(F.col(f"_r{k}.exc"), F.lit(0)).alias(f"v_Niv{k}_E"))


def _join_level_flags(rows: DataFrame, bits: DataFrame, levels) -> DataFrame:
    """One left join of ``bits`` per level column; ``rows`` keep one output row each."""
    out = rows
    for k, level in enumerate(levels, 1):
        out = _join_level(out, bits, k, level)
    return out


def with_level_flags(rows: DataFrame, rules: DataFrame, levels=LEVELS,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``rows`` plus ``v_NivK_I`` and ``v_NivK_E`` (0/1) for every level column; rows are kept once each.

    The reduced rules are stored once and joined per level. Up to the bound they are
    broadcast and the rows aren't shuffled; beyond it, adaptive execution can split an indicator
    that holds most rows, because the other side of the join is a plain table.
    """
    bits = bounded_broadcast(cut_lineage(rule_bits(rules), "rule_bits"), max_broadcast_rows)
    return _join_level_flags(rows, bits, levels).select(*rows.columns, *include_flags(levels), *exclude_flags(levels))


def with_include_mode(rows: DataFrame, indicators: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``rows`` plus ``v_Operacion_I``: 1 when the row's indicator has operation type ``I``."""
    modes = bounded_broadcast(include_mode_ids(indicators).withColumn("_op", F.lit(1)),
                              max_broadcast_rows).alias("_m")
    joined = rows.join(modes, rows["ncodind"] == F.col("_m.ncodind"), "left")
    return joined.select(*[rows[c] for c in rows.columns],
                         F.coalesce(F.col("_m._op"), F.lit(0)).alias("v_Operacion_I"))


def resolve_indicator_rules(rows: DataFrame, rules: DataFrame, indicators: DataFrame,
                            levels=LEVELS,
                            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Label every row ``S`` (included) or ``N`` (excluded); the row count is unchanged."""
    flagged = with_include_mode(with_level_flags(rows, rules, levels, max_broadcast_rows),
                                indicators, max_broadcast_rows)
    any_e = any_flag(*[F.col(c) for c in exclude_flags(levels)])
    any_i = any_flag(*[F.col(c) for c in include_flags(levels)])
    resultado = (F.when(any_e, "N").when(any_i, "S")
                 .when(F.col("v_Operacion_I") == 1, "N").otherwise("S"))
    return flagged.withColumn("Resultado", resultado)


def indicator_level_flags(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Row keys and the ten include/exclude level flags."""
    return with_level_flags(rows.select(*ROW_KEY_COLUMNS), rules)


def indicator_include_mode(rows: DataFrame, indicators: DataFrame) -> DataFrame:
    """Each indicator seen in the realizations with ``v_Operacion_I``."""
    seen = rows.where(F.col("ncodind").isNotNull()).select("ncodind").distinct()
    return with_include_mode(seen, indicators)


def indicator_result_summary(rows: DataFrame, rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per indicator (NULL its own group): how many rows each outcome labels."""
    res = resolve_indicator_rules(rows, rules, indicators)
    any_e = any_flag(*[F.col(c) for c in exclude_flags()])
    any_i = any_flag(*[F.col(c) for c in include_flags()])
    op = F.col("v_Operacion_I") == 1

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return res.groupBy("ncodind").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(any_e).alias("excluded"),
        count_if(~any_e & any_i).alias("included"),
        count_if(~any_e & ~any_i & op).alias("not_listed"),
        count_if(~any_e & ~any_i & ~op).alias("by_default"))


def indicator_rule_conflicts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct realizations matched by an include and an exclude rule, with the levels of each."""
    flagged = indicator_level_flags(rows, rules)
    any_e = any_flag(*[F.col(c) for c in exclude_flags()])
    any_i = any_flag(*[F.col(c) for c in include_flags()])
    both = flagged.where(any_i & any_e).distinct()

    def levels_set(flags):
        listed = F.array(*[F.when(F.col(c) == 1, F.lit(k)) for k, c in enumerate(flags, 1)])
        return F.filter(listed, lambda x: x.isNotNull())

    return both.select(*ROW_KEY_COLUMNS, levels_set(include_flags()).alias("include_levels"),
                       levels_set(exclude_flags()).alias("exclude_levels"))


def rule_quarantine(rules: DataFrame) -> DataFrame:
    """Every rule row with one status: ``bad_key``, ``bad_flag``, ``ok`` or ``duplicate``.

    Each group of k identical valid rows yields one ``ok`` and k - 1 ``duplicate``.
    """
    rules = rules.select("ncodind", "ncodnivel", "flag")
    key_ok = F.col("ncodind").isNotNull() & F.col("ncodnivel").isNotNull()
    flag_ok = F.coalesce(F.col("flag").isin(INCLUDE, EXCLUDE), F.lit(False))
    bad = rules.where(~(key_ok & flag_ok)).withColumn(
        "status", F.when(~key_ok, "bad_key").otherwise("bad_flag"))
    good = mark_copies(rules.where(key_ok & flag_ok), "status", "ok", "duplicate")
    return bad.unionByName(good)


def indicator_rows_quarantine(rows: DataFrame, indicators: DataFrame,
                              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every row with a status: ``null_indicator``, ``unknown_indicator`` or ``ok``."""
    known = bounded_broadcast(indicators.select("ncodind").distinct()
                              .withColumn("_known", F.lit(True)), max_broadcast_rows).alias("_k")
    joined = rows.join(known, rows["ncodind"] == F.col("_k.ncodind"), "left")
    status = (F.when(rows["ncodind"].isNull(), "null_indicator")
              .when(F.col("_k._known").isNull(), "unknown_indicator").otherwise("ok"))
    return joined.select(*[rows[c] for c in rows.columns], status.alias("status"))


def indicator_rows_latest(rows: DataFrame) -> DataFrame:
    """The latest arrived version (greatest ``loaded_at``) of every realization id."""
    return latest_versions(rows, "row_id", "loaded_at")


def included_latest(rows: DataFrame, rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Latest version of each realization, labelled, keeping only included (``S``) rows."""
    res = resolve_indicator_rules(indicator_rows_latest(rows), rules, indicators)
    return res.where(F.col("Resultado") == "S")


def indicator_monthly_totals(rows: DataFrame, rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Monthly count and total value of included realizations per indicator."""
    inc = included_latest(rows, rules, indicators)
    return inc.groupBy("ncodind", F.trunc("fecha", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("realizations"),
        F.count("nvalor").alias("valued"),
        F.sum("nvalor").alias("total_value"))


def indicator_hierarchy_rollup(rows: DataFrame, rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Included counts and values over levels 1-3 with subtotals and a grand total.

    ``grouping_level`` 0 groups by all three levels, 1 by the top two, 2 by the top
    one and 3 is the grand total.
    """
    inc = included_latest(rows, rules, indicators)
    rolled = inc.rollup("ncodnivel1", "ncodnivel2", "ncodnivel3").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("realizations"),
        F.sum("nvalor").alias("total_value"))
    level = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1)
             .when(F.col("_g") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("grouping_level"), "ncodnivel1", "ncodnivel2",
                         "ncodnivel3", "realizations", "total_value")


def rule_match_counts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct valid rule with the number of realization rows it matches at any level.

    A rule matches a row once however many of the row's levels carry its code. Rules
    that match nothing are dead weight in the rule table. Each row's distinct
    (indicator, code) pairs are counted first (partial aggregation), then joined to
    the distinct rules, so no rule or row is multiplied.
    """
    pairs = (rows.select("ncodind", F.array_distinct(F.array(*[F.col(c) for c in LEVELS]))
                         .alias("_codes"))
             .select("ncodind", F.explode("_codes").alias("ncodnivel"))
             .where(F.col("ncodind").isNotNull() & F.col("ncodnivel").isNotNull())
             .groupBy("ncodind", "ncodnivel").agg(F.count(F.lit(1)).alias("matched_rows")))
    distinct_rules = valid_rules(rules).select("ncodind", "ncodnivel", "flag").distinct()
    return distinct_rules.join(pairs, ["ncodind", "ncodnivel"], "left").select(
        "ncodind", "ncodnivel", "flag",
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"))


def rule_removal_impact(rows: DataFrame, rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every distinct valid rule with the latest realizations whose label would change without it.

    At most one rule alone decides a realization, so one pass finds it: the only exclude rule that
    matches, if the rest would include the row, or the only include rule of an allow-list.
    ``total_value`` sums the values of these realizations.
    """
    res = resolve_indicator_rules(indicator_rows_latest(rows.select(*ROW_KEY_COLUMNS, "nvalor", "loaded_at")), rules, indicators)

    def only_code(flags):
        """The code of the rules that match, if they all name the same one."""
        codes = [F.when(F.col(f) == 1, F.col(level)) for f, level in zip(flags, LEVELS)]
        return F.when(F.least(*codes) == F.greatest(*codes), F.least(*codes))

    any_e, any_i = (any_flag(*[F.col(c) for c in flags]) for flags in (exclude_flags(), include_flags()))
    allow_list = F.col("v_Operacion_I") == 1
    decided = res.select("ncodind", "nvalor", F.when(any_e & (any_i | ~allow_list), F.struct(
        only_code(exclude_flags()).alias("ncodnivel"), F.lit(EXCLUDE).alias("flag"))).when(~any_e & any_i & allow_list, F.struct(
            only_code(include_flags()).alias("ncodnivel"), F.lit(INCLUDE).alias("flag"))).alias("rule"))
    impact = decided.where("rule.ncodnivel is not null").groupBy("ncodind", "rule.ncodnivel", "rule.flag").agg(
        F.count(F.lit(1)).alias("realizations"), F.sum("nvalor").alias("total_value"))
    keys = ["ncodind", "ncodnivel", "flag"]
    return valid_rules(rules).select(*keys).distinct().join(impact, keys, "left").select(
        *keys, F.coalesce("realizations", F.lit(0)).cast("bigint").alias("realizations"), "total_value")


def rule_table_conflicts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Codes that an indicator both includes and excludes, with the realization rows they touch.

    Exclusion wins on every such row, so the include rule is dead for those rows;
    ``affected_rows`` counts rows carrying the code at any level (each row once).
    """
    both = cut_lineage(rule_bits(rules).where((F.col("inc") == 1) & (F.col("exc") == 1)).select(
        "ncodind", "ncodnivel"), "rule_conflicts")
    counts = rule_match_counts(rows, both.withColumn("flag", F.lit(INCLUDE))).select(
        "ncodind", "ncodnivel", F.col("matched_rows").alias("affected_rows"))
    return both.join(counts, ["ncodind", "ncodnivel"], "left").select(
        "ncodind", "ncodnivel",
        F.coalesce(F.col("affected_rows"), F.lit(0)).cast("bigint").alias("affected_rows"))


def register_rule_functions(spark: SparkSession, rules: DataFrame, indicators: DataFrame,
                            rules_view: str = "rule_lookup_rules",
                            modes_view: str = "rule_lookup_modes") -> None:
    """Register SQL functions ``rule_lookup(ncodind, ncodnivel, flag)`` and ``mode_lookup(ncodind, flag)``.

    Both return 1 when a matching row exists and NULL otherwise. They are SQL
    functions over temporary views, so Catalyst rewrites each call into an aggregated
    join: no Python runs per row and repeated rules cannot repeat rows.
    """
    rules.select("ncodind", "ncodnivel", "flag").createOrReplaceTempView(rules_view)
    indicators.select("ncodind", "tipo_operacion").createOrReplaceTempView(modes_view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION rule_lookup(ind BIGINT, code BIGINT, f STRING)
        RETURNS INT
        RETURN SELECT max(1) FROM {rules_view} r
               WHERE r.ncodind = ind AND r.ncodnivel = code AND r.flag = f""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION mode_lookup(ind BIGINT, f STRING)
        RETURNS INT
        RETURN SELECT max(1) FROM {modes_view} m
               WHERE m.ncodind = ind AND m.tipo_operacion = f""")


def rule_lookup_query(spark: SparkSession, rows: DataFrame, rules: DataFrame,
                      indicators: DataFrame, rows_view: str = "rule_lookup_rows") -> DataFrame:
    """Per-row lookups written as the original per-row SQL calls, over registered functions."""
    register_rule_functions(spark, rules, indicators)
    rows.createOrReplaceTempView(rows_view)
    return spark.sql(f"""
        SELECT row_id,
               rule_lookup(ncodind, ncodnivel1, 'I') AS lvl1_include,
               rule_lookup(ncodind, ncodnivel1, 'E') AS lvl1_exclude,
               mode_lookup(ncodind, 'I') AS op_include
        FROM {rows_view}""")
