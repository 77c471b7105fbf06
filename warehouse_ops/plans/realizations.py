"""Analytics over indicator realizations: arrival lateness, approximate distinct codes and
quantiles, hierarchy consistency and robust value outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.order_stats import group_medians
from ..operators.relational import bounded_broadcast, latest_versions
from ..session import cut_lineage
from .rules import LEVELS

MICROS_PER_DAY = 86_400_000_000
# Approximate distinct counts below this estimate are replaced by exact counts. With
# rsd 0.01 the sketch has 2**14 registers and, below its linear-counting threshold,
# estimates m * ln(m / empty_registers); n < 100 distinct values leave at least
# m - n registers empty, so the estimate is at most about 100.3 and always recounted.
EXACT_BELOW_ESTIMATE = 200
# Robust z-score: |x - median| / (1.4826 * MAD); 1.4826 makes MAD estimate a normal sigma.
MAD_SCALE = 1.4826
OUTLIER_SCORE = 3.5


def delay_days() -> F.Column:
    """Whole days from ``fecha`` at midnight UTC to ``loaded_at``, rounded down (exact, 64-bit)."""
    micros = f"(unix_micros(loaded_at) - CAST(unix_date(fecha) AS BIGINT) * {MICROS_PER_DAY})"
    # micros - pmod(micros, d) is an exact multiple of d, so div rounds toward minus infinity
    return F.expr(f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}")


def arrival_lateness_by_month(rows: DataFrame) -> DataFrame:
    """Per month of ``fecha``: rows arriving within 2 days, within 30 days, later, and the worst delay."""
    d = delay_days()
    with_delay = rows.select(F.trunc("fecha", "month").alias("month"), d.alias("_d"))

    def count_if(cond):
        return F.count_if(cond).cast("bigint")

    return with_delay.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("_d") < 2).alias("within_2_days"),
        count_if((F.col("_d") >= 2) & (F.col("_d") < 30)).alias("within_30_days"),
        count_if(F.col("_d") >= 30).alias("later"),
        F.max("_d").alias("max_delay_days"))


def approx_codes_per_indicator(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct lowest-level codes per indicator, exact for small counts.

    A HyperLogLog++ sketch per indicator (partial aggregation) estimates the distinct
    count; indicators whose estimate is below ``EXACT_BELOW_ESTIMATE`` are recounted
    exactly from their distinct (indicator, code) pairs.
    """
    known = rows.where(F.col("ncodind").isNotNull())
    # one row per indicator, stored so that the size check and the joins don't aggregate again
    est = cut_lineage(known.groupBy("ncodind").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("ncodnivel5", rsd).alias("_est")), "code_estimates")
    small = bounded_broadcast(est.where(F.col("_est") < EXACT_BELOW_ESTIMATE).select("ncodind"))
    exact = (known.where(F.col("ncodnivel5").isNotNull()).join(small, "ncodind", "left_semi")
             .select("ncodind", "ncodnivel5").distinct()
             .groupBy("ncodind").agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, "ncodind", "left").select(
        "ncodind", "exact_rows",
        F.when(F.col("_est") < EXACT_BELOW_ESTIMATE, F.coalesce(F.col("_exact"), F.lit(0)))
        .otherwise(F.col("_est")).cast("bigint").alias("approx_codes"))


def _latest_valued(rows: DataFrame) -> DataFrame:
    return latest_versions(rows, "row_id", "loaded_at").where(
        F.col("ncodind").isNotNull() & F.col("nvalor").isNotNull())


def approx_value_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the latest values per indicator (rank error below 1/accuracy)."""
    q = F.percentile_approx("nvalor", [0.5, 0.9, 0.99], accuracy)
    return _latest_valued(rows).groupBy("ncodind").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ncodind", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def _parent_links(rows: DataFrame, levels=LEVELS) -> DataFrame:
    """Distinct ``(level, code, parent)`` of all levels, from one scan; the top level has no parent."""
    links = F.array(*[F.struct(F.lit(k + 1).alias("level"), F.col(code).alias("code"),
                               (F.col(levels[k - 1]) if k else F.lit(None).cast("long")).alias("parent"))
                      for k, code in enumerate(levels)])
    return rows.select(F.inline(links)).where(F.col("code").isNotNull()).distinct()


def hierarchy_multi_parent(rows: DataFrame) -> DataFrame:
    """Codes of levels 2-5 that appear under two or more distinct parent codes."""
    return (_parent_links(rows).where(F.col("parent").isNotNull()).groupBy("level", "code")
            .agg(F.count(F.lit(1)).alias("parents"),
                 F.sort_array(F.collect_list("parent")).alias("parent_codes"))
            .where(F.col("parents") >= 2)
            .select(F.col("level").cast("int"), "code", "parents", "parent_codes"))


def hierarchy_components(rows: DataFrame, levels=LEVELS) -> DataFrame:
    """Every (level, code) node with the smallest node of its connected sub-hierarchy.

    The realizations are read once; everything after works on their distinct links.
    """
    links = cut_lineage(_parent_links(rows, levels), "hierarchy_links")
    node = F.struct(F.col("level").cast("int").alias("level"), "code")
    above = F.struct((F.col("level") - 1).cast("int").alias("level"), F.col("parent").alias("code"))
    edges = links.where(F.col("parent").isNotNull()).select(above.alias("a"), node.alias("b"))
    comp = connected_components(links.select(node.alias("node")).distinct(), edges)
    return comp.select("node.level", "node.code", F.col("component.level").alias("comp_level"),
                       F.col("component.code").alias("comp_code"))


def indicator_value_outliers(rows: DataFrame) -> DataFrame:
    """Latest realizations whose robust score |x - median| / (1.4826 MAD) exceeds 3.5.

    Medians are exact (mean of the two middle values for an even count) and computed
    without gathering any indicator's values in one task.
    """
    # every median pass reads the latest versions, so they are materialized once
    latest = cut_lineage(_latest_valued(rows).select("row_id", "ncodind", "nvalor"), "outliers")
    # one row per indicator, stored so that size checks and joins don't compute it again
    med = cut_lineage(group_medians(latest, "ncodind", "nvalor").select(
        "ncodind", F.col("median").alias("median_value")), "medians")
    dev = latest.join(bounded_broadcast(med), "ncodind").withColumn(
        "_dev", F.abs(F.col("nvalor") - F.col("median_value")))
    mad = cut_lineage(group_medians(dev, "ncodind", "_dev").select(
        "ncodind", F.col("median").alias("_mad")), "deviations")
    scored = (dev.join(bounded_broadcast(mad), "ncodind").where(F.col("_mad") > 0)
              .withColumn("score", F.col("_dev") / (F.lit(MAD_SCALE) * F.col("_mad"))))
    return scored.where(F.col("score") > OUTLIER_SCORE).select(
        "row_id", "ncodind", "nvalor", "median_value", "score")
