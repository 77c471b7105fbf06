"""The five-level hierarchy as a dimension table, elected from the realizations that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import bounded_broadcast, latest_versions
from ..session import cut_lineage
from .rules import LEVELS


def _parents(uses: DataFrame) -> DataFrame:
    """``(level, code, realizations, parent_level, parent)`` of each code; top codes have no parent.

    The parent lies at the nearest higher level that any realization of the code fills, and is
    the code that most of them carry there, the smallest on ties.
    """
    above = F.filter(F.transform("codes", lambda code, k: F.struct((k + 1).alias("parent_level"), code.alias("parent"))),
                     lambda p: p["parent"].isNotNull() & (p["parent_level"] < F.col("level")))
    votes = uses.select("level", "code", "n", F.explode_outer(above).alias("p")).groupBy("level", "code", "p").agg(F.sum("n").alias("n"))
    # ~parent falls as the parent's code grows, so the greatest vote has the smallest code
    best = F.max(F.struct("p.parent_level", "n", F.bitwise_not("p.parent").alias("_parent")))
    elected = votes.groupBy("level", "code").agg(best.alias("b")).select(
        "level", "code", F.col("b.parent_level").alias("parent_level"), F.bitwise_not("b._parent").alias("parent"))
    counts = uses.groupBy("level", "code").agg(F.sum("n").alias("realizations"))
    return elected.join(counts, ["level", "code"])


def hierarchy_dimension(rows: DataFrame) -> DataFrame:
    """One row per level and code, with its path to the top, ``realizations`` and ``strays``.

    Miscoded realizations don't add paths: each code has the parent that most of its
    realizations name, and the parent's own path above that. ``strays`` counts realizations that
    carry another code at a higher level. Levels that ragged branches skip are NULL.
    """
    latest = latest_versions(rows.select("row_id", "loaded_at", *LEVELS), "row_id", "loaded_at")
    # many realizations share their five codes, and all that follows works on the distinct ones
    combined = cut_lineage(latest.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")), "code_paths")
    codes = F.array(*LEVELS)
    uses = combined.select("n", codes.alias("codes"), F.posexplode(codes).alias("level", "code")).where(
        "code is not null").withColumn("level", F.col("level") + 1)
    parents = cut_lineage(_parents(uses), "code_parents")
    ancestors = bounded_broadcast(parents.where(F.col("level") < len(LEVELS)).select(
        F.col("level").alias("up_level"), F.col("code").alias("up"), F.col("parent_level").alias("next_level"),
        F.col("parent").alias("next")))
    paths = parents.select("level", "code", "realizations", F.col("parent_level").alias("up_level"), F.col("parent").alias("up"),
                           *[F.when(F.col("level") == k, F.col("code")).alias(c) for k, c in enumerate(LEVELS, 1)])
    for _ in LEVELS[1:]:
        filled = [F.when(F.col("up_level") == k, F.col("up")).otherwise(F.col(c)).alias(c) for k, c in enumerate(LEVELS, 1)]
        paths = paths.join(ancestors, ["up_level", "up"], "left").select(
            "level", "code", "realizations", F.col("next_level").alias("up_level"), F.col("next").alias("up"), *filled)
    paths = cut_lineage(paths.drop("up_level", "up"), "code_dimension")
    strays = uses.where(F.col("level") > 1).join(
        bounded_broadcast(paths.select("level", "code", F.array(*LEVELS).alias("path"))), ["level", "code"]).where(
        F.exists(F.arrays_zip("codes", "path", F.sequence(F.lit(1), F.lit(len(LEVELS))).alias("at")),
                 lambda x: (x["at"] < F.col("level")) & x["codes"].isNotNull() & ~x["codes"].eqNullSafe(x["path"])))
    strays = strays.groupBy("level", "code").agg(F.sum("n").alias("strays"))
    return paths.join(strays, ["level", "code"], "left").select(
        F.col("level").cast("int"), "code", *LEVELS, "realizations", F.coalesce("strays", F.lit(0)).cast("bigint").alias("strays"))
