"""Monthly indicator totals as they stood at each past month end.

A realization's version holds until the next one arrives. So its history is a short list of
events: at a month end it enters a total, leaves it, or has its value replaced. The events are
added up per total and month end, and running sums over the month ends give the totals of that
time; no month's state is ever built as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import utc_date
from ..operators.relational import latest_versions
from .rules import LEVELS, resolve_indicator_rules

#: Values enter and leave totals as exact decimals: doubles would leave rounding errors behind.
EXACT_VALUE = "decimal(38, 10)"


def indicator_total_revisions(rows: DataFrame, rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count and total value of included realizations per indicator, month and month end (``as_of``).

    A row for each month end at which the total changed: ``changes`` realizations entered it,
    left it or got a new version since the month end before. Today's rules decide what is included.
    """
    rows = rows.select("row_id", "ncodind", *LEVELS, "fecha", "nvalor", "loaded_at",
                       F.last_day(utc_date("loaded_at")).alias("as_of"))
    # of the versions that arrive within a month, only the last one is seen at its end
    seen = latest_versions(rows, ["row_id", "as_of"], "loaded_at")
    version = F.struct("ncodind", F.trunc("fecha", "month").alias("month"), F.col("nvalor").try_cast(EXACT_VALUE).alias("value"))
    labelled = resolve_indicator_rules(seen, rules, indicators).select(
        "row_id", "as_of", F.when(F.col("Resultado") == "S", version).alias("new"))
    before = F.lag("new").over(Window.partitionBy("row_id").orderBy("as_of"))
    moved = labelled.withColumn("old", before)
    event = lambda side, sign: F.struct(
        F.col(side)["ncodind"].alias("ncodind"), F.col(side)["month"].alias("month"), F.lit(sign).alias("sign"),
        F.col(side)["value"].alias("value"), (F.col("old").isNotNull() & same if sign > 0 else F.lit(False)).alias("replaces"))
    same = F.coalesce(F.col("old")["ncodind"].eqNullSafe(F.col("new")["ncodind"])
                      & F.col("old")["month"].eqNullSafe(F.col("new")["month"]) & F.col("new").isNotNull(), F.lit(False))
    sides = F.filter(F.array(F.when(F.col("old").isNotNull(), event("old", -1)), F.when(F.col("new").isNotNull(), event("new", 1))),
                     lambda e: e.isNotNull())
    events = moved.select("as_of", F.inline(sides))
    valued = F.when(F.col("value").isNotNull(), F.col("sign")).otherwise(0)
    changed = events.groupBy("ncodind", "month", "as_of").agg(
        # a replaced version is one change, though it leaves and enters
        (F.count(F.lit(1)) - F.count_if("replaces")).alias("changes"), F.sum("sign").alias("realizations"),
        F.sum(valued).alias("valued"), F.sum(F.col("sign") * F.coalesce("value", F.lit(0))).alias("total"))
    until = Window.partitionBy("ncodind", "month").orderBy("as_of")
    return changed.select(
        "ncodind", "month", "as_of", "changes", F.sum("realizations").over(until).alias("realizations"),
        F.sum("valued").over(until).alias("valued"), F.sum("total").over(until).cast("double").alias("total_value")).withColumn(
        "total_value", F.when(F.col("valued") > 0, F.col("total_value")))
