"""Load auditing: the run log's drift and level shifts per dataset, and row counts of the input tables."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import utc_date
from ..operators.levels import cut_levels
from ..operators.relational import count_rows

#: A further period must bring the sizes closer to their median by this many times the usual change in all.
SHIFT_PENALTY = 10.0
#: Least usual change of a load's logarithm, so that a steady dataset isn't cut at every small difference.
LEAST_NOISE = 0.01


def run_history_drift(run_log: DataFrame) -> DataFrame:
    """Per dataset (exact spelling): runs, the latest load, its row count and the change from the load before.

    Exact repeated log rows count once. Both the latest and the previous load are
    found with aggregations (a max over structs), never by sorting a dataset's
    history in one task.
    """
    log = run_log.select("dataset", "row_count", "logged_at").distinct()
    per_time = log.groupBy("dataset", "logged_at").agg(F.max("row_count").alias("_c"))
    last = log.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("logged_at").alias("last_logged_at"))
    last_count = per_time.join(last.select("dataset", F.col("last_logged_at").alias("logged_at")),
                               ["dataset", "logged_at"]).select("dataset", F.col("_c").alias("last_count"))
    earlier = (per_time.join(last.select("dataset", "last_logged_at"), "dataset")
               .where(F.col("logged_at") < F.col("last_logged_at"))
               .groupBy("dataset").agg(F.max(F.struct("logged_at", "_c")).alias("_p"))
               .select("dataset", F.col("_p._c").alias("prev_count")))
    return (last.join(last_count, "dataset").join(earlier, "dataset", "left")
            .select("dataset", "runs", "last_logged_at", "last_count", "prev_count",
                    (F.col("last_count") - F.col("prev_count")).alias("delta")))


def _load_periods(days: pd.DataFrame) -> pd.DataFrame:
    """The periods of one dataset from its ``day`` and ``rows``."""
    days = days.sort_values("day", ignore_index=True)
    level = np.log1p(days["rows"].to_numpy(float))
    noise = max(LEAST_NOISE, float(np.median(np.abs(np.diff(level))))) if len(level) > 1 else LEAST_NOISE
    starts = cut_levels((level / noise).tolist(), SHIFT_PENALTY)
    parts = [days.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(days)])]
    return pd.DataFrame({
        "dataset": [p["dataset"].iloc[0] for p in parts], "first_day": [p["day"].iloc[0] for p in parts],
        "last_day": [p["day"].iloc[-1] for p in parts], "period": range(1, len(parts) + 1),
        "load_days": [len(p) for p in parts], "typical_rows": [float(p["rows"].median()) for p in parts]})


def load_level_shifts(run_log: DataFrame) -> DataFrame:
    """Periods of each dataset in which its loads had a steady size; a second period means a shift.

    A day with loads counts with their median size, negative ones as 0 and repeated log rows once.
    Sizes are compared by their logarithm, in units of the dataset's usual change from day to day,
    so ordinary variation makes no period. A dataset has a row per day at most.
    """
    size = F.median(F.greatest("row_count", F.lit(0)))
    days = run_log.select("dataset", "row_count", "logged_at").distinct().groupBy(
        "dataset", utc_date("logged_at").alias("day")).agg(size.alias("rows"))
    return days.groupBy("dataset").applyInPandas(_load_periods, (
        "dataset string, first_day date, last_day date, period int, load_days bigint, typical_rows double"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (repeats counted, empty gives 0)."""
    counts = [count_rows(df).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)
