"""Find the keys of tables that declare none: the smallest column sets that tell all rows apart."""

from __future__ import annotations

from itertools import combinations
from math import ceil, prod

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..session import cut_lineage

#: A column set's distinct values are sketched in ``2 ** SKETCH_BITS`` registers, which gives the relative error. The
#: estimate is taken to be up to so many errors off.
SKETCH_BITS, SKETCH_ERROR, ERRORS = 12, 0.02, 5
#: About so many rows rule out most column sets: two that agree in a set prove that it identifies nothing.
TRIAL_ROWS = 100_000
#: Column sets sketched, and column sets grouped, in one pass over those rows.
SKETCHES_PER_PASS, SETS_PER_PASS = 64, 4


def _store_distinct(table: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The distinct rows of ``table``, stored, with their number under ``rows`` and each column's NULLs under ``nulls <column>``.

    Both are counted while the rows are written, so no further pass reads them.
    """
    rows, seen = table.distinct(), Observation()
    nulls = [F.count_if(F.col(c).isNull()).alias(f"nulls {c}") for c in rows.columns]
    return cut_lineage(rows.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls), "distinct_rows"), seen.get


def _trial_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """About ``TRIAL_ROWS`` of the ``n_rows`` stored ``rows``, or all if there are no more.

    They come from as few files as hold so many, since ``distinct`` deals rows to files by a hash of all columns.
    """
    if n_rows <= TRIAL_ROWS:
        return rows
    names = [path.rsplit("/", 1)[-1] for path in rows.inputFiles()]
    some = names[:ceil(len(names) * TRIAL_ROWS / n_rows)]
    one_in = n_rows * len(some) // (len(names) * TRIAL_ROWS) + 1
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(one_in)) == 0
    return cut_lineage(rows.where(F.col("_metadata.file_name").isin(some) & part), "trial_rows")


def _key(columns: tuple[str, ...]) -> Column:
    """A hash of a row's values in ``columns`` that takes NULL as a value of its own position."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def _most_values(trial: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], float]:
    """How many distinct values each of the ``sets`` has in ``trial`` at most, by an estimate."""
    most = {}
    for at in range(0, len(sets), SKETCHES_PER_PASS):
        some = sets[at:at + SKETCHES_PER_PASS]
        estimates = trial.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_key(s), SKETCH_BITS)) for s in some]).first()
        most |= {s: n * (1 + ERRORS * SKETCH_ERROR) + 1 for s, n in zip(some, estimates)}
    return most


def _identifies(rows: DataFrame, columns: tuple[str, ...]) -> bool:
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()


def _not_ruled_out(trial: DataFrame, sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The ``sets`` in which no two rows of ``trial`` agree."""
    left = []
    for at in range(0, len(sets), SETS_PER_PASS):
        some = sets[at:at + SETS_PER_PASS]
        keys = F.array(*map(_key, some))
        agreeing = trial.select(F.posexplode(keys).alias("set", "key")).groupBy("set", "key").count().where("count > 1")
        out = {r[0] for r in agreeing.select("set").distinct().collect()}
        left += [s for k, s in enumerate(some) if k not in out]
    return left


def _smallest_sets(rows: DataFrame, n_rows: int) -> list[tuple[str, ...]]:
    """All identifying column sets of the smallest size, for ``n_rows`` distinct rows.

    Sets are tried level by level. One is ruled out by a small part of the rows: if it has clearly
    fewer values there than rows, or if two rows agree in it. Those left are grouped over all rows,
    unless the part was all rows.
    """
    columns = rows.columns
    if n_rows <= 1:
        return [(c,) for c in columns]
    trial = _trial_rows(rows, n_rows)
    n_trial = trial.count()
    single = _most_values(trial, [(c,) for c in columns])
    for size in range(1, len(columns) + 1):
        sets = [s for s in combinations(columns, size) if prod(single[c,] for c in s) >= n_trial]
        most = single if size == 1 else _most_values(trial, sets)
        left = _not_ruled_out(trial, [s for s in sets if most[s] >= n_trial])
        found = [s for s in left if trial is rows or _identifies(rows, s)]
        if found:
            return found
    return []


def smallest_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``key_columns``, ``has_nulls`` and ``repeated_rows``: a row per smallest identifying set.

    Exact repeats of a row count once, and ``repeated_rows`` says how many there are beyond the
    first copies. NULL equals NULL; ``has_nulls`` warns that a merge on the key would miss rows.
    A table with one row or none has every single column as a key.
    """
    out = []
    for name, table in tables.items():
        rows, seen = _store_distinct(table)
        repeated = table.count() - seen["rows"]
        out += [(name, list(key), any(seen[f"nulls {c}"] for c in key), repeated) for key in _smallest_sets(rows, seen["rows"])]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(out, "table_name string, key_columns array<string>, has_nulls boolean, repeated_rows bigint")
