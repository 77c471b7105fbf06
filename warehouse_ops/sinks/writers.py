"""Writers. Parquet is the default format; any installed format name passes through.

Parquet overwrites are not atomic: a job stopped mid-write leaves a partial target,
and rerunning the job rewrites the whole target. Transactional formats make the
replacement atomic where they are installed.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import with_rank
from .paths import ensure_separate, total_bytes

DEFAULT_FORMAT = "parquet"
COMPACT_TARGET_BYTES = 128 * 1024 * 1024


def write_new(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Write a new dataset; fails, writing nothing, when ``path`` exists."""
    df.write.format(fmt).mode("errorifexists").save(path)


def replace_path(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, sources=()) -> int:
    """Replace data and schema at ``path``; returns the number of rows written.

    ``sources`` are the paths the job reads; a target overlapping them is refused
    before anything is written. The row count is observed during the write, so the
    source is read once.
    """
    return int(replace_path_observed(df, path, fmt, sources)["rows"])


def replace_path_observed(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, sources=(),
                          metrics: dict | None = None) -> dict:
    """``replace_path`` that also observes named aggregate ``metrics`` during the same write.

    Returns the observed values, with the written row count under ``rows``.
    """
    if sources:
        ensure_separate(df.sparkSession, path, sources)
    obs = Observation("replace_path")
    exprs = [F.count(F.lit(1)).alias("rows")] + [
        e.alias(name) for name, e in (metrics or {}).items()]
    (df.observe(obs, *exprs).write.format(fmt).mode("overwrite")
     .option("overwriteSchema", "true").save(path))
    return dict(obs.get)


def replace_table(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Replace data and schema of the named table; returns the number of rows written."""
    obs = Observation(f"replace_table")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite")
     .option("overwriteSchema", "true").saveAsTable(name))
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace ``path`` with CSV, standard double-quote quoting; no header line by default."""
    df.write.mode("overwrite").csv(path, header=header, escape='"')


def create_table_if_absent(spark: SparkSession, name: str, columns, location: str,
                           fmt: str = DEFAULT_FORMAT, properties: dict | None = None) -> None:
    """Declare an external table at ``location`` unless one named ``name`` already exists.

    ``columns`` are ``(name, sql_type)`` pairs. An existing table keeps its schema,
    properties and data.
    """
    _check_identifiers(name, location, columns, properties or {})
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(
            f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} "
              f"LOCATION '{location}'{props}")


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")
_SQL_TYPE = re.compile(r"^[A-Za-z][A-Za-z0-9_(), ]*$")


def _check_identifiers(name, location, columns, properties) -> None:
    """Refuse names, types, properties or locations that could change the DDL statement."""
    bad = [x for x in [name, *(c for c, _ in columns)] if not _IDENTIFIER.match(x)]
    bad += [t for _, t in columns if not _SQL_TYPE.match(t)]
    bad += [str(x) for kv in properties.items() for x in kv if "'" in str(x) or "\\" in str(x)]
    if "'" in location or "\\" in location:
        bad.append(location)
    if bad:
        raise ValueError(f"unsafe identifiers or values in table declaration: {bad}")


def append_audit_row(spark: SparkSession, dataset: str, row_count: int,
                     log_path: str | None = None, log_table: str | None = None) -> None:
    """Append ``(dataset, row_count, logged_at)`` to a log path or table.

    The values are bound as statement parameters, never spliced into SQL text, so a
    dataset name with quotes is stored exactly.
    """
    row = spark.sql(
        "SELECT :dataset AS dataset, CAST(:row_count AS BIGINT) AS row_count, "
        "current_timestamp() AS logged_at",
        args={"dataset": dataset, "row_count": int(row_count)})
    if log_table:
        row.write.insertInto(log_table)
    else:
        row.write.mode("append").parquet(log_path)


def write_sized_files(df: DataFrame, path: str, max_rows: int, fmt: str = DEFAULT_FORMAT) -> int:
    """Write ``df`` as evenly sized files of at most ``max_rows`` rows; returns their number.

    Rows are dealt to the files in turn by each input partition, which can leave a file one
    row above the average for each of them; the number of files allows for that, so no file
    is cut and none is left with a few rows. With more input partitions than half of
    ``max_rows``, files are half full at least and the cap holds by cutting.
    """
    slack = min(df.rdd.getNumPartitions(), max_rows // 2)
    n_files = max(1, math.ceil(df.count() / (max_rows - slack)))
    (df.repartition(n_files).write.format(fmt).mode("errorifexists")
     .option("maxRecordsPerFile", str(max_rows)).save(path))
    return n_files


def _cell(column: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` a value reaches, found by halving; NULL reaches none."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))
    return search(0, len(bounds))


def z_order(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """Position along a Z-shaped space-filling curve over ``columns``.

    Each column is cut into ``2 ** bits`` ranges of about equally many rows; rows that lie
    close on the curve are close in every column, whatever the values' distribution.
    """
    shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
    found = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in columns]).first()
    cells = [_cell(F.col(c), sorted(set(found[c] or []))) for c in columns]
    place = lambda bit, at: F.shiftleft(F.shiftright(cells[at], bit).bitwiseAND(1).cast("long"), bit * len(columns) + at)
    return reduce(add, (place(bit, at) for bit in range(bits) for at in range(len(columns))))


def write_clustered_files(df: DataFrame, path: str, columns: list[str], max_rows: int, min_files: int = 1) -> int:
    """Write ``df`` so that a filter on any of ``columns`` can skip most files; returns their number.

    Rows are ranked along a space-filling curve and cut into equal files of at most ``max_rows``
    rows, at least ``min_files`` if there are that many rows. Within a file, rows are sorted by
    the columns, so readers skip row groups too.
    """
    rows = df.count()
    n_files = max(1, min(rows, max(min_files, math.ceil(rows / max_rows))))
    placed = df.withColumn("_z", z_order(df, columns))
    # the hash spreads rows that agree in all columns over tasks
    ranked = with_rank(placed, [F.col("_z"), *map(F.col, columns), F.xxhash64(*df.columns)], "_rank")
    file = F.floor((F.col("_rank") - 1) * n_files / max(rows, 1)).cast("int")
    (ranked.repartitionById(n_files, file).sortWithinPartitions(*columns).select(*df.columns)
     .write.mode("errorifexists").parquet(path))
    return n_files


def compact_files(spark: SparkSession, source: str, target: str, fmt: str = DEFAULT_FORMAT,
                  target_bytes: int = COMPACT_TARGET_BYTES) -> int:
    """Rewrite the files under ``source`` as fewer files at ``target``; returns the file count.

    At most one file per ``target_bytes`` of source data and at least one. ``coalesce``
    merges the scan's splits without a shuffle. The source is left untouched and a
    target overlapping it is refused.
    """
    ensure_separate(spark, target, [source])
    n_files = max(1, total_bytes(spark, source) // target_bytes)
    spark.read.format(fmt).load(source).coalesce(n_files).write.format(fmt).mode(
        "errorifexists").save(target)
    return n_files


def write_bucketed(df: DataFrame, name: str, keys, buckets: int, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace table ``name`` with ``df`` bucketed and sorted by ``keys`` into ``buckets`` files sets.

    Joins and aggregations on ``keys`` against another table bucketed the same way
    read without a shuffle on that side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    (df.write.format(fmt).mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
     .saveAsTable(name))
