"""Streaming jobs over indicator realizations arriving as files.

Every job keeps its progress in a checkpoint folder. Sinks that need more than appended rows
write each micro-batch to a numbered folder, computed from earlier folders only, so a
replayed batch writes the same rows again and a restart neither loses nor repeats any.

Rows may arrive in any order and however late: re-sent copies are found by comparing a
batch with the stored rows of the same ``loaded_at`` days, not by state that a watermark cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.expressions import utc_date, utc_midnight
from ..operators.relational import latest_versions
from ..plans.rules import resolve_indicator_rules
from ..sinks.commits import commit_folder, committed, read_commits

DAY = "arrival_day"


def read_realizations(spark: SparkSession, folder: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of realization rows from Parquet files landing in ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def rows_not_in(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows of ``batch`` that ``stored`` lacks, compared on all columns, NULL equal to NULL.

    Equal rows of both tables meet in one group, so every row is shuffled once.
    """
    both = batch.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)))
    return both.groupBy(*batch.columns).agg(F.bool_or("_stored").alias("_stored")).where("NOT _stored").drop("_stored")


def _store_new_rows(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Store the distinct rows of a batch that no earlier batch stored; returns them."""
    spark = batch.sparkSession
    earlier = read_commits(spark, sink, [n for n in committed(spark, sink) if n < batch_id])
    if earlier is None:
        fresh = batch.distinct()
    else:
        # one row per calendar day
        days = [str(r[0] or "none") for r in batch.select(utc_date("loaded_at")).distinct().collect()]
        fresh = rows_not_in(batch, earlier.where(F.col(DAY).isin(days)).select(*batch.columns))
    path = commit_folder(sink, batch_id)
    # sorted by time and thus by day, so that a later batch skips the row groups of other days
    (fresh.withColumn(DAY, F.coalesce(utc_date("loaded_at").cast("string"), F.lit("none")))
     .sortWithinPartitions("loaded_at").write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).drop(DAY)


def dedup_resends(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Store each distinct arriving row once under ``sink``; ``stored_rows`` reads them."""
    return (stream.writeStream.foreachBatch(lambda batch, n: _store_new_rows(batch, n, sink) and None)
            .option("checkpointLocation", checkpoint).start())


def stored_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The rows that ``dedup_resends`` stored."""
    rows = read_commits(spark, sink, committed(spark, sink))
    if rows is None:
        raise ValueError(f"no micro-batch committed under {sink} yet")
    return rows.drop(DAY)


def resolve_stream(stream: DataFrame, rules: DataFrame, indicators: DataFrame, sink: str,
                   checkpoint: str) -> StreamingQuery:
    """Label every arriving row as batch rule resolution does and append it to ``sink``.

    Rules and indicators are static tables joined to each micro-batch; the reduced
    rule table is broadcast when its measured size allows.
    """
    labelled = resolve_indicator_rules(stream, rules, indicators)
    return (labelled.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def upsert_latest(stream: DataFrame, target_root: str, checkpoint: str,
                  compact_every: int = 50) -> StreamingQuery:
    """Keep the current version of every ``row_id`` (greatest ``loaded_at``) up to date.

    Each micro-batch stores the latest version per key of its own rows, so it costs its own
    size. Every ``compact_every`` batches a snapshot of the table is written under ``base``,
    which bounds how many folders ``current_latest`` reads. Older arrivals never win.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest_versions(batch, "row_id", "loaded_at").write.mode("overwrite").parquet(
            commit_folder(target_root, batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            _table_as_of(spark, target_root, batch_id, batch_id - 1).write.mode(
                "overwrite").parquet(commit_folder(f"{target_root}/base", batch_id))

    return (stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).start())


def _table_as_of(spark: SparkSession, target_root: str, batch_id: int, newest_base: int) -> DataFrame:
    """Latest version per key as of ``batch_id``, from the newest base up to ``newest_base``."""
    bases = [n for n in committed(spark, f"{target_root}/base") if n <= newest_base][-1:]
    later = [n for n in committed(spark, target_root) if (not bases or n > bases[0]) and n <= batch_id]
    rows = [f for f in (read_commits(spark, f"{target_root}/base", bases), read_commits(spark, target_root, later))
            if f is not None]
    return latest_versions(rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1]), "row_id", "loaded_at")


def current_latest(spark: SparkSession, target_root: str) -> DataFrame:
    """The upserted table: the latest version per ``row_id`` over the newest base and later batches."""
    batches = committed(spark, target_root)
    if not batches:
        raise ValueError(f"no micro-batch committed under {target_root} yet")
    return _table_as_of(spark, target_root, batches[-1], batches[-1])


def on_time(lateness_days: int) -> F.Column:
    """True when ``loaded_at`` is before the first instant of the month after ``fecha``'s, plus the lateness."""
    closes = F.date_add(F.add_months(F.trunc("fecha", "month"), 1), lateness_days)
    return F.col("loaded_at") < utc_midnight(closes)


def monthly_totals(stream: DataFrame, totals_root: str, late_root: str, checkpoint: str,
                   lateness_days: int = 30) -> StreamingQuery:
    """Per indicator and month: distinct on-time rows, distinct late rows and on-time value.

    Late rows (arriving after their month closed plus the lateness) go to ``late_root`` and
    never into the totals. Totals are small (indicator x month), so each batch's partial
    totals are added to the previous ones. ``newest_totals`` reads them.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _store_new_rows(batch, batch_id, f"{totals_root}/rows").withColumn("_on_time", on_time(lateness_days))
        fresh.where(~F.col("_on_time")).drop("_on_time").write.mode("overwrite").parquet(
            commit_folder(late_root, batch_id))
        part = fresh.groupBy("ncodind", F.trunc("fecha", "month").alias("month")).agg(
            F.count_if("_on_time").alias("on_time"),
            F.count_if(~F.col("_on_time")).alias("late"),
            F.sum(F.when(F.col("_on_time"), F.col("nvalor"))).alias("total_value"))
        before = read_commits(spark, totals_root, [n for n in committed(spark, totals_root) if n < batch_id][-1:])
        rows = part if before is None else before.unionByName(part)
        (rows.groupBy("ncodind", "month").agg(
            F.sum("on_time").cast("bigint").alias("on_time"),
            F.sum("late").cast("bigint").alias("late"),
            F.sum("total_value").alias("total_value"))
         .write.mode("overwrite").parquet(commit_folder(totals_root, batch_id)))

    return (stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).start())


def newest_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """The totals after the last finished micro-batch."""
    rows = read_commits(spark, totals_root, committed(spark, totals_root)[-1:])
    if rows is None:
        raise ValueError(f"no micro-batch committed under {totals_root} yet")
    return rows
