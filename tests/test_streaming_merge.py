"""Streaming jobs and the day-by-day merge: equal to their batch versions, across restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from warehouse_ops.operators.relational import latest_versions
from warehouse_ops.plans import merge, rules
from warehouse_ops.sources.tables import Indicators
from warehouse_ops.streaming import realizations as S

from .conftest import data, plan_text, spark_rows


def arrivals(rows, chunks):
    """Write ``rows`` as ``chunks`` files in loaded_at order into ``folder``, one write each."""
    lo, hi = rows.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    pos = (F.unix_micros("loaded_at") - F.lit(lo)) / F.lit(max(hi - lo, 1))
    tagged = rows.withColumn("_c", F.least(F.floor(pos * chunks), F.lit(chunks - 1)))
    return [tagged.where(F.col("_c") == c).drop("_c") for c in range(chunks)]


def run_in_two_parts(spark, scratch, rows, start):
    """Stream half the files, stop, land the rest, restart from the same checkpoint."""
    src = os.path.join(scratch, "src")
    parts = arrivals(rows, 6)
    for p in parts[:3]:
        p.coalesce(1).write.mode("append").parquet(src)
    for half in range(2):
        if half == 1:
            for p in parts[3:]:
                p.coalesce(1).write.mode("append").parquet(src)
        stream = S.read_realizations(spark, src, rows.schema, max_files_per_trigger=1)
        query = start(stream)
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def test_dedup_stream_keeps_each_distinct_row_once(spark, scratch):
    rows = Indicators.from_folder(spark, data("odd")).rows
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    run_in_two_parts(spark, scratch, rows, lambda s: S.dedup_resends(s, sink, ckpt))
    assert Counter(spark_rows(S.stored_rows(spark, sink))) == Counter(
        spark_rows(rows.distinct()))


def test_streamed_labels_equal_batch_labels(spark, scratch):
    ind = Indicators.from_folder(spark, data("sf0.001"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    run_in_two_parts(spark, scratch, ind.rows,
                     lambda s: S.resolve_stream(s, ind.rules, ind.indicators, sink, ckpt))
    batch = rules.resolve_indicator_rules(ind.rows, ind.rules, ind.indicators)
    assert Counter(spark_rows(spark.read.parquet(sink).select(*batch.columns))) == Counter(
        spark_rows(batch))


def test_streamed_upserts_keep_the_latest_version(spark, scratch):
    rows = Indicators.from_folder(spark, data("odd")).rows
    target, ckpt = os.path.join(scratch, "target"), os.path.join(scratch, "ckpt")
    run_in_two_parts(spark, scratch, rows, lambda s: S.upsert_latest(s, target, ckpt, compact_every=2))
    got = S.current_latest(spark, target)
    assert os.path.isdir(os.path.join(target, "base"))
    assert Counter(spark_rows(got)) == Counter(spark_rows(latest_versions(rows, "row_id", "loaded_at")))


def test_streamed_monthly_totals_route_late_rows_aside(spark, scratch):
    rows = Indicators.from_folder(spark, data("odd")).rows
    totals, late, ckpt = (os.path.join(scratch, n) for n in ("totals", "late", "ckpt"))
    run_in_two_parts(spark, scratch, rows, lambda s: S.monthly_totals(s, totals, late, ckpt))
    distinct = rows.distinct().withColumn("_ok", S.on_time(30))
    want = distinct.groupBy("ncodind", F.trunc("fecha", "month").alias("month")).agg(
        F.count_if("_ok").alias("on_time"), F.count_if(~F.col("_ok")).alias("late"),
        F.sum(F.when(F.col("_ok"), F.col("nvalor"))).alias("total_value"))
    got = S.newest_totals(spark, totals)
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))
    assert spark.read.parquet(late).count() == distinct.where(~F.col("_ok")).count()


def test_merge_resumes_after_a_stop_and_replays_idempotently(spark, scratch):
    ind = Indicators.from_folder(spark, data("odd"))
    root = os.path.join(scratch, "target")
    first_day = ind.rows.agg(F.min(F.to_date("loaded_at"))).first()[0]
    # merge the first 200 days, then the rest in a second run
    done = first_day + dt.timedelta(days=200)
    partial = merge.merge_days(spark, ind.rows, ind.rules, ind.indicators, root, until=done, compact_at_end=False)
    want_partial = rules.resolve_indicator_rules(
        latest_versions(ind.rows.where(F.to_date("loaded_at") <= F.lit(done)), "row_id",
                        "loaded_at"), ind.rules, ind.indicators)
    assert Counter(spark_rows(partial)) == Counter(spark_rows(want_partial))
    got = merge.merge_days(spark, ind.rows, ind.rules, ind.indicators, root)
    want = rules.resolve_indicator_rules(latest_versions(ind.rows, "row_id", "loaded_at"),
                                         ind.rules, ind.indicators)
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))
    replayed = merge.merge_batch(got, rules.resolve_indicator_rules(ind.rows, ind.rules,
                                                                    ind.indicators))
    assert Counter(spark_rows(replayed)) == Counter(spark_rows(got))


def test_rows_landing_on_a_merged_day_are_merged_by_the_next_run(spark, scratch):
    ind = Indicators.from_folder(spark, data("sf0.001"))
    rows = ind.rows.where("row_id is not null").dropDuplicates(["row_id"]).limit(60)
    spread = rows.withColumn("loaded_at", F.timestamp_seconds(
        F.lit(1_700_000_000) + F.pmod("row_id", F.lit(3)) * 86_400)).persist()
    morning, root = spread.where(F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0), os.path.join(scratch, "target")
    first = merge.merge_days(spark, morning, ind.rules, ind.indicators, root)
    assert first.count() == morning.count() < spread.count()
    for _ in range(2):  # the second run has nothing to do
        got = merge.merge_days(spark, spread, ind.rules, ind.indicators, root)
        assert Counter(spark_rows(got.select(*spread.columns))) == Counter(spark_rows(spread))


def test_only_the_latest_version_of_a_day_is_labelled(spark, scratch, monkeypatch):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    versions = [(1, 1.0, at(1, 3)), (1, 2.0, at(1, 9)), (1, 2.0, at(1, 9)), (1, None, at(2, 3)), (2, 5.0, at(1, 3)), (None, 7.0, at(2, 3)), (None, 8.0, at(2, 4))]
    rows = spark.createDataFrame([(k, 1 if k else None, 10, 20, 30, None, None, t.date(), v, t) for k, v, t in versions],
                                 "row_id long, ncodind long, ncodnivel1 long, ncodnivel2 long, ncodnivel3 long, ncodnivel4 long, "
                                 "ncodnivel5 long, fecha date, nvalor double, loaded_at timestamp")
    rule_rows = spark.createDataFrame([(1, 20, "E"), (1, 20, "E")], "ncodind long, ncodnivel long, flag string")
    indicators = spark.createDataFrame([(1, "I")], "ncodind long, tipo_operacion string")
    labelled = []
    monkeypatch.setattr(merge, "resolve_indicator_rules", lambda df, *a: labelled.append(df.count()) or rules.resolve_indicator_rules(df, *a))
    got = merge.merge_days(spark, rows, rule_rows, indicators, os.path.join(scratch, "target"))
    assert {(r.row_id, r.nvalor, r.Resultado) for r in got.collect()} == {(1, None, "N"), (2, 5.0, "N"), (None, 8.0, "S")}
    assert labelled == [4]


def test_rows_weeks_out_of_order_are_kept_once(spark, scratch):
    rows = Indicators.from_folder(spark, data("sf0.001")).rows.dropDuplicates(["row_id"]).limit(4)
    days = F.col("row_id") * 0
    newest = rows.withColumn("loaded_at", F.timestamp_seconds(F.lit(1_760_000_000) + days))
    older = rows.withColumn("loaded_at", F.timestamp_seconds(F.lit(1_757_000_000) + days))
    src = os.path.join(scratch, "src")
    for part in (newest, older, older.limit(2), newest):
        part.coalesce(1).write.mode("append").parquet(src)
    want = Counter(spark_rows(newest.union(older)))
    for name, start in (("a", lambda s, r: S.dedup_resends(s, r, r + "-ckpt")),
                        ("b", lambda s, r: S.monthly_totals(s, r, r + "-late", r + "-ckpt"))):
        root = os.path.join(scratch, name)
        query = start(S.read_realizations(spark, src, rows.schema, 1), root)
        query.processAllAvailable()
        query.stop()
        got = S.stored_rows(spark, root if name == "a" else f"{root}/rows")
        assert Counter(spark_rows(got)) == want
    totals = S.newest_totals(spark, root).agg(F.sum(F.col("on_time") + F.col("late"))).first()[0]
    assert totals == 8


def test_new_rows_are_found_with_one_shuffle(spark):
    schema = "row_id long, nvalor double, loaded_at timestamp"
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame([(1, 2.0, at), (1, 2.0, at), (2, None, None), (3, 1.0, at), (None, None, None)], schema)
    stored = spark.createDataFrame([(2, None, None), (3, 1.5, at), (4, 1.0, at), (None, None, None)], schema)
    got = S.rows_not_in(batch, stored)
    assert sorted(r[:2] for r in got.collect()) == [(1, 2.0), (3, 1.0)]
    assert plan_text(got.select("*")).count("hashpartitioning") == 1
