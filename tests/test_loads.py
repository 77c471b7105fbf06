"""Sources, sinks and load jobs: round trips through real files, tables and an in-process database."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from warehouse_ops.sinks.writers import (append_audit_row, write_new,
                                         write_sized_files)
from warehouse_ops.sources.tables import read_table

from .conftest import data


def test_write_new_fails_on_an_existing_path(spark, scratch):
    path = os.path.join(scratch, "t")
    write_new(spark.range(3), path)
    with pytest.raises(Exception):
        write_new(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_audit_row_stores_names_exactly_and_zero_counts(spark, scratch):
    log = os.path.join(scratch, "log")
    append_audit_row(spark, "cubos 'config'", 0, log_path=log)
    # a made-up name shaped like an injection attempt, to show values are bound, not spliced
    append_audit_row(spark, 'x"; DROP TABLE y; --', 7, log_path=log)
    got = sorted((r["dataset"], r["row_count"]) for r in spark.read.parquet(log).collect())
    assert got == [("cubos 'config'", 0), ('x"; DROP TABLE y; --', 7)]
    assert spark.read.parquet(log).where(F.col("logged_at").isNull()).count() == 0


def test_sized_files_respect_the_row_cap(spark, scratch):
    path = os.path.join(scratch, "sized")
    rows = read_table(spark, data("sf0.01"), "indicator_rows")
    write_sized_files(rows, path, max_rows=7000)
    per_file = (spark.read.parquet(path).groupBy(F.input_file_name()).count()
                .agg(F.max("count"), F.min("count"), F.count(F.lit(1))).first())
    assert per_file[0] <= 7000 and per_file[2] <= -(-rows.count() // 7000) + 1
    assert per_file[1] >= 0.8 * per_file[0]
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == sorted(
        map(tuple, rows.collect()), key=str)


def test_sized_files_stay_even_when_rows_are_a_multiple_of_the_cap(spark, scratch):
    path = os.path.join(scratch, "sized")
    write_sized_files(spark.range(0, 50_000, 1, 7), path, max_rows=5000)
    counts = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 50_000 and max(counts) <= 5000 and min(counts) >= 0.8 * max(counts)


def test_command_line_job_writes_its_result(spark, scratch):
    from warehouse_ops.__main__ import jobs, main
    assert "object_inventory" in jobs() and "resolve_indicator_rules" in jobs()
    out = os.path.join(scratch, "forced")
    main(["forced_reports", data("sf0.001"), out])
    src = read_table(spark, data("sf0.001"), "report_config")
    assert spark.read.parquet(out).count() == src.where(F.col("forzarexe") == "Yes").count()


def test_table_declaration_refuses_unsafe_names(spark, scratch):
    from warehouse_ops.sinks.writers import create_table_if_absent
    with pytest.raises(ValueError):
        create_table_if_absent(spark, "t; DROP TABLE x", [("a", "STRING")], scratch)
    with pytest.raises(ValueError):
        create_table_if_absent(spark, "ok_table", [("a", "STRING")], scratch + "' x")


def test_audit_rows_append_to_a_named_log_table(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS audit_test")
    spark.sql("DROP TABLE IF EXISTS audit_test.run_log")
    spark.sql("CREATE TABLE audit_test.run_log (dataset STRING, row_count BIGINT, "
              "logged_at TIMESTAMP) USING parquet")
    append_audit_row(spark, "configuracion_cubos", 5, log_table="audit_test.run_log")
    append_audit_row(spark, "configuracion_cubos", 6, log_table="audit_test.run_log")
    got = sorted(r["row_count"] for r in spark.table("audit_test.run_log").collect())
    assert got == [5, 6]
