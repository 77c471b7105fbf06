"""Ready-to-run jobs: each takes a session and the folder holding the warehouse's Parquet
tables (``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (targets, audit logs, quarantine tables, merge versions) write to a
fresh folder under the shared work area (``spark.checkpoint.dir``, else the SQL
warehouse) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import audit, catalog, config, extracts, hierarchy, inventory, keys, merge, realizations, revisions, rules
from .session import new_work_folder
from .sinks.writers import write_clustered_files
from .sinks.writers import write_sized_files as _write_sized_files
from .sources.tables import ALL_TABLES, Catalog, Indicators, read_table

# Rows per file when writing the realizations as evenly sized files.
SIZED_FILE_MAX_ROWS = 250_000
# Rows per file, and fewest files, when clustering the realizations by indicator and date.
CLUSTERED_FILE_MAX_ROWS, CLUSTERED_FILES = 1_000_000, 64


def _cat(spark: SparkSession, folder: str) -> Catalog:
    return Catalog.from_folder(spark, folder)


def _ind(spark: SparkSession, folder: str) -> Indicators:
    return Indicators.from_folder(spark, folder)


def _config(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_config")


def _database(spark: SparkSession, name: str) -> str:
    """A database for a job's named tables, located under the shared work area."""
    if not spark.catalog.databaseExists(name):
        location = new_work_folder(spark, name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


# --- object inventory -------------------------------------------------------------

def run_object_inventory(spark, folder):
    return inventory.object_inventory(_cat(spark, folder))


def run_inventory_tables_plain(spark, folder):
    return inventory.inventory_tables_plain(_cat(spark, folder))


def run_inventory_tables_lob(spark, folder):
    return inventory.inventory_tables_lob(_cat(spark, folder))


def run_inventory_fragments_plain(spark, folder):
    return inventory.inventory_fragments_plain(_cat(spark, folder))


def run_inventory_fragments_lob(spark, folder):
    return inventory.inventory_fragments_lob(_cat(spark, folder))


def run_inventory_indexes_detached(spark, folder):
    return inventory.inventory_indexes_detached(_cat(spark, folder))


def run_inventory_indexes_fragmented(spark, folder):
    return inventory.inventory_indexes_fragmented(_cat(spark, folder))


def run_inventory_indexes_attached(spark, folder):
    return inventory.inventory_indexes_attached(_cat(spark, folder))


def run_inventory_unfragmented(spark, folder):
    return inventory.inventory_unfragmented(_cat(spark, folder))


def run_inventory_preview(spark, folder):
    return inventory.inventory_preview(_cat(spark, folder))


def run_largest_objects_top100(spark, folder):
    return inventory.largest_objects(_cat(spark, folder), 100)


def run_most_extents_top100(spark, folder):
    return inventory.most_extents(_cat(spark, folder), 100)


def run_inventory_by_database(spark, folder):
    return inventory.inventory_by_database(_cat(spark, folder))


def run_inventory_by_dbspace(spark, folder):
    return inventory.inventory_by_dbspace(_cat(spark, folder))


def run_table_storage_totals(spark, folder):
    return inventory.table_storage_totals(_cat(spark, folder))


def run_approx_object_size_quantiles(spark, folder):
    return inventory.approx_object_size_quantiles(_cat(spark, folder))


def run_storage_by_owner(spark, folder):
    return inventory.storage_by_owner(_cat(spark, folder))


# --- catalog reports ----------------------------------------------------------------

def run_partition_space_lookup(spark, folder):
    c = _cat(spark, folder)
    return catalog.partition_space_lookup(c.systabnames, c.partition_spaces)


def run_partition_size_kib(spark, folder):
    return catalog.partition_size_kib(read_table(spark, folder, "systabinfo"))


def run_lob_tables(spark, folder):
    return catalog.lob_tables(read_table(spark, folder, "syscolumns"))


def run_tables_without_lob(spark, folder):
    c = _cat(spark, folder)
    return catalog.tables_without_lob(c.systables, c.syscolumns)


def run_unmatched_index_partitions(spark, folder):
    c = _cat(spark, folder)
    return catalog.unmatched_index_partitions(c.sysfragments, c.systabnames)


def run_partitions_missing_stats(spark, folder):
    c = _cat(spark, folder)
    return catalog.partitions_missing_stats(c.systables, c.sysfragments, c.systabnames,
                                            c.systabinfo)


def run_orphan_fragments(spark, folder):
    c = _cat(spark, folder)
    return catalog.orphan_fragments(c.sysfragments, c.systables)


def run_partition_reorg_candidates(spark, folder):
    return catalog.partition_reorg_candidates(_cat(spark, folder))


def run_table_schema_changes(spark, folder):
    c = _cat(spark, folder)
    return catalog.table_schema_changes(c.systables, c.syscolumns, read_table(spark, folder, "prev_systables"))


def run_inventory_growth_between_extracts(spark, folder):
    return extracts.inventory_growth(Catalog.from_previous(spark, folder), _cat(spark, folder),
                                     read_table(spark, folder, "catalog_extracts"))


# --- rule resolution ----------------------------------------------------------------

def run_resolve_indicator_rules(spark, folder):
    i = _ind(spark, folder)
    return rules.resolve_indicator_rules(i.rows, i.rules, i.indicators)


def run_indicator_level_flags(spark, folder):
    i = _ind(spark, folder)
    return rules.indicator_level_flags(i.rows, i.rules)


def run_indicator_include_mode(spark, folder):
    i = _ind(spark, folder)
    return rules.indicator_include_mode(i.rows, i.indicators)


def run_indicator_result_summary(spark, folder):
    i = _ind(spark, folder)
    return rules.indicator_result_summary(i.rows, i.rules, i.indicators)


def run_indicator_rule_conflicts(spark, folder):
    i = _ind(spark, folder)
    return rules.indicator_rule_conflicts(i.rows, i.rules)


def run_rule_quarantine(spark, folder):
    """Validate the rules; write clean rules and quarantined rows as two tables, return both."""
    work = new_work_folder(spark, "rule_quarantine")
    checked = rules.rule_quarantine(read_table(spark, folder, "indicator_rules"))
    split_by_status(checked, f"{work}/clean", f"{work}/quarantine")
    return read_split(spark, f"{work}/clean", f"{work}/quarantine")


def run_indicator_rows_quarantine(spark, folder):
    """Validate realizations; write known-indicator rows and quarantined rows as two tables."""
    work = new_work_folder(spark, "rows_quarantine")
    i = _ind(spark, folder)
    checked = rules.indicator_rows_quarantine(i.rows, i.indicators)
    split_by_status(checked, f"{work}/clean", f"{work}/quarantine")
    return read_split(spark, f"{work}/clean", f"{work}/quarantine")


def split_by_status(checked: DataFrame, clean: str, quarantine: str) -> None:
    """Write ``ok`` rows (without status) to ``clean`` and the rest, with status, to ``quarantine``.

    The checked rows are persisted so the two writes compute them once; a lost
    executor's blocks are recomputed from lineage.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(clean)
        checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine)
    finally:
        checked.unpersist()


def read_split(spark: SparkSession, clean: str, quarantine: str) -> DataFrame:
    return spark.read.parquet(clean).withColumn("status", F.lit("ok")).unionByName(
        spark.read.parquet(quarantine))


def run_rule_match_counts(spark, folder):
    i = _ind(spark, folder)
    return rules.rule_match_counts(i.rows, i.rules)


def run_rule_removal_impact(spark, folder):
    i = _ind(spark, folder)
    return rules.rule_removal_impact(i.rows, i.rules, i.indicators)


def run_rule_table_conflicts(spark, folder):
    i = _ind(spark, folder)
    return rules.rule_table_conflicts(i.rows, i.rules)


def run_indicator_rows_latest(spark, folder):
    return rules.indicator_rows_latest(read_table(spark, folder, "indicator_rows"))


def run_indicator_monthly_totals(spark, folder):
    i = _ind(spark, folder)
    return rules.indicator_monthly_totals(i.rows, i.rules, i.indicators)


def run_indicator_total_revisions(spark, folder):
    i = _ind(spark, folder)
    return revisions.indicator_total_revisions(i.rows, i.rules, i.indicators)


def run_indicator_hierarchy_rollup(spark, folder):
    i = _ind(spark, folder)
    return rules.indicator_hierarchy_rollup(i.rows, i.rules, i.indicators)


def run_rule_lookup_function(spark, folder):
    i = _ind(spark, folder)
    return rules.rule_lookup_query(spark, i.rows, i.rules, i.indicators)


def run_indicator_merge_upsert(spark, folder):
    """Merge the realizations day by day into a fresh target and return the final version."""
    i = _ind(spark, folder)
    root = new_work_folder(spark, "merge_target")
    return merge.merge_days(spark, i.rows, i.rules, i.indicators, root)


# --- realization analytics ----------------------------------------------------------

def run_arrival_lateness_by_month(spark, folder):
    return realizations.arrival_lateness_by_month(read_table(spark, folder, "indicator_rows"))


def run_approx_codes_per_indicator(spark, folder):
    return realizations.approx_codes_per_indicator(read_table(spark, folder, "indicator_rows"))


def run_approx_value_quantiles(spark, folder):
    return realizations.approx_value_quantiles(read_table(spark, folder, "indicator_rows"))


def run_hierarchy_components(spark, folder):
    return realizations.hierarchy_components(read_table(spark, folder, "indicator_rows"))


def run_hierarchy_dimension(spark, folder):
    return hierarchy.hierarchy_dimension(read_table(spark, folder, "indicator_rows"))


def run_hierarchy_multi_parent(spark, folder):
    return realizations.hierarchy_multi_parent(read_table(spark, folder, "indicator_rows"))


def run_indicator_value_outliers(spark, folder):
    return realizations.indicator_value_outliers(read_table(spark, folder, "indicator_rows"))


# --- report configuration -----------------------------------------------------------

def run_forced_reports(spark, folder):
    return config.forced_reports(_config(spark, folder))


def run_forced_report_areas(spark, folder):
    return config.forced_report_areas(_config(spark, folder))


def run_config_required_violations(spark, folder):
    return config.config_required_violations(_config(spark, folder))


def run_config_duplicate_reports(spark, folder):
    return config.config_duplicate_reports(_config(spark, folder))


# --- audit ---------------------------------------------------------------------------

def run_run_history_drift(spark, folder):
    return audit.run_history_drift(read_table(spark, folder, "run_log"))


def run_table_row_counts(spark, folder):
    return audit.table_row_counts({t: read_table(spark, folder, t) for t in ALL_TABLES})


# --- loads ---------------------------------------------------------------------------


def run_write_sized_files(spark, folder):
    target = new_work_folder(spark, "sized_files")
    _write_sized_files(read_table(spark, folder, "indicator_rows"), target, SIZED_FILE_MAX_ROWS)
    return spark.read.parquet(target)


def run_indicator_clustered_files(spark, folder):
    """Write the realizations clustered by indicator and date; return them with their file's name."""
    target = new_work_folder(spark, "clustered_files")
    write_clustered_files(read_table(spark, folder, "indicator_rows"), target, ["ncodind", "fecha"],
                          CLUSTERED_FILE_MAX_ROWS, CLUSTERED_FILES)
    return spark.read.parquet(target).withColumn("file_name", F.col("_metadata.file_name"))


def run_load_level_shifts(spark, folder):
    return audit.load_level_shifts(read_table(spark, folder, "run_log"))


def run_table_key_discovery(spark, folder):
    return keys.smallest_keys({t: read_table(spark, folder, t) for t in ALL_TABLES})
