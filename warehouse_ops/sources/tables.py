"""Read the warehouse's Parquet tables by name from a folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_TABLES = ("systables", "syscolumns", "sysindices", "sysfragments",
                  "systabnames", "systabinfo", "partition_spaces")

ALL_TABLES = ("report_config",) + CATALOG_TABLES + (
    "indicators", "indicator_rows", "indicator_rules", "run_log")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Catalog:
    """The catalog extract of one database instance, one DataFrame per catalog table.

    ``partition_spaces`` maps a partition number to its storage space. An extract that holds a
    partition's names, space and statistics in one row gives them as ``partitions`` instead of
    the last three tables.
    """

    systables: DataFrame
    syscolumns: DataFrame
    sysindices: DataFrame
    sysfragments: DataFrame
    systabnames: DataFrame | None = None
    systabinfo: DataFrame | None = None
    partition_spaces: DataFrame | None = None
    partitions: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls(**{name: read_table(spark, folder, name) for name in CATALOG_TABLES})

    @classmethod
    def from_tables(cls, spark: SparkSession, database: str) -> "Catalog":
        """The catalog from named tables, such as those written by ``store_bucketed``."""
        return cls(**{name: spark.table(f"{database}.{name}") for name in CATALOG_TABLES})

    @classmethod
    def from_previous(cls, spark: SparkSession, folder: str) -> "Catalog":
        """The earlier extract in ``folder``: three ``prev_`` tables that hold lists and joined partition data."""
        tables = read_table(spark, folder, "prev_systables")
        return cls(systables=tables.drop("table_columns", "index_names"),
                   syscolumns=tables.select("tabid", F.inline("table_columns")),
                   sysindices=tables.select("tabid", F.explode("index_names").alias("idxname")),
                   sysfragments=read_table(spark, folder, "prev_sysfragments"),
                   partitions=read_table(spark, folder, "prev_partitions"))

    def store_bucketed(self, database: str, buckets: int) -> None:
        """Store the catalog as tables bucketed by the keys the inventory joins on.

        Partition tables are bucketed by partition number and table-level tables by
        table id, so the inventory's repeated joins read those sides without shuffles.
        """
        from ..sinks.writers import write_bucketed
        keys = {"systables": "tabid", "syscolumns": "tabid", "sysindices": "tabid",
                "sysfragments": "tabid", "systabnames": "partnum", "systabinfo": "ti_partnum",
                "partition_spaces": "partnum"}
        for name, key in keys.items():
            write_bucketed(getattr(self, name), f"{database}.{name}", key, buckets)


@dataclass(frozen=True)
class Indicators:
    """Indicator realizations with their rule table and the indicator dimension."""

    rows: DataFrame
    rules: DataFrame
    indicators: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Indicators":
        return cls(rows=read_table(spark, folder, "indicator_rows"),
                   rules=read_table(spark, folder, "indicator_rules"),
                   indicators=read_table(spark, folder, "indicators"))
