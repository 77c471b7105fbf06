"""Report-configuration queries: forced reports, declared-column checks, duplicate codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import AREA_RENAME, CONFIG_COLUMNS, check_required

# The force-execution value that selects a report; compared exactly.
FORCED_VALUE = "Yes"


def forced_reports(config: DataFrame) -> DataFrame:
    """Rows whose ``forzarexe`` is exactly ``Yes`` (case and blanks count), ``area`` renamed ``AREA``."""
    return (config.where(F.col("forzarexe") == FORCED_VALUE)
            .select(*CONFIG_COLUMNS).withColumnsRenamed(AREA_RENAME))


def forced_report_areas(config: DataFrame) -> DataFrame:
    """The area of every forced report, not deduplicated."""
    return config.where(F.col("forzarexe") == FORCED_VALUE).select(F.col("area").alias("AREA"))


def config_required_violations(config: DataFrame) -> DataFrame:
    """NULL count of each column the source declares not null."""
    return check_required(config)


def config_duplicate_reports(config: DataFrame) -> DataFrame:
    """Report codes on two or more rows, with ``copies`` (rows) and ``versions`` (distinct rows)."""
    per_row = config.groupBy(*CONFIG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("nombre_report")
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))
