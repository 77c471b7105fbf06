"""Column expressions used by the jobs."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

KIB = 1024


def size_kib(pages: str, page_size: str) -> Column:
    """``pages`` x ``page_size`` bytes in KiB, integer-divided (truncating toward zero).

    Both operands are widened to BIGINT before multiplying, so products above 2^31
    stay exact; ``pages`` may be any SQL expression over column names.
    """
    return F.expr(f"CAST(({pages}) AS BIGINT) * CAST(({page_size}) AS BIGINT) div {KIB}")


def any_flag(*flags: Column) -> Column:
    """True when the 0/1 flags sum to at least one."""
    return reduce(add, flags) >= 1


def utc_date(ts: str) -> Column:
    """The calendar day (UTC) of timestamp column ``ts``, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST((unix_micros({ts}) - pmod(unix_micros({ts}), "
                  f"86400000000)) div 86400000000 AS INT))")


def utc_midnight(day: Column) -> Column:
    """The first instant (UTC) of date ``day``, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
