"""Query plans: the object inventory and its reports, rule resolution, configuration
jobs, load/audit jobs and incremental merges.

``sql/`` holds, per query, a DuckDB statement over the same tables (registered as
views under their names) that states what the query returns; tests compare the
Spark plans with these independent formulations.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The DuckDB reference statement for query ``name``."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
