"""Spark jobs for warehouse loading and administration.

Three families of work, all expressed as DataFrame / Spark SQL plans:

* configuration refresh: copy the report-configuration table from JDBC, CSV or
  Parquet to a target, check declared columns and append an audit row;
* object inventory: join a database instance's catalog (tables, columns,
  indexes, fragments, partitions, statistics, storage spaces) into a storage
  inventory, plus reports over it;
* indicator rule resolution: label indicator realizations included (S) or
  excluded (N) from include/exclude rules over a five-level hierarchy, in
  batch, incremental merge and streaming form.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
