"""Sources: Parquet tables by name, JDBC tables and queries, CSV files."""
