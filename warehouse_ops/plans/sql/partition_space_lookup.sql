-- Every named partition with its storage space (DuckDB).
SELECT n.partnum, n.dbsname, n.tabname, s.dbspace
FROM systabnames n LEFT JOIN partition_spaces s ON s.partnum = n.partnum
