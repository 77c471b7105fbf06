-- Index partitions whose name differs from the index name (DuckDB).
SELECT f.tabid, f.partn, f.indexname, f.strategy, n.tabname AS partition_name
FROM sysfragments f JOIN systabnames n ON n.partnum = f.partn
WHERE f.tabid > 99 AND f.fragtype = 'I' AND (f.indexname IS NULL OR f.indexname <> n.tabname)
