-- Fragments whose table is missing from systables (DuckDB).
SELECT tabid, fragtype, indexname, partn, strategy, dbspace, exprtext FROM sysfragments f
WHERE NOT EXISTS (SELECT 1 FROM systables t WHERE t.tabid = f.tabid)
