-- Tables with large-object columns and how many (DuckDB).
SELECT tabid, count(*) AS lob_columns FROM syscolumns
WHERE coltype IN (41, 297) AND extended_id IN (10, 11) GROUP BY tabid
