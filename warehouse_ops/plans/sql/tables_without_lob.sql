-- Catalog entries without a large-object column (DuckDB).
SELECT tabid, tabname, tabtype FROM systables t
WHERE NOT EXISTS (SELECT 1 FROM syscolumns c WHERE c.tabid = t.tabid
                  AND c.coltype IN (41, 297) AND c.extended_id IN (10, 11))
