-- Table and fragment partitions lacking names or statistics (DuckDB).
WITH c AS (
    SELECT DISTINCT partnum, 'table' AS source FROM systables WHERE partnum <> 0
    UNION SELECT DISTINCT partn, 'fragment' FROM sysfragments
), m AS (
    SELECT partnum, source,
           NOT EXISTS (SELECT 1 FROM systabnames n WHERE n.partnum = c.partnum) AS no_names,
           NOT EXISTS (SELECT 1 FROM systabinfo i WHERE i.ti_partnum = c.partnum) AS no_stats
    FROM c
)
SELECT partnum, source,
       CASE WHEN no_names AND no_stats THEN 'both' WHEN no_names THEN 'names' ELSE 'stats' END AS missing
FROM m WHERE no_names OR no_stats
