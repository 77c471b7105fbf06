-- Data, used and residual KiB of each distinct statistics row (DuckDB).
SELECT ti_partnum,
       CAST(ti_npdata AS BIGINT) * ti_pagesize // 1024 AS data_kib,
       CAST(ti_npused AS BIGINT) * ti_pagesize // 1024 AS used_kib,
       (CAST(ti_npused AS BIGINT) - ti_npdata) * ti_pagesize // 1024 AS residual_kib,
       ti_nextns AS extents
FROM (SELECT DISTINCT * FROM systabinfo) t
