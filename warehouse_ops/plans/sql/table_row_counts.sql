-- Row count of every input table (DuckDB).
SELECT 'report_config' AS table_name, count(*) AS row_count FROM report_config UNION ALL
SELECT 'systables' AS table_name, count(*) AS row_count FROM systables UNION ALL
SELECT 'syscolumns' AS table_name, count(*) AS row_count FROM syscolumns UNION ALL
SELECT 'sysindices' AS table_name, count(*) AS row_count FROM sysindices UNION ALL
SELECT 'sysfragments' AS table_name, count(*) AS row_count FROM sysfragments UNION ALL
SELECT 'systabnames' AS table_name, count(*) AS row_count FROM systabnames UNION ALL
SELECT 'systabinfo' AS table_name, count(*) AS row_count FROM systabinfo UNION ALL
SELECT 'partition_spaces' AS table_name, count(*) AS row_count FROM partition_spaces UNION ALL
SELECT 'indicators' AS table_name, count(*) AS row_count FROM indicators UNION ALL
SELECT 'indicator_rows' AS table_name, count(*) AS row_count FROM indicator_rows UNION ALL
SELECT 'indicator_rules' AS table_name, count(*) AS row_count FROM indicator_rules UNION ALL
SELECT 'run_log' AS table_name, count(*) AS row_count FROM run_log
