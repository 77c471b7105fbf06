-- Area of every forced report, not deduplicated (DuckDB).
SELECT area AS AREA FROM report_config WHERE forzarexe = 'Yes'
