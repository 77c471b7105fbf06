-- Arrival delay buckets per month of realization date (DuckDB).
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE d < 2) AS within_2_days,
       count(*) FILTER (WHERE d >= 2 AND d < 30) AS within_30_days,
       count(*) FILTER (WHERE d >= 30) AS later,
       max(d) AS max_delay_days
FROM (SELECT fecha, CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(fecha AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS d
      FROM indicator_rows) t
GROUP BY 1
