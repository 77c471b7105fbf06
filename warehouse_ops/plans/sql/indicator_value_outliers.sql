-- Latest realizations with robust score above 3.5 (DuckDB).
WITH x AS (
    SELECT row_id, ncodind, nvalor FROM (SELECT * FROM indicator_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1) t WHERE ncodind IS NOT NULL AND nvalor IS NOT NULL
), m AS (SELECT ncodind, median(nvalor) AS m FROM x GROUP BY ncodind),
d AS (SELECT x.*, m.m, abs(x.nvalor - m.m) AS dev FROM x JOIN m USING (ncodind)),
mad AS (SELECT ncodind, median(dev) AS mad FROM d GROUP BY ncodind)
SELECT row_id, ncodind, nvalor, m AS median_value, dev / (1.4826 * mad) AS score
FROM d JOIN mad USING (ncodind)
WHERE mad > 0 AND dev / (1.4826 * mad) > 3.5
