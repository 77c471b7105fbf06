-- Status of every rule row: bad key, bad flag, ok or duplicate (DuckDB).
SELECT ncodind, ncodnivel, flag,
       CASE WHEN ncodind IS NULL OR ncodnivel IS NULL THEN 'bad_key'
            WHEN flag IS NULL OR flag NOT IN ('I', 'E') THEN 'bad_flag'
            WHEN row_number() OVER (PARTITION BY ncodind, ncodnivel, flag) = 1 THEN 'ok'
            ELSE 'duplicate' END AS status
FROM indicator_rules
