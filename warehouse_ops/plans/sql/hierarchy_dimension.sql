-- Each code's parent by majority at the nearest filled level, and the path that follows from it (DuckDB).
WITH RECURSIVE latest AS (
    SELECT row_id, [ncodnivel1, ncodnivel2, ncodnivel3, ncodnivel4, ncodnivel5] AS codes FROM indicator_rows
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
uses AS (SELECT row_id, codes, k AS level, codes[k] AS code FROM latest, range(1, 6) t(k) WHERE codes[k] IS NOT NULL),
votes AS (
    SELECT level, code, k AS parent_level, codes[k] AS parent, count(*) AS n FROM uses, range(1, 6) t(k)
    WHERE k < level AND codes[k] IS NOT NULL GROUP BY ALL),
parents AS (
    SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY level, code ORDER BY parent_level DESC, n DESC, parent) = 1),
steps AS (
    SELECT DISTINCT level, code, level AS reached, code AS up FROM uses
    UNION ALL
    SELECT s.level, s.code, p.parent_level, p.parent FROM steps s JOIN parents p ON p.level = s.reached AND p.code = s.up),
paths AS (
    SELECT level, code, [max(up) FILTER (reached = 1), max(up) FILTER (reached = 2), max(up) FILTER (reached = 3),
                         max(up) FILTER (reached = 4), max(up) FILTER (reached = 5)] AS path
    FROM steps GROUP BY ALL),
judged AS (
    SELECT u.level, u.code, p.path,
           len(list_filter([1, 2, 3, 4, 5], lambda k: k < u.level AND u.codes[k] IS NOT NULL
                           AND u.codes[k] IS DISTINCT FROM p.path[k])) > 0 AS stray
    FROM uses u JOIN paths p ON p.level = u.level AND p.code = u.code)
SELECT CAST(level AS INTEGER) AS level, code, path[1] AS ncodnivel1, path[2] AS ncodnivel2, path[3] AS ncodnivel3,
       path[4] AS ncodnivel4, path[5] AS ncodnivel5, count(*) AS realizations, count(*) FILTER (stray) AS strays
FROM judged GROUP BY ALL
