-- Tables listed in the catalog against tables with rows in the extract.
WITH l AS (SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS table_name, count(*) AS n FROM catalog_listing GROUP BY 1, 2),
e AS (SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS table_name, count(*) AS n FROM ledger_rows GROUP BY 1, 2)
SELECT coalesce(l.db, e.db) AS db, coalesce(l.table_name, e.table_name) AS table_name,
       coalesce(l.n, 0) AS n_listed, coalesce(e.n, 0) AS n_rows,
       CASE WHEN l.n IS NOT NULL AND e.n IS NOT NULL THEN 'both' WHEN l.n IS NOT NULL THEN 'listed_only' ELSE 'extract_only' END AS status
FROM l FULL OUTER JOIN e ON l.db = e.db AND l.table_name = e.table_name
