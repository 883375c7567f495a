-- Per table: rows, distinct rows and repeats, for tables with repeats.
WITH n AS (SELECT db_name, table_name, count(*) AS n FROM ledger_rows GROUP BY 1, 2),
d AS (SELECT db_name, table_name, count(*) AS d FROM (SELECT DISTINCT * FROM ledger_rows) GROUP BY 1, 2)
SELECT n.db_name, n.table_name, n.n AS n_rows, d.d AS n_distinct, n.n - d.d AS n_repeated
FROM n JOIN d ON d.db_name = n.db_name AND d.table_name = n.table_name
WHERE n.n > d.d
