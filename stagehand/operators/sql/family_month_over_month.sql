-- Each family month's total beside the previous calendar month's total.
WITH t AS (
    SELECT db_name,
           CASE WHEN regexp_matches(table_name, '^(.+)[0-9]{6}$') THEN regexp_extract(table_name, '^(.+)[0-9]{6}$', 1) ELSE table_name END AS family,
           strftime(txn_day, '%Y%m') AS month,
           strftime(date_trunc('month', txn_day) - INTERVAL 1 MONTH, '%Y%m') AS prev_month,
           CAST(sum(amount) AS DECIMAL(38, 2)) AS total
    FROM ledger_rows WHERE txn_day IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT a.db_name, a.family, a.month, a.total, b.total AS prev_total,
       CAST(a.total - b.total AS DECIMAL(38, 2)) AS change,
       CASE WHEN b.total <> 0 THEN CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) END AS pct_change
FROM t a LEFT JOIN t b ON b.db_name = a.db_name AND b.family = a.family AND b.month = a.prev_month
