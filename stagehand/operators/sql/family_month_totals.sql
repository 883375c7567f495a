-- Rows, distinct entries, exact total and null amounts per family and transaction month.
SELECT db_name,
       CASE WHEN regexp_matches(table_name, '^(.+)[0-9]{6}$') THEN regexp_extract(table_name, '^(.+)[0-9]{6}$', 1) ELSE table_name END AS family,
       strftime(txn_day, '%Y%m') AS month,
       count(*) AS n_rows, count(DISTINCT entry_id) AS n_entries,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM ledger_rows GROUP BY 1, 2, 3
