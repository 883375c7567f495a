-- Ten accounts per month moving the largest absolute amounts, over each entry's latest version.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY entry_id
        ORDER BY posted_at DESC, db_name, table_name, entry_id NULLS FIRST, account_id NULLS FIRST, amount NULLS FIRST,
                 txn_day NULLS FIRST, posted_at NULLS FIRST, status NULLS FIRST, currency NULLS FIRST, memo NULLS FIRST) AS rn
    FROM ledger_rows
), latest AS (SELECT * FROM ranked WHERE rn = 1 AND txn_day IS NOT NULL AND amount IS NOT NULL),
vol AS (
    SELECT strftime(txn_day, '%Y%m') AS month, account_id, CAST(sum(abs(amount)) AS DECIMAL(38, 2)) AS volume
    FROM latest GROUP BY 1, 2
)
SELECT month, rank, account_id, volume FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY volume DESC, account_id) AS INTEGER) AS rank FROM vol
) WHERE rank <= 10
