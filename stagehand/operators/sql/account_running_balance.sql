-- Net movement and running balance per account and month, over each entry's latest version.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY entry_id
        ORDER BY posted_at DESC, db_name, table_name, entry_id NULLS FIRST, account_id NULLS FIRST, amount NULLS FIRST,
                 txn_day NULLS FIRST, posted_at NULLS FIRST, status NULLS FIRST, currency NULLS FIRST, memo NULLS FIRST) AS rn
    FROM ledger_rows
), latest AS (SELECT * FROM ranked WHERE rn = 1 AND txn_day IS NOT NULL AND amount IS NOT NULL),
m AS (
    SELECT account_id, strftime(txn_day, '%Y%m') AS month, CAST(sum(amount) AS DECIMAL(38, 2)) AS net, count(*) AS n_entries
    FROM latest GROUP BY 1, 2
)
SELECT account_id, month, net,
       CAST(sum(net) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS balance,
       n_entries
FROM m
