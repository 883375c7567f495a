-- Top-level decimals as doubles; nested decimals stay.
SELECT entry_id, db_name, table_name, account_id, CAST(amount AS DOUBLE) AS amount, txn_day, posted_at,
       status, currency, memo, detail, tags
FROM ledger_rows
