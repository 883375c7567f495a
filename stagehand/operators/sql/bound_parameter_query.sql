SELECT entry_id, account_id, amount, txn_day, status, 'it''s $DAY; -- "x"' AS label
FROM ledger_rows
WHERE (db_name, table_name) = (SELECT (db_name, table_name) FROM ledger_rows ORDER BY db_name, table_name LIMIT 1)
  AND txn_day >= DATE '2021-01-01' AND status <> 'it''s $DAY; -- "x"'
