-- Rows posted in a later month than their transaction day, with the months between.
SELECT entry_id, db_name, table_name, txn_day, posted_at,
       CAST((year(posted_at) * 12 + month(posted_at)) - (year(txn_day) * 12 + month(txn_day)) AS INTEGER) AS months_late
FROM ledger_rows
WHERE txn_day IS NOT NULL AND strftime(posted_at, '%Y%m') > strftime(txn_day, '%Y%m')
