-- Usable rows with status and currency trimmed and upper-cased, stamped with their month.
SELECT entry_id, db_name, table_name, account_id, amount, txn_day, posted_at,
       upper(trim(status)) AS status, upper(trim(currency)) AS currency, memo, detail, tags,
       strftime(txn_day, '%Y%m') AS yyyymm
FROM ledger_rows WHERE amount IS NOT NULL AND txn_day IS NOT NULL
