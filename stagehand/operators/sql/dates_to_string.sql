-- Top-level dates as yyyy-MM-dd text; timestamps and nested dates stay.
SELECT entry_id, db_name, table_name, account_id, amount, strftime(txn_day, '%Y-%m-%d') AS txn_day, posted_at,
       status, currency, memo, detail, tags
FROM ledger_rows
