-- Transaction day written as %Y-%m-%d.
SELECT entry_id, txn_day, strftime(txn_day, '%Y-%m-%d') AS day_text FROM ledger_rows
