-- Transaction day plus zero months (the default), written as %Y-%m.
SELECT entry_id, txn_day, strftime(txn_day + INTERVAL 0 MONTH, '%Y-%m') AS shifted FROM ledger_rows
