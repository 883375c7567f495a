-- Transaction day plus zero days (the default), written as %Y-%m-%d.
SELECT entry_id, txn_day, strftime(txn_day + INTERVAL 0 DAY, '%Y-%m-%d') AS shifted FROM ledger_rows
