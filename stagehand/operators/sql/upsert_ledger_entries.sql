-- Latest version of every entry.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY entry_id
        ORDER BY posted_at DESC, db_name, table_name, entry_id NULLS FIRST, account_id NULLS FIRST, amount NULLS FIRST,
                 txn_day NULLS FIRST, posted_at NULLS FIRST, status NULLS FIRST, currency NULLS FIRST, memo NULLS FIRST) AS rn
    FROM ledger_rows
)
SELECT entry_id, account_id, amount, txn_day, posted_at, status, currency, memo FROM ranked WHERE rn = 1
