-- Rows whose amount, stored as a double and rounded half-up back to cents, changes.
SELECT entry_id, db_name, table_name, amount, CAST(amount AS DOUBLE) AS as_double
FROM ledger_rows
WHERE amount IS NOT NULL AND CAST(CAST(amount AS DOUBLE) AS DECIMAL(38, 2)) <> amount
