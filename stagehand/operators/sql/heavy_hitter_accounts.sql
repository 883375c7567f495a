-- Accounts holding at least one percent of all rows, with exact counts.
WITH c AS (SELECT account_id, count(*) AS n FROM ledger_rows GROUP BY 1),
t AS (SELECT count(*) AS total FROM ledger_rows)
SELECT account_id, n AS n_rows, n / total AS share FROM c, t WHERE account_id IS NOT NULL AND n >= 0.01 * total
