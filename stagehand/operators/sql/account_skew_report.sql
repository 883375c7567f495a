-- Per family and once overall: the account with most rows (ties to the smallest id) and its share.
WITH r AS (
    SELECT db_name,
           CASE WHEN regexp_matches(table_name, '^(.+)[0-9]{6}$') THEN regexp_extract(table_name, '^(.+)[0-9]{6}$', 1) ELSE table_name END AS family,
           account_id
    FROM ledger_rows
), fam AS (
    SELECT db_name, family, count(*) AS n_rows FROM r GROUP BY 1, 2
), fam_top AS (
    SELECT db_name, family, account_id, n FROM (
        SELECT db_name, family, account_id, count(*) AS n,
               row_number() OVER (PARTITION BY db_name, family ORDER BY count(*) DESC, account_id) AS k
        FROM r WHERE account_id IS NOT NULL GROUP BY 1, 2, 3) WHERE k = 1
), all_top AS (
    SELECT account_id, count(*) AS n FROM r WHERE account_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, account_id LIMIT 1
)
SELECT f.db_name, f.family, f.n_rows, t.account_id AS top_account_id, t.n AS top_rows, t.n / f.n_rows AS share
FROM fam f LEFT JOIN fam_top t ON t.db_name = f.db_name AND t.family = f.family
UNION ALL
SELECT NULL, NULL, (SELECT count(*) FROM r), a.account_id, a.n, a.n / (SELECT count(*) FROM r) FROM all_top a
