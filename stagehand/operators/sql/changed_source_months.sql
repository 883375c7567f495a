WITH source AS (
    SELECT db_name, regexp_extract(table_name, '^(.+)([0-9]{6})$', 1) AS family, regexp_extract(table_name, '^(.+)([0-9]{6})$', 2) AS yyyymm,
           entry_id, account_id, amount, txn_day, status
    FROM ledger_rows WHERE regexp_matches(table_name, '^.+[0-9]{6}$')
), sides AS (
    SELECT *, 1 AS s, 0 AS l FROM source
    UNION ALL
    SELECT db_name, family, yyyymm, entry_id, account_id, amount, txn_day, status, 0, 1 FROM loaded_rows
), counted AS (
    SELECT db_name, family, yyyymm, sum(s) AS s, sum(l) AS l
    FROM sides GROUP BY db_name, family, yyyymm, entry_id, account_id, amount, txn_day, status
)
SELECT db_name, family, yyyymm,
       CASE WHEN sum(l) = 0 THEN 'never_loaded' WHEN sum(s) = 0 THEN 'not_in_source' WHEN bool_and(s = l) THEN 'unchanged' ELSE 'changed' END AS change
FROM counted GROUP BY db_name, family, yyyymm
