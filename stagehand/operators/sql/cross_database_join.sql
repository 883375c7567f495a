-- Rows and totals per account of two families in January 2025, or in their live tables where no shard is listed.
-- They are ops_stage.orders_aaaa and fin_mart.chargebacks_aaac; in the place of a missing one stands the first by name
-- with rows in its live table and last two shards, the second in another database than the first.
WITH held AS (
    SELECT DISTINCT db_name AS db, table_name AS t, regexp_replace(table_name, '^(.+)[0-9]{6}$', '\1') AS family FROM ledger_rows
), families AS (
    SELECT db, family FROM held WHERE t IN (family, family || '202411', family || '202412')
        AND (db, family) IN (SELECT (lower(trim(db_name)), regexp_extract(lower(trim(table_name)), '^(.+)[0-9]{6}$', 1)) FROM catalog_listing
            GROUP BY 1 HAVING max(right(trim(table_name), 6)) = '202412')
    GROUP BY db, family HAVING count(*) = 3
), first_family AS (
    SELECT 1 AS side, * FROM families ORDER BY (db, family) <> ('ops_stage', 'orders_aaaa'), db, family LIMIT 1
), second_family AS (
    SELECT 2 AS side, * FROM families WHERE db <> (SELECT db FROM first_family)
    ORDER BY (db, family) <> ('fin_mart', 'chargebacks_aaac'), db, family LIMIT 1
), picked AS (
    SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS t FROM catalog_listing
), source AS (
    SELECT side, db, CASE WHEN EXISTS (SELECT 1 FROM picked p WHERE p.db = w.db AND p.t = w.family || '202501')
        THEN family || '202501' ELSE family END AS t FROM (FROM first_family UNION ALL FROM second_family) w
), rows AS (
    SELECT side, account_id, amount FROM ledger_rows l JOIN source s ON l.db_name = s.db AND l.table_name = s.t WHERE account_id IS NOT NULL
)
SELECT account_id, count(*) FILTER (side = 1) AS n_first, count(*) FILTER (side = 2) AS n_second,
    CAST(sum(amount) FILTER (side = 1) AS DECIMAL(38,2)) AS total_first, CAST(sum(amount) FILTER (side = 2) AS DECIMAL(38,2)) AS total_second
FROM rows GROUP BY account_id
