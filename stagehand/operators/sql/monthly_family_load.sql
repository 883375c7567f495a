-- The example family for run date 2025-01-15 (period 202501) with backfill: the 202501 shard,
-- else the live table when the greatest shard is 202412; plus the 202412 shard. Amounts as double.
-- The example family is ops_stage.orders_aaaa, or else the first by name with rows in its live table and last two shards.
WITH held AS (
    SELECT DISTINCT db_name AS db, table_name AS t, regexp_replace(table_name, '^(.+)[0-9]{6}$', '\1') AS family FROM ledger_rows
), families AS (
    SELECT db, family FROM held WHERE t IN (family, family || '202411', family || '202412')
        AND (db, family) IN (SELECT (lower(trim(db_name)), regexp_extract(lower(trim(table_name)), '^(.+)[0-9]{6}$', 1)) FROM catalog_listing
            GROUP BY 1 HAVING max(right(trim(table_name), 6)) = '202412')
    GROUP BY db, family HAVING count(*) = 3
), example AS (
    SELECT * FROM families ORDER BY (db, family) <> ('ops_stage', 'orders_aaaa'), db, family LIMIT 1
),
s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
),
f AS (SELECT * FROM s JOIN example USING (db, family)),
res AS (
    SELECT CASE WHEN EXISTS (SELECT 1 FROM f WHERE yyyymm = '202501') THEN family || '202501'
                WHEN (SELECT max(yyyymm) FROM f) = '202412' THEN family END AS t FROM example
), src AS (
    SELECT t AS table_name, '202501' AS yyyymm FROM res WHERE t IS NOT NULL
    UNION ALL
    SELECT shard, yyyymm FROM f WHERE yyyymm = '202412' AND (SELECT t FROM res) IS NOT NULL
)
SELECT entry_id, account_id, CAST(amount AS DOUBLE) AS amount, txn_day, posted_at, status, currency, memo, detail, tags, src.yyyymm
FROM ledger_rows l JOIN src ON l.db_name = (SELECT db FROM example) AND l.table_name = src.table_name
