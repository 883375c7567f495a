-- Every family for run date 2025-01-15 (period 202501) with backfill, amounts as double.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
),
fam AS (SELECT db, family, max(yyyymm) AS latest, bool_or(yyyymm = '202501') AS has_p FROM s GROUP BY 1, 2),
ok AS (SELECT db, family, CASE WHEN has_p THEN family || '202501' ELSE family END AS t FROM fam WHERE has_p OR latest = '202412'),
src AS (
    SELECT db, family, t AS table_name, '202501' AS yyyymm FROM ok
    UNION ALL
    SELECT s.db, s.family, s.shard, s.yyyymm FROM s JOIN ok ON ok.db = s.db AND ok.family = s.family WHERE s.yyyymm = '202412'
)
SELECT src.db, src.family, entry_id, account_id, CAST(amount AS DOUBLE) AS amount, txn_day, posted_at, status, currency, memo, detail, tags, src.yyyymm
FROM ledger_rows l JOIN src ON l.db_name = src.db AND l.table_name = src.table_name
