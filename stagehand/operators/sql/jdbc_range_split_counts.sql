-- Rows per task of a ranged read of the example family's live table on entry_id, bounds 5e15 and 5e15 + 3e8, four tasks.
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
), p AS (SELECT range::INTEGER AS partition FROM range(1, 5)),
k AS (
    SELECT CASE WHEN entry_id IS NULL OR entry_id < 5000000000000000 + 75000000 THEN 1
                ELSE least(CAST(floor((entry_id - 5000000000000000) / 75000000) AS BIGINT) + 1, 4) END AS partition
    FROM ledger_rows JOIN example ON db_name = db AND table_name = family
)
SELECT p.partition,
       CASE WHEN p.partition > 1 THEN 5000000000000000 + (p.partition - 1) * 75000000 END::BIGINT AS lower,
       CASE WHEN p.partition < 4 THEN 5000000000000000 + p.partition * 75000000 END::BIGINT AS upper,
       (SELECT count(*) FROM k WHERE k.partition = p.partition) AS n_rows
FROM p
