-- Table holding each family month from 202101 to 202502: the shard, else the live table when the
-- greatest shard is the month before, else an error.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
), fam AS (SELECT db, family, max(yyyymm) AS latest FROM s GROUP BY db, family),
months AS (
    SELECT strftime(d, '%Y%m') AS m, strftime(d - INTERVAL 1 MONTH, '%Y%m') AS prev
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-02-01', INTERVAL 1 MONTH) t(d)
)
SELECT f.db, f.family, m.m AS yyyymm,
       CASE WHEN s.shard IS NOT NULL THEN s.shard WHEN f.latest = m.prev THEN f.family END AS table_name,
       CASE WHEN s.shard IS NULL AND f.latest <> m.prev THEN 'missing_period' END AS error
FROM fam f CROSS JOIN months m
LEFT JOIN s ON s.db = f.db AND s.family = f.family AND s.yyyymm = m.m
