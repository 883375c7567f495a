-- Months strictly between a family's first and last real-month shard that have no shard.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
), r AS (SELECT * FROM s WHERE substr(yyyymm, 5, 2) BETWEEN '01' AND '12'),
b AS (SELECT db, family, min(yyyymm) AS lo, max(yyyymm) AS hi FROM r GROUP BY db, family),
m AS (
    SELECT db, family, strftime(unnest(generate_series(strptime(lo || '01', '%Y%m%d'), strptime(hi || '01', '%Y%m%d'), INTERVAL 1 MONTH)), '%Y%m') AS yyyymm
    FROM b
)
SELECT m.db, m.family, m.yyyymm FROM m
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.db = m.db AND r.family = m.family AND r.yyyymm = m.yyyymm)
