-- Family health over shards whose digits are a real month, as of 202412.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
), r AS (SELECT * FROM s WHERE substr(yyyymm, 5, 2) BETWEEN '01' AND '12'),
f AS (SELECT db, family, count(*) AS n_shards, min(yyyymm) AS lo, max(yyyymm) AS hi FROM r GROUP BY db, family),
live AS (SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS name, count(*) AS n FROM catalog_listing GROUP BY 1, 2)
SELECT f.db, f.family, coalesce(l.n = 1, false) AS has_live, f.n_shards, f.lo AS first_yyyymm, f.hi AS last_yyyymm,
       (CAST(substr(hi, 1, 4) AS BIGINT) * 12 + CAST(substr(hi, 5, 2) AS BIGINT))
         - (CAST(substr(lo, 1, 4) AS BIGINT) * 12 + CAST(substr(lo, 5, 2) AS BIGINT)) + 1 - f.n_shards AS n_missing,
       CAST((2024 * 12 + 12) - (CAST(substr(hi, 1, 4) AS BIGINT) * 12 + CAST(substr(hi, 5, 2) AS BIGINT)) AS INTEGER) AS months_behind
FROM f LEFT JOIN live l ON l.db = f.db AND l.name = f.family
