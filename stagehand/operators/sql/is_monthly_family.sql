-- A family is monthly when its live table is listed exactly once and it has two or more shards.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
), f AS (SELECT db, family, count(*) AS n_shards FROM s GROUP BY db, family),
live AS (SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS name, count(*) AS n FROM catalog_listing GROUP BY 1, 2)
SELECT f.db, f.family, coalesce(l.n = 1, false) AS has_live, f.n_shards,
       coalesce(l.n = 1, false) AND f.n_shards >= 2 AS is_monthly
FROM f LEFT JOIN live l ON l.db = f.db AND l.name = f.family
