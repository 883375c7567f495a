-- Greatest shard name per family, its digits and the number of shards.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
)
SELECT db, family, max(shard) AS latest_shard, right(max(shard), 6) AS yyyymm, count(*) AS n_shards
FROM s GROUP BY db, family
