-- Every monthly shard (name ending in six digits after at least one character), one row per (db, shard).
SELECT DISTINCT
    lower(trim(db_name)) AS db,
    lower(trim(table_name)) AS shard,
    regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
    regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
FROM catalog_listing
WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
