-- Per shard family: rows and newest transaction month of its live table against its latest shard month.
WITH s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
), latest AS (SELECT db, family, right(max(shard), 6) AS latest_shard_month FROM s GROUP BY 1, 2),
live AS (
    SELECT db_name AS db, table_name AS family, count(*) AS live_rows, max(strftime(txn_day, '%Y%m')) AS live_last_month
    FROM ledger_rows GROUP BY 1, 2
)
SELECT l.db, l.family, l.latest_shard_month, coalesce(v.live_rows, 0) AS live_rows, v.live_last_month,
       coalesce(v.live_last_month <= l.latest_shard_month, true) AS stale
FROM latest l LEFT JOIN live v ON v.db = l.db AND v.family = l.family
