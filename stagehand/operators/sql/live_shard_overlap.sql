-- Entries held both by a live table and by one of its shards.
WITH t AS (SELECT db_name, table_name, entry_id, count(*) AS n FROM ledger_rows GROUP BY 1, 2, 3)
SELECT l.db_name, l.table_name AS live_table, s.table_name AS shard, l.entry_id, l.n AS live_rows, s.n AS shard_rows
FROM t l JOIN t s
  ON s.db_name = l.db_name AND s.entry_id = l.entry_id
 AND regexp_matches(s.table_name, '^(.+)[0-9]{6}$')
 AND regexp_extract(s.table_name, '^(.+)[0-9]{6}$', 1) = l.table_name
WHERE NOT regexp_matches(l.table_name, '^(.+)[0-9]{6}$')
