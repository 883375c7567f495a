-- Shards whose column lists differ from their live table's (both listed exactly once in the same db).
WITH o AS (
    SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS name, count(*) AS n, min(tvm_id) AS tvm_id
    FROM catalog_listing GROUP BY 1, 2
), sh AS (
    SELECT db, name AS shard, regexp_extract(name, '^(.+)([0-9]{6})$', 1) AS family, tvm_id
    FROM o WHERE n = 1 AND regexp_matches(name, '^(.+)([0-9]{6})$')
), cols AS (
    SELECT tvm_id, list(c ORDER BY column_id) AS cols
    FROM (SELECT DISTINCT tvm_id, column_id, upper(trim(column_name)) AS c FROM catalog_columns)
    GROUP BY tvm_id
), p AS (
    SELECT sh.db, sh.shard, sh.family AS live_table,
           coalesce(sc.cols, []::VARCHAR[]) AS s, coalesce(lc.cols, []::VARCHAR[]) AS l
    FROM sh JOIN o lv ON lv.db = sh.db AND lv.name = sh.family AND lv.n = 1
    LEFT JOIN cols sc ON sc.tvm_id = sh.tvm_id
    LEFT JOIN cols lc ON lc.tvm_id = lv.tvm_id
), d AS (
    SELECT db, shard, live_table,
           list_sort(list_distinct(list_filter(s, lambda x: NOT list_contains(l, x)))) AS extra,
           list_sort(list_distinct(list_filter(l, lambda x: NOT list_contains(s, x)))) AS missing,
           list_filter(s, lambda x: list_contains(l, x)) <> list_filter(l, lambda x: list_contains(s, x)) AS order_differs
    FROM p
)
SELECT * FROM d WHERE len(extra) > 0 OR len(missing) > 0 OR order_differs
