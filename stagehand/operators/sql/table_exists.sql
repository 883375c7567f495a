-- For every plain db.table name in the job steps, how many catalog rows match it; exists iff exactly one.
WITH names AS (
    SELECT DISTINCT lower(trim(n)) AS name
    FROM (SELECT src_table AS n FROM job_steps UNION ALL SELECT dst_table FROM job_steps)
    WHERE n IS NOT NULL AND strpos(lower(trim(n)), '.') > 0 AND strpos(n, '$') = 0
), k AS (
    SELECT name, upper(substr(name, 1, strpos(name, '.') - 1)) AS db, upper(substr(name, strpos(name, '.') + 1)) AS tbl FROM names
)
SELECT k.name, count(c.tvm_id) AS n_matches, count(c.tvm_id) = 1 AS "exists"
FROM k LEFT JOIN catalog_listing c ON upper(trim(c.db_name)) = k.db AND upper(trim(c.table_name)) = k.tbl
GROUP BY k.name
