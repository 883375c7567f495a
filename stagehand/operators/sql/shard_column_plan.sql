WITH objects AS (
    SELECT tvm_id, lower(trim(db_name)) AS db, lower(trim(table_name)) AS name FROM catalog_listing
), own AS (
    SELECT db, regexp_extract(name, '^(.+)([0-9]{6})$', 1) AS family, name, tvm_id FROM objects WHERE regexp_matches(name, '^.+[0-9]{6}$')
), members AS (
    SELECT * FROM own
    UNION ALL
    SELECT o.db, o.name, o.name, o.tvm_id FROM objects o WHERE EXISTS (SELECT 1 FROM own WHERE own.db = o.db AND own.family = o.name)
), tables AS (
    SELECT db, family, name, min(tvm_id) AS tvm_id FROM members WHERE tvm_id IN (SELECT tvm_id FROM catalog_columns) GROUP BY ALL
), declared AS (
    SELECT tvm_id, upper(trim(column_name)) AS column_name, column_id, upper(trim(column_type)) AS t
    FROM catalog_columns QUALIFY row_number() OVER (PARTITION BY tvm_id, upper(trim(column_name)) ORDER BY column_id) = 1
), held AS (
    SELECT * FROM tables JOIN declared USING (tvm_id)
), parsed AS (
    SELECT *, list_position(['SMALLINT', 'INTEGER', 'BIGINT'], t) AS rank,
           try_cast(regexp_extract(t, '^(?:VAR)?CHAR\s*\(\s*([0-9]+)\s*\)$', 1) AS INT) AS width,
           try_cast(regexp_extract(t, '^DECIMAL\s*\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$', 1) AS INT) AS p,
           try_cast(regexp_extract(t, '^DECIMAL\s*\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$', 2) AS INT) AS s
    FROM held
), wanted AS (
    SELECT db, family, column_name,
           CASE WHEN count(DISTINCT t) = 1 THEN min(t)
                WHEN count(*) = count(rank) FILTER (rank > 0) THEN ['SMALLINT', 'INTEGER', 'BIGINT'][max(rank)]
                WHEN count(*) = count(width) THEN 'VARCHAR(' || max(width) || ')'
                WHEN count(*) = count(p) AND max(s) + max(p - s) <= 38 THEN 'DECIMAL(' || (max(s) + max(p - s)) || ',' || max(s) || ')' END AS target_type
    FROM parsed GROUP BY ALL
)
SELECT t.db, t.family, t.name AS table_name, w.column_name, h.column_id AS source_position, w.target_type
FROM tables t JOIN wanted w USING (db, family)
LEFT JOIN held h ON h.db = t.db AND h.family = t.family AND h.name = t.name AND h.column_name = w.column_name
