-- Shards listed after a monthly step's last successful run.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
m AS (
    SELECT step_id, split_part(lower(trim(src_table)), '.', 1) AS db,
           substr(lower(trim(src_table)), strpos(lower(trim(src_table)), '.') + 1) AS family
    FROM cur WHERE upper(trim(src_type)) = 'M'
), ok AS (
    SELECT step_id, max(ended_at) AS last_success FROM step_log WHERE upper(trim(status)) = 'SUCCEEDED' GROUP BY 1
), s AS (
    SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard, min(created_at) AS created_at
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$') GROUP BY 1, 2
)
SELECT m.step_id, s.shard, right(s.shard, 6) AS yyyymm, s.created_at, ok.last_success
FROM m JOIN ok ON ok.step_id = m.step_id
JOIN s ON s.db = m.db AND regexp_extract(s.shard, '^(.+)([0-9]{6})$', 1) = m.family
WHERE ok.last_success IS NOT NULL AND s.created_at > ok.last_success
