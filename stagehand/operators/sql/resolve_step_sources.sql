-- Tables each monthly step of each kept run reads, or the reason it cannot.
WITH jobs AS (SELECT DISTINCT job_name FROM job_steps),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(trim(exec_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(trim(exec_date), '%Y-%m-%d') AS DATE) END AS d
    FROM run_requests
), kept AS (
    SELECT run_id, job_name, d AS exec_date, coalesce(backfill, false) AS backfill, requested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY job_name, d, coalesce(backfill, false) ORDER BY requested_at, run_id) AS rn
        FROM parsed WHERE d IS NOT NULL AND job_name IN (SELECT job_name FROM jobs)
    ) WHERE rn = 1
),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
s AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS shard,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 1) AS family,
           regexp_extract(lower(trim(table_name)), '^(.+)([0-9]{6})$', 2) AS yyyymm
    FROM catalog_listing WHERE regexp_matches(lower(trim(table_name)), '^(.+)([0-9]{6})$')
), req AS (
    SELECT k.run_id, c.step_id, k.backfill,
           split_part(lower(trim(c.src_table)), '.', 1) AS db,
           substr(lower(trim(c.src_table)), strpos(lower(trim(c.src_table)), '.') + 1) AS family,
           strftime(k.exec_date - INTERVAL 2 DAY, '%Y%m') AS p,
           strftime(date_trunc('month', k.exec_date - INTERVAL 2 DAY) - INTERVAL 1 MONTH, '%Y%m') AS prev
    FROM kept k JOIN cur c ON c.job_name = k.job_name
    WHERE upper(trim(c.src_type)) = 'M'
), latest AS (SELECT db, family, max(yyyymm) AS latest FROM s GROUP BY 1, 2),
res AS (
    SELECT r.*, sp.shard AS own, l.latest FROM req r
    LEFT JOIN s sp ON sp.db = r.db AND sp.family = r.family AND sp.yyyymm = r.p
    LEFT JOIN latest l ON l.db = r.db AND l.family = r.family
)
SELECT run_id, step_id, p AS yyyymm,
       CASE WHEN own IS NOT NULL THEN own WHEN latest = prev THEN family END AS table_read,
       CASE WHEN own IS NOT NULL OR latest = prev THEN NULL WHEN latest IS NULL THEN 'no_shards' ELSE 'missing_period' END AS error
FROM res
UNION ALL
SELECT r.run_id, r.step_id, r.prev, b.shard, NULL
FROM res r JOIN s b ON b.db = r.db AND b.family = r.family AND b.yyyymm = r.prev
WHERE r.backfill AND (r.own IS NOT NULL OR r.latest = r.prev)
