-- Failed attempts by error kind and source engine.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
f AS (SELECT DISTINCT * FROM step_log WHERE upper(trim(status)) = 'FAILED')
SELECT lower(trim(c.src_engine)) AS engine,
       CASE WHEN strpos(f.message, ':') > 0 THEN trim(substr(f.message, 1, strpos(f.message, ':') - 1)) ELSE 'unknown' END AS error_kind,
       count(*) AS n_failures, count(DISTINCT f.run_id) AS n_runs, max(f.started_at) AS last_at
FROM f LEFT JOIN cur c ON c.step_id = f.step_id
GROUP BY 1, 2
