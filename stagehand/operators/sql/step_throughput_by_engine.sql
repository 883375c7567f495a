-- Throughput of successful transfers per engine pair and month.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
ok AS (
    SELECT DISTINCT * FROM step_log
    WHERE upper(trim(status)) = 'SUCCEEDED' AND rows_written IS NOT NULL AND write_secs IS NOT NULL
)
SELECT lower(trim(c.src_engine)) AS src_engine, coalesce(lower(trim(c.dst_engine)), 'none') AS dst_engine,
       strftime(ok.started_at, '%Y%m') AS month, count(*) AS n_steps, sum(ok.rows_written) AS rows,
       sum(ok.read_secs) AS read_secs, sum(ok.write_secs) AS write_secs,
       CASE WHEN sum(ok.write_secs) <> 0 THEN sum(ok.rows_written) / sum(ok.write_secs) END AS rows_per_sec
FROM ok JOIN cur c ON c.step_id = ok.step_id
GROUP BY 1, 2, 3
