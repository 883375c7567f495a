-- One valid request per job, run date and backfill flag: earliest requested, then smallest id.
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
)
SELECT * FROM kept
