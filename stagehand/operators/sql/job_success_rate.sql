-- Per job and run-date month: executed kept runs and how many finished every current step.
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
ex AS (SELECT * FROM kept WHERE run_id IN (SELECT run_id FROM step_log)),
la AS (SELECT run_id, max(attempt) AS attempt FROM step_log GROUP BY 1),
done AS (
    SELECT DISTINCT l.run_id, l.step_id FROM step_log l JOIN la ON la.run_id = l.run_id AND la.attempt = l.attempt
    WHERE upper(trim(l.status)) = 'SUCCEEDED'
), per_run AS (
    SELECT e.run_id, e.job_name, e.exec_date,
           NOT EXISTS (
               SELECT 1 FROM cur c WHERE c.job_name = e.job_name
               AND NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = e.run_id AND d.step_id = c.step_id)
           ) AS ok
    FROM ex e
)
SELECT job_name, strftime(exec_date, '%Y%m') AS month, count(*) AS n_runs, count(*) FILTER (WHERE ok) AS n_succeeded,
       count(*) FILTER (WHERE ok) / count(*) AS success_rate
FROM per_run GROUP BY 1, 2
