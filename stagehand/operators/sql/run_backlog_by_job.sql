-- Per job: kept runs, finished, unfinished, never run, and the oldest outstanding run date.
WITH jobs AS (SELECT DISTINCT job_name FROM job_steps),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(trim(exec_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(trim(exec_date), '%Y-%m-%d') AS DATE) END AS d
    FROM run_requests
), kept AS (
    SELECT run_id, job_name, d AS exec_date FROM (
        SELECT *, row_number() OVER (PARTITION BY job_name, d, coalesce(backfill, false) ORDER BY requested_at, run_id) AS rn
        FROM parsed WHERE d IS NOT NULL AND job_name IN (SELECT job_name FROM jobs)
    ) WHERE rn = 1
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
), la AS (SELECT run_id, max(attempt) AS attempt FROM step_log GROUP BY 1),
done AS (
    SELECT DISTINCT l.run_id, l.step_id FROM step_log l JOIN la ON la.run_id = l.run_id AND la.attempt = l.attempt
    WHERE upper(trim(l.status)) = 'SUCCEEDED'
), r AS (
    SELECT k.job_name, k.exec_date, k.run_id IN (SELECT run_id FROM step_log) AS ran,
           NOT EXISTS (SELECT 1 FROM cur c WHERE c.job_name = k.job_name
                       AND NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = k.run_id AND d.step_id = c.step_id)) AS all_done
    FROM kept k
)
SELECT job_name, count(*) AS n_runs, count(*) FILTER (WHERE ran AND all_done) AS n_finished,
       count(*) FILTER (WHERE ran AND NOT all_done) AS n_unfinished, count(*) FILTER (WHERE NOT ran) AS n_never_ran,
       min(exec_date) FILTER (WHERE NOT (ran AND all_done)) AS oldest_outstanding
FROM r GROUP BY 1
