-- Steps to rerun for runs whose latest attempt did not finish, from the first unfinished step on.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
jobs AS (SELECT DISTINCT run_id, job_name FROM run_requests),
la AS (SELECT run_id, max(attempt) AS attempt FROM step_log GROUP BY 1),
done AS (
    SELECT DISTINCT l.run_id, l.step_id FROM step_log l JOIN la ON la.run_id = l.run_id AND la.attempt = l.attempt
    WHERE upper(trim(l.status)) = 'SUCCEEDED'
), todo AS (
    SELECT la.run_id, c.step_id, c.step_no, d.step_id IS NOT NULL AS is_done
    FROM la JOIN jobs j ON j.run_id = la.run_id JOIN cur c ON c.job_name = j.job_name
    LEFT JOIN done d ON d.run_id = la.run_id AND d.step_id = c.step_id
), rp AS (SELECT run_id, min(step_no) FILTER (WHERE NOT is_done) AS resume_from FROM todo GROUP BY 1)
SELECT t.run_id, t.step_id, t.step_no, rp.resume_from
FROM todo t JOIN rp ON rp.run_id = t.run_id
WHERE rp.resume_from IS NOT NULL AND t.step_no >= rp.resume_from
