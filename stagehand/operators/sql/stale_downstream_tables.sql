-- Tables that failed steps feed, directly or through other steps.
WITH RECURSIVE cur AS (
    SELECT step_id, lower(trim(src_table)) AS s, lower(trim(dst_table)) AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
), last AS (
    SELECT step_id, status, row_number() OVER (PARTITION BY step_id ORDER BY started_at DESC NULLS LAST, log_id DESC NULLS LAST) AS rn FROM step_log
), r(t, step_id, hops) AS (
    SELECT t, step_id, 0 FROM cur WHERE t IS NOT NULL AND step_id IN (SELECT step_id FROM last WHERE rn = 1 AND upper(trim(status)) = 'FAILED')
    UNION
    SELECT c.t, r.step_id, r.hops + 1 FROM r JOIN cur c ON c.s = r.t WHERE c.t IS NOT NULL AND r.hops < (SELECT count(DISTINCT t) FROM cur)
)
SELECT t AS table_name, CAST(min(hops) AS INTEGER) AS hops, count(DISTINCT step_id) AS n_broken FROM r GROUP BY 1
