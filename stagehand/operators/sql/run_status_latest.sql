-- Latest log row per run and step: greatest attempt, then start, then log id.
SELECT run_id, step_id, l.attempt, coalesce(upper(trim(l.status)), 'UNKNOWN') AS status, l.started_at, l.ended_at, l.rows_written
FROM (
    SELECT run_id, step_id,
           arg_max({'attempt': attempt, 'status': status, 'started_at': started_at, 'ended_at': ended_at, 'rows_written': rows_written},
                   (attempt, started_at, log_id)) AS l
    FROM step_log GROUP BY 1, 2
)
