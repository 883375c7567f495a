-- Wall time of each run's latest attempt and whether every row of it succeeded.
WITH d AS (SELECT DISTINCT * FROM step_log),
la AS (SELECT run_id, max(attempt) AS attempt FROM d GROUP BY 1),
a AS (SELECT d.* FROM d JOIN la ON la.run_id = d.run_id AND la.attempt = d.attempt)
SELECT run_id, attempt, min(started_at) AS started_at,
       CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0 THEN max(ended_at) END AS ended_at,
       CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0 THEN (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 END AS seconds,
       count(DISTINCT step_id) AS n_steps,
       bool_and(coalesce(upper(trim(status)) = 'SUCCEEDED', false)) AS finished
FROM a GROUP BY 1, 2
