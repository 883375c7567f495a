-- Every table upstream of each written table, with the fewest steps between.
WITH RECURSIVE cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
), e AS (
    SELECT DISTINCT lower(trim(dst_table)) AS t, lower(trim(src_table)) AS u FROM cur
    WHERE src_table IS NOT NULL AND dst_table IS NOT NULL
), r(t, u, hops) AS (
    SELECT t, u, 1 FROM e
    UNION
    SELECT r.t, e.u, r.hops + 1 FROM r JOIN e ON e.t = r.u WHERE r.hops < (SELECT count(*) FROM e)
)
SELECT t AS table_name, u AS upstream_table, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY 1, 2
