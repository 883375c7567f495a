-- Dependency level of every current step (longest chain of upstream steps); null on or after a cycle.
WITH RECURSIVE cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
), n AS (SELECT step_id, lower(trim(src_table)) AS src, lower(trim(dst_table)) AS dst FROM cur),
e AS (SELECT DISTINCT a.step_id AS up, b.step_id AS down FROM n a JOIN n b ON b.src = a.dst AND a.step_id <> b.step_id),
p(start, node, len) AS (
    SELECT up, down, 1 FROM e
    UNION
    SELECT p.start, e.down, p.len + 1 FROM p JOIN e ON e.up = p.node WHERE p.len < (SELECT count(*) FROM n)
), cyc AS (SELECT DISTINCT node FROM p WHERE start = node),
bad AS (SELECT node FROM cyc UNION SELECT p.node FROM p JOIN cyc ON p.start = cyc.node),
depth AS (SELECT node, max(len) AS l FROM p GROUP BY node)
SELECT n.step_id,
       CAST(CASE WHEN n.step_id IN (SELECT node FROM bad) THEN NULL ELSE coalesce(d.l, 0) END AS INTEGER) AS level,
       CAST((SELECT count(*) FROM e WHERE e.down = n.step_id) AS INTEGER) AS n_upstream
FROM n LEFT JOIN depth d ON d.node = n.step_id
