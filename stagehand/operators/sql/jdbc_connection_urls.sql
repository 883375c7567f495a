-- Connection address, driver and credential use per current step side.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
c AS (SELECT lower(trim(engine)) AS engine, * EXCLUDE (engine) FROM connections WHERE url IS NOT NULL),
sides AS (
    SELECT step_id, 'source' AS side, lower(trim(src_engine)) AS engine, src_table AS tbl FROM cur
    UNION ALL
    SELECT step_id, 'destination', lower(trim(dst_engine)), dst_table FROM cur
)
SELECT s.step_id, s.side,
       CASE WHEN s.engine = 'teradata'
            THEN 'jdbc:' || c.url || '/DATABASE=' || split_part(s.tbl, '.', 1) || ',TMODE=' || coalesce(c.tmode, 'ANSI')
                 || ',CLIENT_CHARSET=' || coalesce(c.client_charset, 'UTF8') || ',COLUMN_NAME=ON,MAYBENULL=ON'
            ELSE 'jdbc:' || c.url || '/' || split_part(s.tbl, '.', 1) END AS url,
       c.driver,
       coalesce(length(c.user_name) > 0 AND length(c.password) > 0, false) AS with_credentials
FROM sides s JOIN c ON c.engine = s.engine
