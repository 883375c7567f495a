-- Reasons each current step cannot run; a placeholder is unknown when no defined name is a prefix of
-- the word that follows its $.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
), c AS (SELECT lower(trim(engine)) AS engine, reader, writer FROM connections),
s AS (
    SELECT cur.*,
           sc.engine AS se, sc.reader.num_partitions AS src_cap,
           dc.engine AS de, dc.writer.num_partitions AS dst_cap,
           list_transform(coalesce(src_vars, []), lambda v: v.name) AS src_names,
           list_transform(coalesce(dst_vars, []), lambda v: v.name) AS dst_names
    FROM cur
    LEFT JOIN c sc ON sc.engine = lower(trim(cur.src_engine))
    LEFT JOIN c dc ON dc.engine = lower(trim(cur.dst_engine))
), r AS (
    SELECT step_id, job_name, list_sort(list_filter([
        CASE WHEN se IS NULL OR (dst_engine IS NOT NULL AND de IS NULL) THEN 'unknown_engine' END,
        CASE WHEN upper(trim(coalesce(src_type, 'X'))) NOT IN ('M', 'X') THEN 'unknown_type' END,
        CASE WHEN src_sql IS NULL OR NOT regexp_matches(src_sql, '\S') THEN 'no_sql' END,
        CASE WHEN lower(trim(coalesce(dst_mode, 'error'))) NOT IN ('append', 'overwrite', 'ignore', 'error') THEN 'bad_mode' END,
        CASE WHEN coalesce(src_jdbc.num_partitions > 0 AND src_cap > 0 AND src_jdbc.num_partitions > src_cap, false)
               OR coalesce(dst_jdbc.num_partitions > 0 AND dst_cap > 0 AND dst_jdbc.num_partitions > dst_cap, false)
             THEN 'over_cap' END,
        CASE WHEN len(list_filter(
                     list_concat(regexp_extract_all(coalesce(src_sql, ''), '\$([A-Za-z0-9_]+)', 1),
                                 regexp_extract_all(coalesce(src_table, ''), '\$([A-Za-z0-9_]+)', 1)),
                     lambda w: NOT coalesce(list_bool_or(list_transform(src_names, lambda n: n IS NOT NULL AND n <> '' AND starts_with(w, n))), false))) > 0
               OR len(list_filter(
                     regexp_extract_all(coalesce(dst_table, ''), '\$([A-Za-z0-9_]+)', 1),
                     lambda w: NOT coalesce(list_bool_or(list_transform(dst_names, lambda n: n IS NOT NULL AND n <> '' AND starts_with(w, n))), false))) > 0
             THEN 'unknown_variable' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM s
)
SELECT step_id, job_name, len(reasons) = 0 AS valid, reasons FROM r
