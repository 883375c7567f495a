-- Step texts with run-date variables filled in: at each $ the longest defined name is replaced,
-- once; an unknown name nulls all three texts and is reported.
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
), p AS (
    SELECT k.run_id, c.step_id, c.src_sql, c.src_table, c.dst_table,
           list_transform(coalesce(c.src_vars, []), lambda v: {'len': length(v.name), 'name': v.name, 'value':
               CASE v.func WHEN 'format' THEN replace(replace(replace(coalesce(v.fmt, '%Y-%m-%d'), '%Y', lpad(CAST(year(k.exec_date) AS VARCHAR), 4, '0')), '%m', lpad(CAST(month(k.exec_date) AS VARCHAR), 2, '0')), '%d', lpad(CAST(day(k.exec_date) AS VARCHAR), 2, '0'))
                           WHEN 'add_month' THEN replace(replace(replace(coalesce(v.fmt, '%Y-%m'), '%Y', lpad(CAST(year(CAST(k.exec_date + to_months(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 4, '0')), '%m', lpad(CAST(month(CAST(k.exec_date + to_months(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0')), '%d', lpad(CAST(day(CAST(k.exec_date + to_months(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0'))
                           WHEN 'add_day' THEN replace(replace(replace(coalesce(v.fmt, '%Y-%m-%d'), '%Y', lpad(CAST(year(CAST(k.exec_date + to_days(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 4, '0')), '%m', lpad(CAST(month(CAST(k.exec_date + to_days(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0')), '%d', lpad(CAST(day(CAST(k.exec_date + to_days(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0')) END}) AS sv,
           list_transform(coalesce(c.dst_vars, []), lambda v: {'len': length(v.name), 'name': v.name, 'value':
               CASE v.func WHEN 'format' THEN replace(replace(replace(coalesce(v.fmt, '%Y-%m-%d'), '%Y', lpad(CAST(year(k.exec_date) AS VARCHAR), 4, '0')), '%m', lpad(CAST(month(k.exec_date) AS VARCHAR), 2, '0')), '%d', lpad(CAST(day(k.exec_date) AS VARCHAR), 2, '0'))
                           WHEN 'add_month' THEN replace(replace(replace(coalesce(v.fmt, '%Y-%m'), '%Y', lpad(CAST(year(CAST(k.exec_date + to_months(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 4, '0')), '%m', lpad(CAST(month(CAST(k.exec_date + to_months(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0')), '%d', lpad(CAST(day(CAST(k.exec_date + to_months(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0'))
                           WHEN 'add_day' THEN replace(replace(replace(coalesce(v.fmt, '%Y-%m-%d'), '%Y', lpad(CAST(year(CAST(k.exec_date + to_days(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 4, '0')), '%m', lpad(CAST(month(CAST(k.exec_date + to_days(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0')), '%d', lpad(CAST(day(CAST(k.exec_date + to_days(coalesce(v.trace_num, 0)) AS DATE)) AS VARCHAR), 2, '0')) END}) AS dv
    FROM kept k JOIN cur c ON c.job_name = k.job_name
), pieces AS (
    SELECT run_id, step_id, src_sql, src_table, dst_table, sv, dv,
           string_split(src_sql, '$') AS a, string_split(src_table, '$') AS b, string_split(dst_table, '$') AS c
    FROM p
), best AS (
    SELECT *,
           list_transform(a[2:], lambda x: list_sort(list_filter(sv, lambda v: v.len > 0 AND starts_with(x, v.name)), 'DESC')[1]) AS ab,
           list_transform(b[2:], lambda x: list_sort(list_filter(sv, lambda v: v.len > 0 AND starts_with(x, v.name)), 'DESC')[1]) AS bb,
           list_transform(c[2:], lambda x: list_sort(list_filter(dv, lambda v: v.len > 0 AND starts_with(x, v.name)), 'DESC')[1]) AS cb
    FROM pieces
), r AS (
    SELECT run_id, step_id,
           CASE WHEN src_sql IS NOT NULL THEN a[1] || array_to_string(list_transform(list_zip(a[2:], ab), lambda z:
               CASE WHEN z[2] IS NOT NULL THEN z[2].value || substr(z[1], z[2].len + 1) ELSE '$' || z[1] END), '') END AS s1,
           CASE WHEN src_table IS NOT NULL THEN b[1] || array_to_string(list_transform(list_zip(b[2:], bb), lambda z:
               CASE WHEN z[2] IS NOT NULL THEN z[2].value || substr(z[1], z[2].len + 1) ELSE '$' || z[1] END), '') END AS s2,
           CASE WHEN dst_table IS NOT NULL THEN c[1] || array_to_string(list_transform(list_zip(c[2:], cb), lambda z:
               CASE WHEN z[2] IS NOT NULL THEN z[2].value || substr(z[1], z[2].len + 1) ELSE '$' || z[1] END), '') END AS s3,
           list_concat(
               list_filter(list_transform(list_zip(a[2:], ab), lambda z: CASE WHEN z[2] IS NULL THEN regexp_extract(z[1], '^[A-Za-z0-9_]+') END), lambda w: w <> ''),
               list_filter(list_transform(list_zip(b[2:], bb), lambda z: CASE WHEN z[2] IS NULL THEN regexp_extract(z[1], '^[A-Za-z0-9_]+') END), lambda w: w <> ''),
               list_filter(list_transform(list_zip(c[2:], cb), lambda z: CASE WHEN z[2] IS NULL THEN regexp_extract(z[1], '^[A-Za-z0-9_]+') END), lambda w: w <> '')
           ) AS unknown
    FROM best
)
SELECT run_id, step_id,
       CASE WHEN len(unknown) = 0 THEN s1 END AS src_sql,
       CASE WHEN len(unknown) = 0 THEN s2 END AS src_table,
       CASE WHEN len(unknown) = 0 THEN s3 END AS dst_table,
       CASE WHEN len(unknown) > 0 THEN 'unknown_variable:' || unknown[1] END AS error
FROM r
