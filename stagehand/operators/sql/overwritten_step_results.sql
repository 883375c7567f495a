WITH current AS (
    SELECT step_id, job_name, step_no, lower(trim(src_engine)) AS src_engine, lower(trim(src_table)) AS src_table,
           lower(trim(dst_engine)) AS engine, lower(trim(dst_table)) AS target,
           (lower(trim(dst_engine)) = 'hive' AND coalesce(dst_drop_table, false))
           OR (coalesce(lower(trim(dst_mode)), '') = 'overwrite' AND NOT (lower(trim(dst_engine)) = 'hive' AND coalesce(len(dst_partition_by), 0) > 0)) AS erases
    FROM job_steps QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY version DESC) = 1
), erased AS (
    SELECT s.*, e.step_id AS eraser, e.step_no AS erased_at
    FROM current s JOIN current e ON e.job_name = s.job_name AND e.engine = s.engine AND e.target = s.target AND e.step_no > s.step_no AND e.erases
    QUALIFY row_number() OVER (PARTITION BY s.step_id ORDER BY e.step_no, e.step_id) = 1
)
SELECT step_id, job_name, engine AS target_engine, target AS target_table, eraser AS erased_by
FROM erased x
WHERE NOT EXISTS (
    SELECT 1 FROM current r
    WHERE r.job_name = x.job_name AND r.src_engine = x.engine AND r.src_table = x.target AND r.step_no > x.step_no AND r.step_no <= x.erased_at
)
