-- JDBC options per current step side: step settings over connection defaults, with the cap check.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY version DESC) AS rn FROM job_steps) WHERE rn = 1
),
c AS (SELECT lower(trim(engine)) AS engine, * EXCLUDE (engine) FROM connections WHERE url IS NOT NULL),
rd AS (
    SELECT s.step_id, 'reader' AS side,
           CAST(coalesce(s.src_jdbc.num_partitions, c.reader.num_partitions) AS INTEGER) AS num_partitions,
           coalesce(nullif(trim(s.src_jdbc.partition_column), ''), c.reader.partition_column) AS partition_column,
           coalesce(s.src_jdbc.lower_bound, c.reader.lower_bound) AS lb,
           coalesce(s.src_jdbc.upper_bound, c.reader.upper_bound) AS ub,
           CAST(coalesce(s.src_jdbc.fetchsize, c.reader.fetchsize) AS INTEGER) AS fetchsize,
           CAST(NULL AS INTEGER) AS batchsize,
           CASE WHEN s.src_jdbc.num_partitions > 0 AND c.reader.num_partitions > 0
                 AND s.src_jdbc.num_partitions > c.reader.num_partitions THEN 'over_cap' END AS error
    FROM cur s JOIN c ON c.engine = lower(trim(s.src_engine))
), wr AS (
    SELECT s.step_id, 'writer' AS side,
           CAST(coalesce(s.dst_jdbc.num_partitions, c.writer.num_partitions) AS INTEGER),
           CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER),
           CAST(coalesce(s.dst_jdbc.batchsize, c.writer.batchsize) AS INTEGER),
           CASE WHEN s.dst_jdbc.num_partitions > 0 AND c.writer.num_partitions > 0
                 AND s.dst_jdbc.num_partitions > c.writer.num_partitions THEN 'over_cap' END
    FROM cur s JOIN c ON c.engine = lower(trim(s.dst_engine))
)
SELECT step_id, side, num_partitions, partition_column,
       CASE WHEN coalesce(partition_column, '') <> '' THEN lb END AS lower_bound,
       CASE WHEN coalesce(partition_column, '') <> '' THEN ub END AS upper_bound,
       fetchsize, batchsize, error
FROM rd
UNION ALL
SELECT * FROM wr
