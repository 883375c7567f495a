-- Objects listed more than once after trimming and lower-casing, with their ids in order.
SELECT lower(trim(db_name)) AS db, lower(trim(table_name)) AS table_name, count(*) AS n_rows, list_sort(list(tvm_id)) AS tvm_ids
FROM catalog_listing GROUP BY 1, 2 HAVING count(*) > 1
