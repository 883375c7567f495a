-- Per shard: rows before, after or without the shard's month.
SELECT db_name, table_name, right(table_name, 6) AS yyyymm, count(*) AS n_rows,
       count(*) FILTER (WHERE strftime(txn_day, '%Y%m') < right(table_name, 6)) AS n_late,
       count(*) FILTER (WHERE strftime(txn_day, '%Y%m') > right(table_name, 6)) AS n_ahead,
       count(*) FILTER (WHERE txn_day IS NULL) AS n_null_day
FROM ledger_rows WHERE regexp_matches(table_name, '^(.+)[0-9]{6}$')
GROUP BY 1, 2, 3
