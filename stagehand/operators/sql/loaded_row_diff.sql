with s as (
  select entry_id, db_name, table_name[:-7] as family, right(table_name, 6) as yyyymm, account_id, amount, txn_day, status
  from ledger_rows where regexp_matches(table_name, '^.+[0-9]{6}$')
), l as (
  select entry_id, db_name, family, yyyymm, account_id, amount, txn_day, status
  from loaded_rows where (db_name, family, yyyymm) in (select (db_name, family, yyyymm) from s)
), b as (select *, 1 as a, 0 as b from s union all select *, 0, 1 from l)
select * exclude (a, b), sum(a)::bigint as n_source, sum(b)::bigint as n_loaded from b group by all having sum(a) <> sum(b)
