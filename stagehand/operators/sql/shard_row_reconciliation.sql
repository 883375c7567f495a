with s as (
  select db_name, table_name[:-7] as family, right(table_name, 6) as yyyymm, count(*) as n_source, sum(amount) as source_total
  from ledger_rows where regexp_matches(table_name, '^.+[0-9]{6}$') group by all
), l as (
  select db_name, family, yyyymm, count(*) as n_loaded, sum(amount) as loaded_total from loaded_rows group by all
)
select db_name, family, yyyymm, n_source, coalesce(n_loaded, 0) as n_loaded,
  source_total::decimal(38,2) as source_total, loaded_total::decimal(38,2) as loaded_total,
  n_source = coalesce(n_loaded, 0) and source_total is not distinct from loaded_total as matches
from s left join l using (db_name, family, yyyymm)
