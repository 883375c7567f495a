with e as (select distinct lower(trim(engine)) as engine from connections where url is not null),
c as (select unnest(['status', 'currency', 'memo']) as column_name),
t as (
  select lower(trim(engine)) as engine, lower(trim(column_name)) as column_name, count(*) as n_set,
    min(try_cast(regexp_extract(upper(trim(column_type)), '^(VAR)?CHAR\s*\(\s*([0-9]+)\s*\)$', 2) as int)) as width
  from column_types group by all
), w as (
  select engine, column_name, case when n_set > 0 then width when engine = 'teradata' then 255 end as max_width
  from e cross join c left join t using (engine, column_name)
), v as (
  select db_name, table_name, 'status' as column_name, length(status) as n from ledger_rows
  union all select db_name, table_name, 'currency', length(currency) from ledger_rows
  union all select db_name, table_name, 'memo', length(memo) from ledger_rows
)
select engine, db_name, table_name, column_name, max_width, max(n) as longest, count(*) as n_too_long
from v join w using (column_name) where n > max_width group by all
