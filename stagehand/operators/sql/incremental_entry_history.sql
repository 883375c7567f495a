with v as (
  select * from ledger_rows qualify row_number() over (
    partition by entry_id, posted_at order by db_name, table_name, account_id nulls first, amount nulls first,
    txn_day nulls first, status nulls first, currency nulls first, memo nulls first) = 1
)
select entry_id, account_id, amount, txn_day, status, currency, memo, posted_at as valid_from,
  lead(posted_at) over (partition by entry_id order by posted_at) as valid_to, valid_to is null as is_current
from v
