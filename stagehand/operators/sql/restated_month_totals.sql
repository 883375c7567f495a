WITH versions AS (
    SELECT entry_id, amount, txn_day, posted_at AS valid_from
    FROM ledger_rows
    QUALIFY row_number() OVER (
        PARTITION BY entry_id, posted_at
        ORDER BY db_name, table_name, account_id NULLS FIRST, amount NULLS FIRST, txn_day NULLS FIRST, status NULLS FIRST, currency NULLS FIRST, memo NULLS FIRST
    ) = 1
), spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY entry_id ORDER BY valid_from) AS valid_to FROM versions
), marked AS (
    SELECT *, date_trunc('month', txn_day) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS reported_at FROM spans WHERE txn_day IS NOT NULL
), sides AS (
    SELECT strftime(txn_day, '%Y%m') AS yyyymm, amount, valid_from <= reported_at AND (valid_to IS NULL OR valid_to > reported_at) AS reported, valid_to IS NULL AS now
    FROM marked
)
SELECT yyyymm, count(*) FILTER (reported) AS n_reported, CAST(sum(amount) FILTER (reported) AS DECIMAL(38,2)) AS total_reported,
       count(*) FILTER (now) AS n_now, CAST(sum(amount) FILTER (now) AS DECIMAL(38,2)) AS total_now
FROM sides WHERE reported OR now GROUP BY yyyymm
