-- Names whose trailing digit run is six digits with a month outside 01-12, or five or seven digits.
WITH n AS (
    SELECT DISTINCT lower(trim(db_name)) AS db, lower(trim(table_name)) AS table_name,
           regexp_extract(lower(trim(table_name)), '([0-9]+)$', 1) AS digits
    FROM catalog_listing
), r AS (
    SELECT db, table_name, digits,
           CASE WHEN length(digits) = 6 AND substr(digits, 5, 2) NOT IN ('01','02','03','04','05','06','07','08','09','10','11','12') THEN 'bad_month'
                WHEN length(digits) IN (5, 7) THEN 'digit_count' END AS reason
    FROM n
)
SELECT * FROM r WHERE reason IS NOT NULL
