-- Entries with two or more distinct versions inside one table; the last status is the greatest
-- status among the versions with the latest posted_at (null only when all of them are null).
WITH v AS (SELECT DISTINCT * FROM ledger_rows),
g AS (
    SELECT db_name, table_name, entry_id, count(*) AS n_versions, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
    FROM v GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT g.*, (SELECT max(status) FROM v WHERE v.db_name = g.db_name AND v.table_name = g.table_name
                                        AND v.entry_id = g.entry_id AND v.posted_at = g.last_posted_at) AS last_status
FROM g
