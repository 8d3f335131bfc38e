WITH accounts AS (
    SELECT account_id, min(requested_at) AS first_requested_at
    FROM erasure_requests
    WHERE regexp_matches(account_id, '[^\t-\r\x1c-\x1f\p{Z}]|[\x{a0}\x{2007}\x{202f}]')
    GROUP BY ALL
),
owned AS (
    SELECT account_id, row_key FROM accounts JOIN stored_cells ON account_id = row_key
    UNION
    SELECT account_id, row_key FROM accounts JOIN stored_cells ON account_id = cell_value
    WHERE qualifier IN ('uid', 'uid2')
)
SELECT 'account' AS scope, account_id, count(DISTINCT row_key) AS row_count,
    count(row_key) AS version_count, first_requested_at
FROM accounts LEFT JOIN (owned JOIN stored_cells USING (row_key)) USING (account_id)
GROUP BY ALL
UNION ALL
SELECT 'removed', '', count(DISTINCT row_key), count(*), NULL
FROM stored_cells SEMI JOIN owned USING (row_key)
UNION ALL
SELECT 'kept', '', count(DISTINCT row_key), count(*), NULL
FROM stored_cells ANTI JOIN owned USING (row_key)
