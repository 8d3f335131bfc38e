-- uses: log_events
SELECT row_key, count(*) AS line_count, count(DISTINCT raw_line) AS distinct_lines,
    count(DISTINCT identity_text) AS distinct_identities,
    CASE
        WHEN distinct_identities = 1 THEN 'same_identity'
        WHEN count(DISTINCT identity_hash) = 1 THEN 'cut_identity'
        ELSE 'short_hash'
    END AS cause,
    min(line_id) AS first_line_id
FROM log_events
GROUP BY row_key
HAVING distinct_lines > 1
