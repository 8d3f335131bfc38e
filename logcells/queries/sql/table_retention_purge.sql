-- uses: salted_keys
SELECT bucket, count(DISTINCT row_key) FILTER (removed) AS removed_rows,
    count(DISTINCT row_key) FILTER (NOT removed) AS kept_rows,
    count(*) FILTER (removed) AS removed_versions, count(*) FILTER (NOT removed) AS kept_versions
FROM (
    SELECT row_key, coalesce(key_hash[1:2], 'unsalted') AS bucket,
        coalesce(key_time < TIMESTAMP '2025-03-04 00:00:00', false) AS removed
    FROM stored_cells LEFT JOIN salted_keys USING (row_key)
)
GROUP BY bucket
