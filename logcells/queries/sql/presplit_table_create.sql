WITH ranges AS (
    SELECT range::INTEGER AS range_no,
        CASE WHEN range = 0 THEN '' ELSE printf('%02x', range - 1) END AS start_key,
        CASE WHEN range = 256 THEN '' ELSE printf('%02x', range) END AS end_key
    FROM range(257)
),
placed AS (SELECT range_no, row_key FROM stored_cells ASOF JOIN ranges ON row_key >= start_key)
SELECT range_no, start_key, end_key, count(DISTINCT row_key) AS row_count,
    count(row_key) AS version_count
FROM ranges LEFT JOIN placed USING (range_no)
GROUP BY ALL
