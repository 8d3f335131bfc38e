WITH prefixes AS (
    SELECT unhex(left(hex(row_key), 4)) AS prefix,
        sum(strlen(row_key) + strlen(qualifier) + strlen(cell_value)) AS bytes
    FROM stored_cells
    GROUP BY ALL
),
shares AS (
    SELECT list_min([
            try(decode(prefix || unhex(ending)))
            FOR ending IN ['', '80', '8080', '808080', '908080', 'a080']
        ]) AS start_key,
        (sum(bytes) OVER (ORDER BY prefix) - bytes) * 64 // sum(bytes) OVER () AS share
    FROM prefixes
),
starts AS (
    SELECT '' AS start_key
    UNION
    SELECT min(start_key) FROM shares WHERE share > 0 AND start_key IS NOT NULL GROUP BY share
),
filled AS (
    SELECT start_key, row_key FROM stored_cells ASOF JOIN starts ON row_key >= start_key
)
SELECT (row_number() OVER (ORDER BY start_key) - 1)::INTEGER AS range_no, start_key,
    lead(start_key, 1, '') OVER (ORDER BY start_key) AS end_key,
    count(DISTINCT row_key) AS row_count, count(row_key) AS version_count,
    min(row_key) AS first_key, max(row_key) AS last_key
FROM starts LEFT JOIN filled USING (start_key)
GROUP BY start_key
