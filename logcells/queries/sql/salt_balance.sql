-- uses: log_row_keys, log_latest_cells
WITH identities AS (
    SELECT salt, identity_text, count(*) AS lines FROM log_row_keys GROUP BY ALL
),
line_counts AS (
    SELECT salt, sum(lines) AS total, max(lines) AS most,
        first(identity_text ORDER BY lines DESC, identity_text) AS top_identity
    FROM identities
    GROUP BY salt
),
cell_counts AS (SELECT row_key[1:2] AS salt, count(*) AS cells FROM log_latest_cells GROUP BY ALL)
SELECT salt, coalesce(total, 0)::BIGINT AS line_count, coalesce(cells, 0) AS cell_count,
    cell_count / (sum(cells) OVER () / 256) AS load_factor,
    top_identity, coalesce(most, 0) AS top_identity_lines
FROM (SELECT printf('%02x', range) AS salt FROM range(256))
LEFT JOIN line_counts USING (salt)
LEFT JOIN cell_counts USING (salt)
