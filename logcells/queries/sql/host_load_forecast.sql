-- uses: json_load_cells, pipe_load_cells, record_load_cells
WITH pending AS (
    SELECT 'json' AS feed, * FROM json_load_cells
    UNION ALL SELECT 'pipe', * FROM pipe_load_cells
    UNION ALL SELECT 'records', * FROM record_load_cells
)
SELECT feed, host_name, count(DISTINCT start_key) AS region_count, count(*) AS cell_count,
    sum(strlen(row_key) + strlen(qualifier) + strlen(cell_value))::BIGINT AS byte_count,
    byte_count / sum(byte_count) OVER (PARTITION BY feed) AS byte_share
FROM pending ASOF JOIN store_regions ON row_key >= start_key
GROUP BY feed, host_name
