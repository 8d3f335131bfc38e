WITH prefixes AS (
    SELECT start_key, lower(left(hex(row_key), 4)) AS prefix,
        sum(strlen(row_key) + strlen(qualifier) + strlen(cell_value)) AS bytes
    FROM stored_cells ASOF JOIN store_regions ON row_key >= start_key
    GROUP BY ALL
),
sides AS (
    SELECT *, sum(bytes) OVER (PARTITION BY start_key ORDER BY prefix) - bytes AS below,
        sum(bytes) OVER (PARTITION BY start_key ORDER BY prefix DESC) AS above
    FROM prefixes
)
SELECT start_key, coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(prefix) AS prefix_count,
    first(prefix ORDER BY abs(above - below), prefix) FILTER (below > 0) AS split_prefix_hex,
    first(below::BIGINT ORDER BY abs(above - below), prefix) FILTER (below > 0) AS bytes_below
FROM store_regions LEFT JOIN sides USING (start_key)
GROUP BY start_key
