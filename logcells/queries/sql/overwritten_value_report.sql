-- uses: log_item_cells
SELECT qualifier, count(*) AS row_count, count(*) FILTER (n > 1) AS conflict_rows,
    (sum(n) - count(*))::BIGINT AS lost_values, max(n) AS max_values
FROM (SELECT row_key, qualifier, count(DISTINCT cell_value) AS n FROM log_item_cells GROUP BY ALL)
GROUP BY qualifier
