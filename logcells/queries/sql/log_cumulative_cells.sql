-- uses: log_item_cells, log_events
SELECT row_key, qualifier, cell_value, sum(item_count - item_no)::BIGINT AS copies
FROM log_item_cells JOIN log_events USING (line_id, row_key)
GROUP BY ALL
