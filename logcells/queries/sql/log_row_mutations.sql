-- uses: log_item_cells
SELECT line_id, item_no, row_key,
    map_from_entries(list((qualifier, cell_value) ORDER BY qualifier)) AS cells
FROM (
    SELECT line_id, item_no, row_key, qualifier, arg_max(cell_value, group_no) AS cell_value
    FROM log_item_cells
    GROUP BY ALL
)
GROUP BY ALL
