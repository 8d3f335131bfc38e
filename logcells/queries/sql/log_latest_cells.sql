-- uses: log_item_cells
SELECT row_key, 'ext' AS col_family, qualifier,
    arg_max(cell_value, (item_no, group_no, cell_value)) AS cell_value
FROM log_item_cells
GROUP BY row_key, qualifier
