-- The cells that a load of the files ending in .log holds.
-- uses: log_item_cells
SELECT row_key, qualifier, arg_max(cell_value, (item_no, group_no, cell_value)) AS cell_value
FROM log_item_cells JOIN json_log_lines USING (line_id)
WHERE ends_with(file_path, '.log')
GROUP BY ALL
