-- The cells that a load of the files ending in "log" holds.
-- uses: pipe_log_cells
SELECT row_key, qualifier, arg_max(cell_value, (file_path, line_id)) AS cell_value
FROM pipe_log_cells JOIN pipe_log_lines USING (line_id)
WHERE verdict = 'accepted' AND ends_with(file_path, 'log')
GROUP BY ALL
