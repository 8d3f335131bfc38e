-- uses: log_item_cells, pipe_log_cells
SELECT row_number() OVER (ORDER BY row_key, qualifier, cell_value) AS cell_no,
    dense_rank() OVER (ORDER BY row_key) AS row_no, *
FROM (
    SELECT row_key, qualifier, cell_value FROM log_item_cells
    UNION
    SELECT row_key, qualifier, cell_value FROM pipe_log_cells WHERE verdict = 'accepted'
)
