-- The newest version of each stored cell.
SELECT row_key, qualifier, arg_max(cell_value, (written_at, cell_value)) AS cell_value,
    max(written_at) AS written_at, count(*) AS versions
FROM stored_cells
GROUP BY row_key, qualifier
