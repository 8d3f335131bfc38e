-- uses: current_cells
SELECT row_key, map_from_entries(list((qualifier, cell_value) ORDER BY qualifier)) AS cells,
    count(*) AS column_count, max(written_at) AS last_written_at
FROM current_cells
GROUP BY row_key
