-- uses: json_load_cells, current_cells
WITH compared AS (
    SELECT qualifier, row_key IN (SELECT row_key FROM stored_cells) AS row_exists,
        planned.cell_value = held.cell_value AS is_equal
    FROM json_load_cells AS planned LEFT JOIN current_cells AS held USING (row_key, qualifier)
)
SELECT qualifier, count(*) FILTER (NOT row_exists) AS new_row_cells,
    count(*) FILTER (row_exists AND is_equal IS NULL) AS added_cells,
    count(*) FILTER (NOT is_equal) AS changed_cells, count(*) FILTER (is_equal) AS equal_cells
FROM compared
GROUP BY qualifier
