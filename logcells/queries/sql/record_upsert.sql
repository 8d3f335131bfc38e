-- uses: current_cells, record_load_cells
SELECT row_key, 'ext' AS col_family, qualifier,
    coalesce(loaded.cell_value, held.cell_value) AS cell_value,
    CASE
        WHEN loaded.cell_value IS NULL THEN 'untouched'
        WHEN held.cell_value IS NULL THEN 'inserted'
        WHEN held.cell_value <> loaded.cell_value THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM current_cells AS held FULL JOIN record_load_cells AS loaded USING (row_key, qualifier)
