-- uses: current_cells
SELECT row_key, 'ext' AS col_family, qualifier, cell_value, written_at,
    versions - 1 AS dropped_versions
FROM current_cells
