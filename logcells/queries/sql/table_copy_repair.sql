-- uses: current_cells
WITH copied AS (
    SELECT row_key, qualifier, arg_max(cell_value, (written_at, cell_value)) AS copy_value
    FROM replica_cells
    GROUP BY ALL
)
SELECT row_key, qualifier,
    CASE WHEN copy_value IS NULL THEN 'missing' WHEN cell_value IS NULL THEN 'extra' ELSE 'changed' END
        AS difference,
    copy_value, cell_value AS mended_value
FROM current_cells FULL JOIN copied USING (row_key, qualifier)
WHERE cell_value IS DISTINCT FROM copy_value
